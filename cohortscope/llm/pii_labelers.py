"""PII entity types, with the candidate pattern and weak-supervision labeling functions for each.

Conditions are SQL predicates over ``found`` (the candidate) and the text just ``before`` and ``after`` it.
Patterns are Java regular expressions. They match only from the start of a run and do not backtrack over groups,
so long runs of letters or digits are scanned in linear time without overflowing the stack.
"""

from __future__ import annotations

from dataclasses import dataclass

from cohortscope.functions.columns import text_sql
from cohortscope.llm.frames import let
from cohortscope.llm.label_model import PRIOR_ERROR_RATE


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes PII when ``test`` is true, or non-PII if ``against`` is set.

    ``prior_error`` is the prior probability that it fires on the opposite class, before fitting on the corpus.
    """

    name: str
    test: str
    against: bool = False
    prior_error: float = PRIOR_ERROR_RATE

    @property
    def is_trusted(self) -> bool:
        """Whether this is a positive labeler with a below-default prior error, whose vote alone should suffice."""
        return self.prior_error < PRIOR_ERROR_RATE and not self.against


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type, whose candidates are the leftmost non-overlapping matches of ``pattern``.

    Only texts matching ``hint`` are scanned. Candidates that pass ``base_test`` are PII regardless of the votes.
    """

    name: str
    pattern: str
    hint: str
    labelers: tuple[Labeler, ...]
    base_test: str = "false"


# Gazetteers: common English, German, French and Spanish names, and words that are not names.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Anne Antonio Barbara Bob Carlos Carmen Catherine Charles Claire Daniel David Elena
    Elizabeth Emily Emma Francisco François Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John
    Jorge José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mark Mary
    Michael Michel Monika Nicolas Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Clark Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García Gómez
    González Harris Hernández Hoffmann Jackson Johnson Jones Laurent Lee Lefebvre Leroy Lopez López Martin
    Martinez Martínez Meyer Miller Moore Moreau Müller Pérez Petit Rodriguez Rodríguez Sánchez Schmidt Schneider
    Schulz Smith Taylor Thompson Wagner Walker Weber White Williams Wilson
""".split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Monsieur Madame Sr Sra Señor Señora".split()
)
OPENING_WORDS = (
    "Ask Call Contact Dear From Hello Hi Meet Patient Please Thanks The To".split()
)
PLACE_AND_ORG_WORDS = """
    Airport Bank College Company Foundation Hospital Inc Institute License Ltd Museum Public School Street University
""".split()
STREET_WORDS = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
EMAIL_TLDS = "com de edu es fr gov info io net org uk".split()
IBAN_COUNTRIES = "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split()


def _rlike_sql(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE {text_sql(pattern)}"


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _regex_labeler(name: str, pattern: str, against: bool = False) -> Labeler:
    return Labeler(f"regex:{name}", _rlike_sql("found", rf"\A(?:{pattern})\z"), against)


def _gazetteer_labeler(name: str, pattern: str, against: bool = False) -> Labeler:
    return Labeler(f"gazetteer:{name}", _rlike_sql("found", pattern), against)


def _context_labeler(name: str, keywords: str, against: bool = False) -> Labeler:
    """Build a labeler that fires when one of ``keywords`` is among the three words before the candidate."""
    pattern = rf"(?iU)\b(?:{keywords})\b(?:\W++\w++){{0,2}}\W*+\z"
    return Labeler(f"context:{name}", _rlike_sql("before", pattern), against)


def _validation_labelers(name: str, condition: str) -> tuple[Labeler, Labeler]:
    return Labeler(f"regex:{name}", condition), Labeler(
        f"regex:not_{name}", f"NOT ({condition})", against=True
    )


_DIGITS_SQL = "regexp_replace(found, '[^0-9]', '')"
_IS_CARD = let(
    """IF(length(digits) BETWEEN 14 AND 19,
          aggregate(transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
                    0, (total, term) -> total + IF(term > 9, term - 9, term)) % 10 = 0,
          false)""",
    digits=_DIGITS_SQL,
)
_IS_IP = r"forall(split(found, r'\.'), part -> double(part) <= 255)"
_IS_PHONE = f"length({_DIGITS_SQL}) BETWEEN 10 AND 15"
_IS_IBAN = let(
    """aggregate(split(concat(substring(code, 5), left(code, 4)), ''), 0,
                 (rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1""",
    code="replace(found, ' ', '')",
)

_PHONE_CUE = _context_labeler(
    "cue",
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|tél|teléfono|reach|contact",
)
_REFERENCE_NUMBER = _context_labeler(
    "reference",
    "order|invoice|serial|isbn|sku|tracking|part|ticket|version",
    against=True,
)
_REPEATED_DIGIT_LABELER = _regex_labeler(
    "filler", r"\D*+(\d)(?:\D*+\1)*+", against=True
)
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_NAME_WORD = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?+"
_AFTER_TITLE = rf"\b{_any_of(TITLES)}\.? "
_INTRODUCTION = "(?:my|his|her) name is|ich heiße|je m'appelle|me llamo"
_AT = r" ?[\[(](?:at|AT)[\])] ?"
_DOT = r"(?:\.| ?[\[(](?:dot|DOT)[\])] ?)"

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    EntityKind(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        (
            _regex_labeler("format", r"[A-Za-z][^@]*+@.*\.[A-Za-z]{2,}"),
            _gazetteer_labeler("ending", rf"\.{_any_of(EMAIL_TLDS)}\z"),
            _context_labeler("cue", "e-?mail|mailto|contact|write|courriel|correo"),
        ),
        base_test="true",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        (
            *_validation_labelers("octets", _IS_IP),
            _context_labeler("cue", "ip|host|address|server|client"),
            _REFERENCE_NUMBER,
        ),
        base_test=_IS_IP,
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        (
            *_validation_labelers("luhn", _IS_CARD),
            _regex_labeler("groups", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}"),
            _context_labeler(
                "cue", "card|visa|mastercard|amex|kreditkarte|carte|tarjeta"
            ),
            _regex_labeler("short", r"(?:\d\D?){0,12}", against=True),
            _REFERENCE_NUMBER,
        ),
        base_test=_IS_CARD,
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        (
            _regex_labeler("length", r"(?:\D*+\d){8,15}"),
            _gazetteer_labeler(
                "calling_code", r"\A\+(?:1|3[1-49]|4[13-9]|5[2457]|61|8[16]|91)\D"
            ),
            _PHONE_CUE,
            _regex_labeler("short", r"(?:\D*+\d){0,6}", against=True),
        ),
        base_test=_IS_PHONE,
    ),
    EntityKind(
        "local_phone",
        r"(?<![\w.+-])(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{2,4}(?:[ .-]\d{2,4}){1,3}(?![\w-]|[ .]\d)",
        "[0-9]",
        (
            _regex_labeler(
                "format",
                r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d(?:[ .]\d\d){4}|0\d{2,3} \d{3,4} \d{4}",
            ),
            _regex_labeler("punctuation", r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}-\d{3}-\d{4}"),
            _PHONE_CUE,
            _regex_labeler(
                "date", r"\d{4}\D\d\d\D\d\d|\d\d\D\d\d\D(?:\d\d){1,2}", against=True
            ),
            _REFERENCE_NUMBER,
            _REPEATED_DIGIT_LABELER,
        ),
    ),
    EntityKind(
        "national_id",
        r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
        "[0-9]",
        (
            *_validation_labelers(
                "issued",
                _rlike_sql("found", r"\A(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)"),
            ),
            _context_labeler("cue", "ssn|social security|taxpayer|tax id"),
            _REFERENCE_NUMBER,
            _REPEATED_DIGIT_LABELER,
        ),
    ),
    EntityKind(
        "iban",
        r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        "[0-9]",
        (
            *_validation_labelers("mod_97", _IS_IBAN),
            _gazetteer_labeler("country", rf"\A{_any_of(IBAN_COUNTRIES)}"),
            _context_labeler("cue", "iban|account|konto|compte|cuenta"),
        ),
    ),
    EntityKind(
        "street_address",
        rf"(?<![\w.,-])\d{{1,5}}(?: {_NAME_WORD}){{2,4}}",
        "[0-9]",
        (
            _gazetteer_labeler("street", rf" {_any_of(STREET_WORDS)}\z"),
            _gazetteer_labeler(
                "no_street", rf"(?<! {_any_of(STREET_WORDS)})\z", against=True
            ),
            _context_labeler(
                "cue", "address|lives?|living|resides?|ship|deliver|moved"
            ),
            Labeler(
                "context:town",
                _rlike_sql(
                    "after", r"\A, (?:Apt|Suite|\p{Lu}\p{Ll}++,? (?:[A-Z]{2}\b|\d{5}))"
                ),
            ),
        ),
    ),
    EntityKind(
        "spelled_email",
        rf"(?<!{_LOCAL_PART}){_LOCAL_PART}++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        r"[\[(]",
        (
            _regex_labeler("spelled_dot", r".*[\[(](?:dot|DOT)[\])].*"),
            _gazetteer_labeler("ending", rf"\b{_any_of(EMAIL_TLDS)}\z"),
            _context_labeler("cue", "e-?mail|contact|write|reach"),
        ),
    ),
    EntityKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of(TITLES + OPENING_WORDS)}\b)"
        rf"(?:{_NAME_WORD}(?: {_NAME_WORD}){{1,2}}|(?<={_AFTER_TITLE}){_NAME_WORD})",
        r"\p{Lu}",
        (
            _gazetteer_labeler("given_name", rf"\A{_any_of(GIVEN_NAMES)}[ -]"),
            _gazetteer_labeler("family_name", rf"(?<![^ -]){_any_of(FAMILY_NAMES)}\z"),
            Labeler(
                "context:title",
                _rlike_sql("before", rf"{_AFTER_TITLE}\z"),
                prior_error=0.001,
            ),
            Labeler(
                "context:introduction",
                _rlike_sql("before", rf"(?iU)\b(?:{_INTRODUCTION}) \z"),
                prior_error=0.001,
            ),
            _context_labeler(
                "cue",
                "name|named|dear|signed|regards|sincerely|contact|patient|heiße|appelle|llamo",
            ),
            Labeler(
                "context:verb",
                _rlike_sql(
                    "after", r"\A,? (?:said|wrote|lives|was born|aged \d|<\S+@)"
                ),
            ),
            _gazetteer_labeler(
                "place_or_body", rf"\b{_any_of(PLACE_AND_ORG_WORDS)}\b", against=True
            ),
        ),
    ),
)

# Candidate features that the final classifier uses in addition to the labeler votes.
SHAPE_FEATURES = (
    "length(found) > 24",
    _rlike_sql("before", r"(?:\A|[.!?\n])\s*+\z"),
    _rlike_sql("before", r"[:=]\s*+\z"),
)
