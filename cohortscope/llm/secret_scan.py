"""Detect secrets in text using three fixed regex patterns and an entropy-based scanner."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortscope.llm.batches import sliced_udf
from cohortscope.llm.frames import sanitized_text, with_struct_fields

Span = tuple[str, int, int]

BASE_KINDS = ("assign", "access", "hex")
_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each base kind to its regex and the minimum length of its capture group.
_BASE_PATTERNS = {
    "assign": (_ASSIGNMENT_PATTERN, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_CANDIDATE_CHARACTER = r"[A-Za-z0-9+/_-]"
_CONTEXT_CHARACTERS = 24


@dataclass(frozen=True)
class CharacterClass:
    """The entropy threshold, ``min_bits`` per character in any window, for candidates that fully match ``pattern``."""

    name: str
    pattern: str
    min_bits: float


# Ordered from most to least specific. About 95% of random 20-character windows from each alphabet meet its threshold.
# Every class requires digits or mixed case to avoid flagging long words.
CHARACTER_CLASSES = (
    CharacterClass("hex", r"(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+", 3.0),
    CharacterClass("base36", r"(?=.*[0-9])(?=.*[A-Za-z])(?:[A-Z0-9]+|[a-z0-9]+)", 3.5),
    CharacterClass("base64", r"(?=.*[a-z])(?=.*[A-Z]).+", 3.75),
)

# Components of identifiers and paths: a word with an optional acronym prefix; short capitalised words;
# a single-case word between separators; a short number; a separator.
_IDENTIFIER_PARTS = (
    r"[A-Z]{0,5}[a-z]{3,}",
    r"[A-Z][a-z]{2}",
    r"(?<=[a-z]{2})(?:[A-Z][a-z](?![a-z])){1,2}",
    r"(?<![A-Za-z0-9])(?:[a-z]++|[A-Z]++)(?![A-Za-z])",
    r"[0-9]{1,4}+(?![0-9a-z])",
    r"[/_-]",
)
# Allowlist of common false positives: UUIDs, placeholders, alphabets, subresource integrity hashes, identifiers.
ALLOWED_STRINGS = (
    r"^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i:example|placeholder|changeme|dummy|sample|xxxxxx)",
    r"(?i:abcdefgh)|12345678",
    r"^sha(?:1|256|384|512)-",
    rf"^(?:{'|'.join(_IDENTIFIER_PARTS)})++$",
)
# Preceding keywords that identify a candidate as a public digest.
ALLOWED_CONTEXTS = (
    r"(?i:\b(?:sha-?(?:1|256|512)|md5|commit|checksum|digest|etag)\W{0,4})$",
)


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window over an ASCII string.

    Entropy is log2(w) - sum(c * log2(c)) / w for window size w and character counts c. It is updated
    incrementally, since each step changes only two counts.
    """
    entropy_terms = [
        count * math.log2(count or 1) / window_size for count in range(window_size + 2)
    ]
    counts = [0] * 128
    entropy = math.log2(window_size)
    encoded = text.encode()
    for position, incoming_byte in enumerate(encoded):
        entropy -= (
            entropy_terms[counts[incoming_byte] + 1]
            - entropy_terms[counts[incoming_byte]]
        )
        counts[incoming_byte] += 1
        if position >= window_size - 1:
            yield entropy
            outgoing_byte = encoded[position - window_size + 1]
            counts[outgoing_byte] -= 1
            entropy += (
                entropy_terms[counts[outgoing_byte] + 1]
                - entropy_terms[counts[outgoing_byte]]
            )


@dataclass(frozen=True)
class EntropyScanner:
    """Detect high-entropy strings among runs of at least ``window`` letters, digits and ``+/_-``.

    Each candidate is assigned the first character class it matches, and is reported in full if any window meets
    that class's entropy threshold. It is skipped if it contains an allowlisted pattern or directly follows an
    allowlisted context.
    """

    window: int = 20
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed_strings: Sequence[str] = ALLOWED_STRINGS
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS

    @property
    def candidate_pattern(self) -> str:
        return f"{_CANDIDATE_CHARACTER}{{{self.window},}}"

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(
            f"(?<!{_CANDIDATE_CHARACTER}){self.candidate_pattern}", text
        ):
            candidate, (start, end) = match[0], match.span()
            char_class = next(
                (
                    option
                    for option in self.classes
                    if re.fullmatch(option.pattern, candidate)
                ),
                None,
            )
            if char_class and any(
                bits >= char_class.min_bits
                for bits in window_entropies(candidate, self.window)
            ):
                if not self._is_allowed(
                    candidate, text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                ):
                    yield f"entropy_{char_class.name}", start, end

    def _is_allowed(self, candidate: str, preceding_text: str) -> bool:
        is_allowed_string = any(
            re.search(pattern, candidate) for pattern in self.allowed_strings
        )
        return is_allowed_string or any(
            re.search(pattern, preceding_text) for pattern in self.allowed_contexts
        )


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (row index, text) pairs for the texts that contain ``pattern``.

    Prefiltering with Arrow's linear-time regex engine avoids scanning non-matching rows in Python.
    """
    row_indices = np.flatnonzero(pc.match_substring_regex(texts, pattern))
    return zip(row_indices, texts.take(row_indices).to_pylist())


def _scan_texts(
    texts: pa.Array, scanner: EntropyScanner
) -> tuple[list[list[Span]], list[list[Span]]]:
    base_spans = [[] for _ in range(len(texts))]
    for kind in BASE_KINDS:
        pattern, min_length = _BASE_PATTERNS[kind]
        for row_idx, text in _iter_matching_texts(texts, pattern):
            matches = re.finditer(pattern, text, re.ASCII)
            base_spans[row_idx] += [
                (kind, *match.span())
                for match in matches
                if len(match[1]) >= min_length
            ]
            base_spans[row_idx].sort(key=lambda span: span[1])

    all_spans = list(base_spans)
    for row_idx, text in _iter_matching_texts(texts, scanner.candidate_pattern):
        coverage_mask = bytearray(len(text))
        for _, start, end in base_spans[row_idx]:
            coverage_mask[start:end] = b"\1" * (end - start)
        entropy_spans = [
            span
            for span in scanner.spans(text)
            if coverage_mask.find(0, span[1], span[2]) >= 0
        ]
        all_spans[row_idx] = sorted(
            base_spans[row_idx] + entropy_spans, key=lambda span: span[1]
        )
    return base_spans, all_spans


def find_secrets(
    docs_df: DataFrame, scanner: EntropyScanner = EntropyScanner()
) -> DataFrame:
    """Scan for secrets, adding ``base_spans`` (fixed-pattern matches) and ``spans`` (all matches).

    Both columns are arrays of (kind, start, end) with code point offsets, sorted by start and then kind.
    The base kinds are ``assign`` (an assignment to a name such as ``password``, including the name), ``access``
    (a cloud access key ID) and ``hex`` (24 or more lowercase hex digits); allowlists do not apply to them.
    ``scanner`` adds ``entropy_<class>`` spans unless base spans fully cover them. Null and empty texts have no spans.
    """
    spans_type = "array<struct<kind string, start bigint, end bigint>>"
    scan_udf = sliced_udf(
        lambda texts: _scan_texts(texts, scanner),
        f"base_spans {spans_type}, spans {spans_type}",
    )
    return with_struct_fields(docs_df, scan_udf(sanitized_text()))
