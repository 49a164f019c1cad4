"""Pure-Python reference implementation of the line deduplication template tree, with default settings."""

import math
import re
from collections import Counter, defaultdict
from itertools import pairwise

import regex

from tests.llm.corpus import split_words


def min_document_count(n_words):
    return {1: 100, 2: 20}.get(n_words) or min(10, max(100 // n_words + 1, 2))


def parsed(line):
    """Return a line's fields, word count and number of constant fields, or None if it has no letters."""
    normalized = " ".join(split_words(line))
    masked = re.sub(
        r"[!-~]+",
        lambda match: "0" if re.search(r"[0-9@]|://", match[0]) else match[0],
        normalized,
    )
    text = (
        masked
        if normalized.count(" ") > 1
        and 2 * len(masked.encode()) > len(normalized.encode())
        else normalized
    )
    if not any(map(str.isalpha, text)):
        return None
    tokens = text.split(" ")
    prefix = tokens[: min(2, len(tokens) - 1)]
    rest = tokens[len(prefix) :]
    n_fields = min(8, len(rest))
    segments = [
        " ".join(rest[start:end])
        for start, end in pairwise(
            i * len(rest) // n_fields for i in range(n_fields + 1)
        )
    ]
    n_wildcards = min(
        len(prefix) + n_fields - math.ceil(7 * (len(prefix) + n_fields) / 10),
        n_fields - 1,
    )
    sizes = sorted((len(segment.encode()) for segment in segments), reverse=True)
    while 2 * (len(text.encode()) - sum(sizes[:n_wildcards])) <= len(
        normalized.encode()
    ):
        n_wildcards -= 1
    n_unspaced_chars = (
        len(regex.findall(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", text))
        if len(tokens) <= 2
        else 0
    )
    fields = [
        (len(tokens), *prefix, position, segment)
        for position, segment in enumerate(segments)
    ]
    return fields, max(len(tokens), n_unspaced_chars // 2), n_fields - n_wildcards


def find_recurring_lines(texts):
    """Yield (doc id, line number, minimum document count, first doc id) per recurring line in an id-to-text mapping."""
    lines = [
        (doc_id, line_no, *parsed_line)
        for doc_id, text in texts.items()
        for line_no, parsed_line in enumerate(map(parsed, (text or "").split("\n")))
        if parsed_line
    ]
    support = Counter(field for _, _, fields, _, _ in lines for field in fields)
    by_template = defaultdict(list)
    for doc_id, line_no, fields, n_words, n_constants in lines:
        min_support = sorted(map(support.get, fields))[-n_constants]
        if min_support >= min_document_count(n_words):
            constants = frozenset(
                field for field in fields if support[field] >= min_support
            )
            by_template[constants, min_document_count(n_words)].append(
                (doc_id, line_no)
            )
    for (_, min_docs), occurrences in by_template.items():
        if len({texts[doc_id] for doc_id, _ in occurrences}) >= min_docs:
            first_id = min(occurrences)[0]
            yield from ((*occurrence, min_docs, first_id) for occurrence in occurrences)


def remove_lines(texts, to_drop):
    return {
        doc_id: text
        and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in to_drop
        )
        for doc_id, text in texts.items()
    }


def deduplicate_lines(texts):
    to_drop = {
        (doc_id, line_no)
        for doc_id, line_no, min_docs, first_id in find_recurring_lines(texts)
        if min_docs >= 10 or texts[doc_id] != texts[first_id]
    }
    return remove_lines(texts, to_drop)
