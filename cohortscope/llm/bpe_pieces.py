"""BPE pre-tokenization: split texts into the pre-tokens within which byte pairs are merged.

Pre-tokens are the matches of ``SPLIT_PATTERN``. Each boundary depends only on a few surrounding characters,
so all boundaries in a batch slice are found at once with vectorized comparisons of adjacent bytes.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from cohortscope.llm.batches import to_binary_array, get_text_buffers

# The GPT-2 split pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16, the version that tiktoken uses for splitting.
_POST_UNICODE_16_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479"
    "\U0003d000-\U0003fc3f"
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_SIGN, _LETTER, _NUMBER, _WHITE = range(4)


class PreTokenizer:
    """Implements ``SPLIT_PATTERN`` for Unicode 16. Characters assigned in later versions are treated as symbols."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self.kinds = np.full(len(all_chars), _SIGN, np.uint8)
        for category, char_class in {
            _LETTER: r"\p{L}",
            _NUMBER: r"\p{N}",
            _WHITE: r"\s",
            _SIGN: _POST_UNICODE_16_CHARS,
        }.items():
            for match in regex.finditer(f"[{char_class}]+", all_chars):
                self.kinds[match.start() : match.end()] = category

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of all pre-tokens in order, and the offsets that delimit each text in it."""
        data, text_offsets = get_text_buffers(texts)
        categories = self._kinds_of_bytes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        last_whitespace = np.flatnonzero(
            (categories[:-1] == _WHITE)
            & (categories[1:] != _WHITE)
            & ~is_boundary[1:-1]
        )
        is_boundary[1:-1] |= categories[1:] != categories[:-1]

        # Split off the last character of each non-trailing whitespace run. If it is a space, it prefixes the next pre-token.
        is_boundary[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_boundary[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
        remaining_bytes = (
            text_offsets[np.searchsorted(text_offsets, apostrophes, "right")]
            - apostrophes
        )
        for contraction in _CONTRACTIONS:
            match_starts = apostrophes[remaining_bytes >= len(contraction)]
            for offset, byte in enumerate(contraction):
                match_starts = match_starts[data[match_starts + offset] == byte]
            (
                is_boundary[match_starts + 1],
                is_boundary[match_starts + len(contraction)],
            ) = (False, True)

        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _kinds_of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the category of the character it belongs to."""
        categories = self.kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        categories[non_ascii] = np.repeat(
            self.kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return categories
