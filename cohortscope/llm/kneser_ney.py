"""Interpolated Kneser-Ney character four-gram models (Chen and Goodman 1998), stored in sorted hash arrays.

Each character is encoded as a 16-bit symbol, so a four-gram packs into one 64-bit integer with its last
character in the low bits. A bit mask drops the first character, and a right shift extracts the context.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cohortscope.llm.batches import sizes_to_offsets, find, mix_hash64, segment_sums

NGRAM_ORDER = 4
SYMBOL_BITS = 16
ALL_CONTEXTS = range(1 << SYMBOL_BITS * (NGRAM_ORDER - 1))
_SEPARATOR_SYMBOL = ord(" ")
_FIRST_SURROGATE, _N_SURROGATES = 0xD800, 0x800


@dataclass(frozen=True)
class Alphabet:
    """Lookup table from code point to symbol: letters and marks are lower-cased, and all else is a separator.

    Letters beyond 16 bits share the symbols of the surrogate range, which no character uses.
    """

    symbols: np.ndarray

    @classmethod
    def build(cls) -> Alphabet:
        symbols = np.full(sys.maxunicode + 1, _SEPARATOR_SYMBOL, np.uint16)
        for code_point, category in enumerate(
            map(unicodedata.category, map(chr, range(len(symbols))))
        ):
            if category[0] in "LM":
                lower = ord(chr(code_point).lower()[0])
                symbols[code_point] = (
                    lower
                    if lower < 1 << SYMBOL_BITS
                    else _FIRST_SURROGATE + lower % _N_SURROGATES
                )
        return cls(symbols)

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the four-gram ending at each symbol of the texts, and each text's offsets into that array.

        Consecutive separators collapse into one. Each text is left-padded with separators and ends with one.
        """
        strings = texts.to_pylist()
        symbols = self.symbols.take(
            np.frombuffer(" ".join([*strings, ""]).encode("utf-32-le"), np.uint32)
        )
        is_separator = symbols == _SEPARATOR_SYMBOL
        redundant_idx = np.flatnonzero(
            is_separator & np.append(True, is_separator[:-1])
        )
        offsets = sizes_to_offsets(np.fromiter(map(len, strings), np.int64) + 1)
        offsets -= np.searchsorted(redundant_idx, offsets)

        reversed_symbols = np.append(
            np.delete(symbols, redundant_idx)[::-1],
            np.full(NGRAM_ORDER, _SEPARATOR_SYMBOL, np.uint16),
        ).astype("<u2")
        ngrams = np.ndarray(offsets[-1], "<u8", reversed_symbols, strides=(2,))[
            ::-1
        ].copy()
        padding = sum(
            _SEPARATOR_SYMBOL << SYMBOL_BITS * pos for pos in range(NGRAM_ORDER)
        )
        for prefix_len in range(1, NGRAM_ORDER):
            idx = offsets[:-1][np.diff(offsets) >= prefix_len] + prefix_len - 1
            mask = (1 << SYMBOL_BITS * prefix_len) - 1
            ngrams[idx] = ngrams[idx] & mask | padding & ~mask
        return ngrams, offsets


@dataclass(frozen=True)
class SortedHashIndex:
    """Lookup table sorted by key hash. The hash is collision-free, so lookups are exact."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, keys: np.ndarray, values: np.ndarray, default: float
    ) -> SortedHashIndex:
        hashes = mix_hash64(keys)
        sort_idx = np.argsort(hashes)
        return cls(
            hashes[sort_idx], np.append(values[sort_idx], default).astype(np.float32)
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        return self.values[find(self.hashes, hashes)]


def _suffix(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & (1 << SYMBOL_BITS * order) - 1


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return each four-gram's context reversed, so that contexts with a common suffix sort together."""
    return sum(
        _suffix(ngrams >> SYMBOL_BITS * pos, 1) << SYMBOL_BITS * (NGRAM_ORDER - 1 - pos)
        for pos in range(1, NGRAM_ORDER)
    )


@dataclass(frozen=True)
class NgramCounts:
    """Some or all n-grams of one order, with their counts and per-context totals.

    The totals, and the numbers of n-grams seen ``once`` and ``twice``, also include any omitted n-grams.
    """

    ngrams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    once: int
    twice: int

    @classmethod
    def whole(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        n_singletons: int,
        n_doubletons: int,
    ) -> NgramCounts:
        """Build an instance with totals summed from ``counts``. ``ngrams`` must be complete for each context."""
        _, context_idx = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        return cls(
            ngrams,
            counts,
            np.bincount(context_idx, counts)[context_idx],
            n_singletons,
            n_doubletons,
        )

    @property
    def discount(self) -> float:
        return (
            self.once / (self.once + 2 * self.twice)
            if self.once and self.twice
            else 0.75
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (``shares``) and context backoff weights for each order, unigrams first."""

    shares: list[SortedHashIndex]
    backoffs: list[SortedHashIndex]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct four-grams and their counts. Lower orders use continuation counts."""
        counts_by_order = []
        for order in range(NGRAM_ORDER, 0, -1):
            counts_by_order.insert(
                0,
                NgramCounts.whole(
                    ngrams, counts, np.sum(counts == 1), np.sum(counts == 2)
                ),
            )
            ngrams, counts = np.unique(_suffix(ngrams, order - 1), return_counts=True)
        return cls.of(counts_by_order)

    @classmethod
    def of(cls, counts_by_order: list[NgramCounts]) -> CharacterModel:
        """Build a model from per-order counts, unigrams first. A context's unassigned mass is its backoff weight."""
        discounted_probs, backoffs = [], []
        for stats in counts_by_order:
            contexts, first_idx, context_idx = np.unique(
                stats.ngrams >> SYMBOL_BITS, return_index=True, return_inverse=True
            )
            discounted_counts = stats.counts - stats.discount
            totals = stats.totals[first_idx]
            discounted_probs.append(
                SortedHashIndex.of(
                    stats.ngrams, discounted_counts / stats.totals, default=0
                )
            )
            backoffs.append(
                SortedHashIndex.of(
                    contexts,
                    (totals - np.bincount(context_idx, discounted_counts)) / totals,
                    default=1,
                )
            )
        return cls(discounted_probs, backoffs)


@dataclass(frozen=True)
class NgramLookupKeys:
    """Per-order suffix and context hashes for a batch of four-grams, sorted once and reused for every language."""

    suffixes: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ngrams: np.ndarray) -> NgramLookupKeys:
        suffixes = [_suffix(ngrams, order) for order in range(1, NGRAM_ORDER + 1)]
        return cls(
            [np.unique(mix_hash64(keys), return_inverse=True) for keys in suffixes],
            [
                np.unique(mix_hash64(keys >> SYMBOL_BITS), return_inverse=True)
                for keys in suffixes
            ],
        )

    def probabilities(self, model: CharacterModel) -> np.ndarray:
        """Return the probability of each four-gram's last symbol given its context. It is never zero."""
        probabilities = 2.0**-SYMBOL_BITS
        for (
            (ngram_hashes, ngram_idx),
            (context_hashes, context_idx),
            discounted_probs,
            backoffs,
        ) in zip(self.suffixes, self.contexts, model.shares, model.backoffs):
            backoff_weights = backoffs.get(context_hashes)[context_idx].astype(float)
            probabilities = (
                discounted_probs.get(ngram_hashes)[ngram_idx]
                + backoff_weights * probabilities
            )
        return probabilities


def compute_surprisal_bits(
    alphabet: Alphabet, models: list[CharacterModel], contexts: range, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the surprisal per text and model of symbols with context keys in ``contexts``, and the text lengths."""
    ngrams, offsets = alphabet.ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    unique_ngrams = encoded.dictionary.to_numpy()
    ngram_idx = encoded.indices.to_numpy().astype(np.intp)
    keys = context_keys(unique_ngrams)
    in_range_idx = np.flatnonzero((keys >= contexts.start) & (keys < contexts.stop))
    lookup_keys = NgramLookupKeys.of(unique_ngrams[in_range_idx])
    bits = np.zeros(len(unique_ngrams))
    bits_by_model = []
    for model in models:
        bits[in_range_idx] = -np.log2(lookup_keys.probabilities(model))
        bits_by_model.append(segment_sums(bits.take(ngram_idx), offsets))
    return np.column_stack(bits_by_model), np.diff(offsets)
