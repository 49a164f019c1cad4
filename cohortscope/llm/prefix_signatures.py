"""Prefix-filter signatures for set similarity joins. Any two similar sets share at least one signature.

Tokens (here shingles) are sorted by ascending frequency and grouped into frequency classes. A rare token
is a signature by itself. Frequent tokens would generate too many candidate pairs, so they are used only in
combinations of two or three, and the prefix is extended to compensate (partitioned k-wise signatures,
Wang et al. 2016). To limit the number of combinations, each class is hash-partitioned, with more partitions
for larger sets, and tokens are combined only within a partition.

A prefix's coverage is the number of its tokens that another set must be missing to share none of its signatures.
The prefix ends once its coverage exceeds the number a similar set can be missing, so there are no false negatives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from cohortscope.llm.shingles import SharedShingles


@dataclass(frozen=True)
class PrefixScheme:
    """Signature scheme for a Jaccard ``threshold``.

    Tokens in up to ``class_limits[0]`` sets are used singly, those in up to ``class_limits[1]`` in pairs, and so on.
    """

    threshold: Fraction
    class_limits: Sequence[int]

    def min_overlap(self, size):
        """Return the minimum number of tokens that a set of this size must share with a similar set."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def signatures(self, shared: SharedShingles) -> dict[int, int]:
        """Map each signature to an upper bound on the overlap with a set that shares no earlier signature.

        Tokens unique to this set sort first. They count towards the coverage but cannot produce a match.
        """
        min_overlap = self.min_overlap(shared.size)
        tokens = shared.shingles.tolist()
        arities = (1 + np.searchsorted(self.class_limits, shared.frequencies)).tolist()
        n_rare = arities.count(1)
        overlap_bounds = range(len(tokens), min_overlap - 1, -1)
        signatures = dict(zip(tokens[:n_rare], overlap_bounds))
        if n_rare < len(overlap_bounds):
            # A pair is matched in the size band of its smaller set.
            for band in range(min_overlap.bit_length(), shared.size.bit_length() + 1):
                if not self._extend(
                    signatures, tokens[n_rare:], arities[n_rare:], min_overlap, band
                ):
                    # Fall back to the standard prefix so that two sets too small for a full prefix still match.
                    signatures |= zip(tokens, overlap_bounds)
        return signatures

    def _extend(
        self,
        signatures: dict[int, int],
        tokens: list[int],
        arities: list[int],
        min_overlap: int,
        band: int,
    ) -> bool:
        """Add combinations of frequent tokens to ``signatures`` and return whether they complete the prefix."""
        n_partitions = max(1, int(2 ** (band - 1) * (1 / self.threshold - 1)))
        partitions = defaultdict(list)
        overlap_bound = len(tokens)
        for token, arity in zip(tokens, arities):
            partition_tokens = partitions[arity, token % n_partitions]
            for other_tokens in combinations(partition_tokens, arity - 1):
                signatures.setdefault(
                    (token + sum(other_tokens) + band) % 2**64, overlap_bound
                )
            partition_tokens.append(token)
            overlap_bound -= len(partition_tokens) >= arity
            if overlap_bound < min_overlap:
                return True
        return False
