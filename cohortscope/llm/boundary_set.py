"""A compressed set of positions with rank and select, implemented as a Roaring bitmap (Lemire et al. 2016).

Positions are partitioned into chunks of 65,536. Each non-empty chunk uses the smallest of three container
types: a sorted array for sparse values, run-length encoding for consecutive values, or a bitmap otherwise.
Select finds the container by binary search over the cumulative cardinalities. All lookups are vectorized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortscope.llm.batches import sizes_to_offsets, find_run_offsets

CHUNK_BITS = 16
CHUNK_SIZE = 1 << CHUNK_BITS


class ArrayContainer:
    def __init__(self, mask: np.ndarray):
        self.members = np.flatnonzero(mask).astype(np.uint16)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, positions)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks]


class RunContainer:
    def __init__(self, boundaries: np.ndarray):
        self.starts = boundaries[::2].astype(np.uint16)
        self.before = sizes_to_offsets(boundaries[1::2] - boundaries[::2]).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        run_idx = np.maximum(np.searchsorted(self.starts, positions) - 1, 0)
        return np.clip(
            self.before[run_idx] + (positions - self.starts[run_idx]),
            0,
            self.before[run_idx + 1],
        )

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run_idx = np.searchsorted(self.before, ranks, "right") - 1
        return self.starts[run_idx] + (ranks - self.before[run_idx])


class BitmapContainer:
    def __init__(self, mask: np.ndarray):
        self.words = np.packbits(
            np.pad(mask, (0, CHUNK_SIZE - len(mask))), bitorder="little"
        ).view("<u8")
        self.before = sizes_to_offsets(np.bitwise_count(self.words))[:-1].astype(
            np.uint16
        )

    def _below(self, word_idx: np.ndarray, bit_idx: np.ndarray) -> np.ndarray:
        """Count the set bits in the bitmap that precede bit ``bit_idx`` of word ``word_idx``."""
        low_bits = (np.uint64(1) << bit_idx.astype(np.uint64)) - np.uint64(1)
        return self.before[word_idx].astype(np.int64) + np.bitwise_count(
            self.words[word_idx] & low_bits
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        return self._below(positions >> 6, positions & 63)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.before, ranks, "right") - 1
        bit_idx = np.zeros(len(ranks), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_idx += step * (self._below(word_idx, bit_idx + step) <= ranks)
        return 64 * word_idx + bit_idx


Container = ArrayContainer | RunContainer | BitmapContainer


def _build_smallest_container(mask: np.ndarray, cardinality: int) -> Container:
    is_boundary = np.diff(mask, prepend=False, append=False)
    array_bytes = 2 * cardinality
    run_bytes = 3 * np.count_nonzero(is_boundary)
    bitmap_bytes = CHUNK_SIZE // 8
    if run_bytes < min(array_bytes, bitmap_bytes):
        return RunContainer(np.flatnonzero(is_boundary))
    return (
        ArrayContainer(mask) if array_bytes <= bitmap_bytes else BitmapContainer(mask)
    )


def _group_indices(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value and the indices where it occurs."""
    order = np.argsort(values, kind="stable")
    return (
        (values[indices[0]], indices)
        for indices in np.split(order, find_run_offsets(values[order])[1:-1])
        if len(indices)
    )


class BoundarySet:
    """A compressed set of the positions where a boolean ``mask`` is true."""

    def __init__(self, mask: np.ndarray):
        chunks = [
            mask[start : start + CHUNK_SIZE]
            for start in range(0, len(mask), CHUNK_SIZE)
        ]
        cardinalities = np.array(
            [np.count_nonzero(chunk) for chunk in chunks], np.int64
        )
        self.keys = np.flatnonzero(cardinalities)
        self.containers = [
            _build_smallest_container(chunks[key], cardinalities[key])
            for key in self.keys
        ]
        self.before = sizes_to_offsets(cardinalities[self.keys])

    def __len__(self) -> int:
        return int(self.before[-1])

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the members strictly less than each position."""
        ranks = np.empty(len(positions), np.int64)
        for key, indices in _group_indices(positions >> CHUNK_BITS):
            container_idx = np.searchsorted(self.keys, key)
            ranks[indices] = self.before[container_idx]
            if container_idx < len(self.keys) and self.keys[container_idx] == key:
                ranks[indices] += self.containers[container_idx].rank(
                    positions[indices] % CHUNK_SIZE
                )
        return ranks

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the member at each zero-based rank."""
        if len(ranks) and not 0 <= ranks.min() <= ranks.max() < len(self):
            raise IndexError(f"The set has only {len(self)} members")
        positions = np.empty(len(ranks), np.int64)
        for container_idx, indices in _group_indices(
            np.searchsorted(self.before, ranks, "right") - 1
        ):
            local_positions = self.containers[container_idx].select(
                ranks[indices] - self.before[container_idx]
            )
            positions[indices] = self.keys[container_idx] * CHUNK_SIZE + local_positions
        return positions
