"""Byte-pair encoding as a finite-state transducer, and an incremental UTF-8 decoder.

BPE is a regular function (Berglund and van der Merwe 2023): splitting a string at a token boundary and
encoding each side separately gives the same tokens. A streaming encoder therefore only needs to track the
candidates for the last boundary. Any position followed by a token prefix is a candidate, and each candidate
determines the tokens before it. The leading tokens common to all candidates are final and are emitted; the
remaining bytes form the state. The state spans only a few tokens, regardless of the input.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Mapping, Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortscope.llm.batches import (
    GOLDEN,
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    get_text_buffers,
)

MAX_TRANSITIONS = 500_000
SLOT_BITS = 21
# Longer pieces are too rare to benefit from vectorization, so they are encoded individually.
MAX_BATCHED_PIECE_LENGTH = 48

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
_END, _N_SYMBOLS = 256, 257


class Transducer:
    """BPE encoder driven by merge ``ranks``, which also serve as token ids and must cover every single byte.

    The full deterministic transducer is too large to build, so transitions are computed lazily and cached.
    The cache is cleared when it reaches ``max_transitions``, which affects speed but not results.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = MAX_TRANSITIONS
    ):
        self.ranks = ranks
        self.max_transitions = max_transitions
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.beginnings = {
            token[:size] for token in ranks for size in range(len(token))
        }
        self.symbols = [bytes([byte]) for byte in range(256)]
        self.transitions: dict[bytes, tuple[bytes, tuple[int, ...]]] = {}
        self.final_outputs: dict[bytes, tuple[int, ...]] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Return the token ids of one pre-tokenized piece. A piece in the vocabulary maps directly to its id."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        get_transition = self.transitions.get
        symbols = self.symbols
        state, ids = b"", []
        for byte in piece:
            buffer = state + symbols[byte]
            state, emitted = get_transition(buffer) or self._derive(buffer)
            ids += emitted
        ids += self._final_output(state)
        return ids

    def step(self, state: bytes, symbol: int) -> tuple[bytes, tuple[int, ...]]:
        """Return the next state and the ids to emit for a byte or the end-of-piece symbol."""
        if symbol == _END:
            return b"", self._final_output(state)
        buffer = state + self.symbols[symbol]
        return self.transitions.get(buffer) or self._derive(buffer)

    def _derive(self, buffer: bytes) -> tuple[bytes, tuple[int, ...]]:
        """Compute and cache the next state and the ids to emit for ``buffer``, a state plus one input byte."""
        if len(self.transitions) >= self.max_transitions:
            self.transitions.clear()
            self.final_outputs.clear()
        candidates = [
            self._final_output(buffer[:i])
            for i in range(len(buffer) + 1)
            if buffer[i:] in self.beginnings
        ]
        common_ids = commonprefix(candidates)
        transition = self.transitions[buffer] = (
            buffer[sum(map(self.sizes.get, common_ids)) :],
            common_ids,
        )
        return transition

    def _final_output(self, state: bytes) -> tuple[int, ...]:
        """Return the ids to emit at end of input by merging the state's bytes, lowest rank first, leftmost on ties."""
        if state not in self.final_outputs:
            get_rank = self.ranks.get
            parts = [self.symbols[byte] for byte in state]
            while len(parts) > 1:
                ranks = [
                    get_rank(left + right, math.inf) for left, right in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == math.inf:
                    break
                merge_idx = ranks.index(min_rank)
                parts[merge_idx] += parts.pop(merge_idx + 1)
            self.final_outputs[state] = tuple(map(get_rank, parts))
        return self.final_outputs[state]


class BatchTransducer:
    """Vectorized ``Transducer`` that advances every piece in a batch by one symbol per step.

    States are assigned ids when first seen, and transitions are cached in a fixed-size hash table. Each row holds
    the (state, symbol) key, the next state, and the offset and length of the output in ``emitted``. An entry
    evicted by a hash collision is fetched from the underlying transducer again when needed.
    """

    def __init__(self, transducer: Transducer, slot_bits: int = SLOT_BITS):
        self.machine = transducer
        self.slot_bits = slot_bits
        self.tokens = pa.array(transducer.ranks.keys(), pa.large_binary())
        self.table: np.ndarray | None = None

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Return the same token ids as ``Transducer.encode`` for each piece, packed as 32-bit integers."""
        if (
            self.table is None
            or max(len(self.states), len(self.emitted) // 8)
            > self.machine.max_transitions
        ):
            self._start_afresh()
        data, bounds = get_text_buffers(pieces)
        symbols = np.insert(data.astype(np.int16), bounds[1:], _END)
        symbol_offsets = bounds + np.arange(len(bounds))
        starts, lengths = np.zeros((2, len(symbols)), np.int32)

        token_idx = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        piece_starts = symbol_offsets[:-1]
        is_token = token_idx >= 0
        is_long = np.diff(bounds) > MAX_BATCHED_PIECE_LENGTH
        starts[piece_starts[is_token]], lengths[piece_starts[is_token]] = (
            token_idx[is_token],
            1,
        )
        for i in np.flatnonzero(is_long & ~is_token):
            starts[piece_starts[i]], lengths[piece_starts[i]] = self._output(
                self.machine.encode(pieces[i].as_py())
            )

        positions = piece_starts[~is_long & ~is_token]
        states = np.zeros(len(positions), np.int32)
        while len(positions):
            inputs = symbols[positions]
            _, states, starts[positions], lengths[positions] = self._transitions(
                states * _N_SYMBOLS + inputs
            ).T
            positions = positions[inputs != _END] + 1
            states = states[inputs != _END]

        emit_positions = np.flatnonzero(lengths)
        ids = np.frombuffer(self.emitted, np.int32)[
            concat_ranges(starts[emit_positions], lengths[emit_positions])
        ]
        return to_binary_array(ids, sizes_to_offsets(lengths)[symbol_offsets])

    def _start_afresh(self) -> None:
        self.states, self.state_numbers = [b""], {b"": 0}
        # Seed the output buffer with the vocabulary ids, for pieces that are a single token.
        self.emitted = array("i", self.machine.ranks.values())
        self.table = np.full((1 << self.slot_bits, 4), -1, np.int32)

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys.astype(np.uint64) * GOLDEN >> 64 - self.slot_bits).view(np.int64)
        rows = self.table.take(slots, axis=0)
        if len(misses := np.flatnonzero(rows[:, 0] != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            rows[misses] = self.table[slots[misses]] = np.array(
                list(map(self._row, missing_keys.tolist()))
            )[inverse]
        return rows

    def _row(self, key: int) -> tuple[int, ...]:
        state, ids = self.machine.step(self.states[key // _N_SYMBOLS], key % _N_SYMBOLS)
        state_id = self.state_numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return key, state_id, *self._output(ids)

    def _output(self, ids: Sequence[int]) -> tuple[int, int]:
        self.emitted.extend(ids)
        return len(self.emitted) - len(ids), len(ids)


class IncrementalUtf8Decoder:
    """Streaming UTF-8 decoder that handles tokens ending in the middle of a multi-byte character.

    The state is the incomplete character and the number of continuation bytes it still needs.
    Malformed bytes become U+FFFD, exactly as when decoding the whole input at once.
    """

    def __init__(self) -> None:
        self.unfinished, self.needed = b"", 0

    def feed(self, chunk: bytes) -> str:
        """Consume ``chunk`` and return the characters it completes."""
        buffer = self.unfinished + chunk
        # A character has at most four bytes, so earlier bytes cannot affect the state.
        for byte in chunk[-4:]:
            self._step(byte)
        return buffer[: len(buffer) - len(self.unfinished)].decode(errors="replace")

    def finish(self) -> str:
        remaining, self.unfinished, self.needed = self.unfinished, b"", 0
        return remaining.decode(errors="replace")

    def _step(self, byte: int) -> None:
        if 0x80 <= byte < 0xC0:
            self.unfinished, self.needed = self.unfinished + bytes([byte]), max(
                self.needed - 1, 0
            )
        else:
            self.unfinished, self.needed = bytes([byte]), (byte >= 0xC0) + (
                byte >= 0xE0
            ) + (byte >= 0xF0)
        if not self.needed:
            self.unfinished = b""
