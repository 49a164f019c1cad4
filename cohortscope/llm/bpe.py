"""Byte-level BPE encoding and decoding of DataFrames using a given vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cohortscope.functions.columns import column
from cohortscope.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    broadcast,
    sliced_udf,
    iter_slices,
    get_text_buffers,
)
from cohortscope.llm.bpe_pieces import PreTokenizer
from cohortscope.llm.bpe_transducer import (
    BatchTransducer,
    Transducer,
    IncrementalUtf8Decoder,
)
from cohortscope.llm.frames import sanitized_text, with_struct_fields

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_TOKENS = 1_000_000
DECODE_CHUNK_TOKENS = 4096
_PRETOKENIZE_SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from tokens to their merge ranks, which also serve as token ids."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        if max(self.ranks.values()) >= MAX_TOKENS:
            raise ValueError(
                f"A vocabulary is broadcast, so its ids must be below {MAX_TOKENS}"
            )

    @classmethod
    def read(
        cls, filename: str = MULTILINGUAL_RANKS, directory: str | None = None
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def tokens_by_id(self) -> pa.Array:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())


class Encoder:
    """Encodes a batch slice by running the transducer on its deduplicated pre-tokens. Reused for the worker's lifetime."""

    def __init__(self, vocabulary: Vocabulary):
        self.split = PreTokenizer()
        self.transducer = BatchTransducer(Transducer(vocabulary.ranks))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        pretokens, pretoken_offsets = self.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        distinct = dict_encoded.dictionary
        packed = pa.concat_arrays(
            [
                self.transducer.encode(distinct[row_slice])
                for row_slice in iter_slices(distinct, _PRETOKENIZE_SLICE_BYTES)
            ]
        )
        data, byte_offsets = get_text_buffers(packed.take(dict_encoded.indices))
        token_offsets = (byte_offsets[pretoken_offsets] // 4).astype(np.int32)
        return np.diff(token_offsets), pa.ListArray.from_arrays(
            token_offsets, data.view(np.int32)
        )


def _decode(ids: pa.ListArray, tokens_by_id: pa.Array) -> list[str]:
    flat_ids = ids.flatten()
    in_range = pc.and_(
        pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens_by_id))
    )
    data, byte_offsets = get_text_buffers(
        tokens_by_id.take(pc.if_else(in_range, flat_ids, None)).fill_null(
            "\ufffd".encode()
        )
    )
    token_offsets = sizes_to_offsets(
        pc.list_value_length(ids).fill_null(0).to_numpy()
    ).tolist()
    decoder, texts = IncrementalUtf8Decoder(), []
    for token_start, token_end in zip(token_offsets, token_offsets[1:]):
        chunk_offsets = byte_offsets[
            [*range(token_start, token_end, DECODE_CHUNK_TOKENS), token_end]
        ].tolist()
        chunks = [
            decoder.feed(data[start:stop].tobytes())
            for start, stop in zip(chunk_offsets, chunk_offsets[1:])
        ]
        texts.append("".join(chunks) + decoder.finish())
    return texts


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` columns, matching tiktoken for the same ranks and split pattern.

    Special token strings are encoded as ordinary text. Null and empty texts produce no tokens.
    """
    encoder_bc = broadcast(docs_df.sparkSession, Encoder(vocabulary))
    encode_udf = sliced_udf(
        lambda texts: encoder_bc.value(texts), "n_tokens bigint, token_ids array<int>"
    )
    return with_struct_fields(docs_df, encode_udf(sanitized_text()))


def decode(
    df: DataFrame, vocabulary: Vocabulary, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column. This is the inverse of ``encode``.

    Null and empty lists decode to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    tokens_bc = broadcast(df.sparkSession, vocabulary.tokens_by_id())
    decode_udf = sliced_udf(
        lambda ids: [_decode(ids, tokens_bc.value)], "decoded string", SLICE_BYTES // 4
    )
    return with_struct_fields(df, decode_udf(column(token_ids_col).cast("array<int>")))


def _ids_to_binary(ids: pa.ListArray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * ids.offsets.to_numpy()),
        pa.py_buffer(ids.values.to_numpy().astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def encode_and_decode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Return the ``keep`` columns, the ``encode`` and ``decode`` outputs, and a ``round_trip`` text equality flag.

    Both steps run in one Python worker and stream their output, which uses far less memory than chaining them.
    If ``packed`` is true, ``token_ids`` is binary in the little-endian uint32 format that training data loaders expect.
    Null text is treated as empty, and output columns overwrite ``keep`` columns of the same name.
    """
    codec_bc = broadcast(
        docs_df.sparkSession, (Encoder(vocabulary), vocabulary.tokens_by_id())
    )
    ids_type = "binary" if packed else "array<int>"
    added_schema = StructType.fromDDL(
        f"n_tokens bigint, token_ids {ids_type}, decoded string, round_trip boolean"
    )
    input_df = docs_df.select(
        sanitized_text(),
        *(column(name) for name in keep if name.lower() not in added_schema.names),
    )
    output_schema = StructType(input_df.schema.fields[1:] + added_schema.fields)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_by_id = codec_bc.value
        for texts, *passthrough_cols in (
            batch[row_slice].columns
            for batch in batches
            for row_slice in iter_slices(batch[0])
        ):
            n_tokens, ids = encoder(texts)
            decoded = pa.array(_decode(ids, tokens_by_id), texts.type)
            results = [
                n_tokens.astype(np.int64),
                _ids_to_binary(ids) if packed else ids,
                decoded,
                pc.equal(decoded, texts),
            ]
            yield pa.record_batch([*passthrough_cols, *results], output_schema.names)

    return input_df.mapInArrow(process_batches, output_schema)
