import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscope.llm import bpe, queries
from cohortscope.llm.bpe_pieces import SPLIT_PATTERN, PreTokenizer
from cohortscope.llm.bpe_transducer import (
    BatchTransducer,
    Transducer,
    IncrementalUtf8Decoder,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    collect_rows,
    sha256,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def split():
    return PreTokenizer()


def test_corpus_encoding_matches_tiktoken_and_round_trips(
    spark, corpus_dir, texts, expected_ids
):
    actual = collect_by_id(queries.token_round_trips(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = np.array(expected_ids(text or ""), "<u4")
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(ids),
            sha256(ids.tobytes()),
            sha256(text or ""),
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.text("  \n\t\u00a0\u2003\x1c'slther.-=09é日本😀", max_size=30), max_size=5
    )
)
def test_edge_case_texts_match_tiktoken(encoder, expected_ids, texts):
    assert encoder(pa.array(texts, pa.string()))[1].to_pylist() == list(
        map(expected_ids, texts)
    )


FRAGMENTS = [*"  \n\u0085\u3000\x1c''stmd.7é日😀", "re", "ve", "ll", "'r", "'l", "S"]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5)
)
def test_pre_tokenizer_matches_split_pattern(split, texts):
    pieces, offsets = split(pa.array(texts, pa.string()))
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_splitting_matches_tiktoken_for_every_character(encoder, expected_ids):
    all_characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    # Punctuation and symbols are grouped with the apostrophe, while a letter or number leaves the contraction intact.
    texts = [
        f"{character}'s"
        for character in regex.findall(r"[^\p{Cn}\p{Co}]", all_characters)
    ]
    actual = encoder(pa.array(texts))[1].to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


def test_lookahead_and_transition_table_stay_bounded_on_long_pieces(
    vocabulary, expected_ids
):
    transducer = Transducer(vocabulary.ranks, max_transitions=500)
    for piece in (prose(1, 2000).replace(" ", ""), "-" * 5000, "a" * 5001):
        assert transducer.encode(piece.encode()) == expected_ids(piece)
        assert len(transducer.transitions) <= 500
        assert max(map(len, transducer.transitions)) <= 3 * max(
            map(len, vocabulary.ranks)
        )


def test_batch_transducer_handles_slot_collisions_and_table_resets(
    vocabulary, expected_ids
):
    transducer = BatchTransducer(
        Transducer(vocabulary.ranks, max_transitions=200), slot_bits=4
    )
    for seed in range(3):
        pieces = [
            *regex.findall(SPLIT_PATTERN, prose(seed, 400)),
            "=" * 47,
            "ab" * 24,
            "é" * 25,
            "日本語" * 40,
        ]
        packed = transducer.encode(pa.array(pieces).cast(pa.large_binary())).to_pylist()
        assert [np.frombuffer(ids, np.int32).tolist() for ids in packed] == list(
            map(expected_ids, pieces)
        )
        assert len(transducer.states) <= len("".join(pieces).encode())


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(list("aé日😀".encode() + b"\xc0\xed\xff")), max_size=6
        ).map(bytes)
    )
)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_decoder_emits_character_on_its_last_byte():
    decoder = IncrementalUtf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
    ]


def test_handles_edge_case_rows_and_invalid_token_ids(spark, vocabulary):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["<|endoftext|>", "<|endoftext|>", None], [1, 1, None])
    )
    assert [
        row["decoded"]
        for row in collect_rows(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    ] == ["<|endoftext|>", "<|endoftext|>", ""]
    round_trip_df = bpe.encode_and_decode(docs, vocabulary, keep=["kept", "token_ids"])
    assert [
        (row.kept, bool(row.token_ids))
        for row in round_trip_df.select("kept", "token_ids").collect()
    ] == [("extra", True), ("extra", True), ("extra", False)]
    letter_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    ids_df = spark.createDataFrame(
        [(None,), ([letter_id, -1, None, 10**6, lead_byte_id],)], "token_ids array<int>"
    )
    assert [row["decoded"] for row in collect_rows(bpe.decode(ids_df, vocabulary))] == [
        "",
        "a" + "\ufffd" * 4,
    ]
    assert collect_rows(bpe.encode(make_documents_df(spark, []), vocabulary)) == []


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.Vocabulary({b"a": 0})
