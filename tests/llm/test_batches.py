import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscope.llm.batches import TokenizedBatch, iter_slices
from tests.llm.corpus import split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\0", max_size=40), max_size=6))
def test_split_matches_reference_with_one_hash_per_distinct_word(texts):
    batch = TokenizedBatch.split(pa.array(["skipped", *texts])[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert batch.counts.tolist() == [len(split_words(text)) for text in texts]
    assert batch.spelled(np.arange(len(expected))).to_pylist() == expected
    assert (
        len(set(zip(expected, batch.hashes())))
        == len(set(expected))
        == len(set(batch.hashes()))
    )


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    first, second = "a" * 8, "b" * 8
    words = [
        first * 500 + "x",
        first * 500 + "y",
        first + first + second,
        first + second + first,
    ]
    assert len(set(TokenizedBatch.split(pa.array(words)).hashes())) == len(words)


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * size for size in (0, 4, 4, 4, 50, 0, 1)])
    assert [(part.start, part.stop) for part in iter_slices(texts, 10)] == [
        (0, 4),
        (4, 5),
        (5, 7),
    ]
