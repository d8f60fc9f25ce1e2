import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.batches import rebatch_by_key
from erario.llm.words import ALPHANUMERIC, shingle_sets, word_hashes
from tests.llm.support import shingles

TEXTS_STRATEGY = st.lists(
    st.text("aAb \n\x00é.", max_size=60) | st.text("ab", min_size=7, max_size=26),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes = word_hashes(pa.array(["cut off", *texts])[1:], ALPHANUMERIC)
    words = [re.findall(r"[a-zé]+", text.replace("A", "a")) for text in texts]
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip((word for row in words for word in row), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [
        set(row.tolist())
        for row in shingle_sets(pa.array(texts, pa.large_string()), 3).rows()
    ]
    raw_sets = [shingles(text, 3) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30).map(sorted), st.integers(1, 7))
def test_rebatching_keeps_each_key_in_one_batch(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))
