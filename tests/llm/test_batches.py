"""Test that rebatching preserves all rows and never splits a key group."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import words_in
from tillhouse.llm.batches import slice_by_bytes, split_words, rebatch_by_key


@settings(deadline=None)
@given(st.lists(st.integers(0, 8)).map(sorted), st.integers(1, 5), st.integers(1, 7))
def test_rebatch_by_key_does_not_split_groups(keys, batch_size, min_rows):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, ["key"], min_rows)
    ]
    assert sum(rebatched, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(rebatched))
    max_group_size = max(map(keys.count, keys), default=0)
    assert all(
        len(batch) <= min_rows + max_group_size + batch_size for batch in rebatched
    )


@settings(deadline=None)
@given(st.lists(st.text("aé\u00a0\x1c \t\n\v\f\r")))
def test_split_words_and_slice_by_bytes(texts):
    array = pa.array(texts, pa.string())
    words, counts = split_words(array)
    assert words.to_pylist() == [word for text in texts for word in words_in(text)]
    assert counts.tolist() == [len(words_in(text)) for text in texts]
    assert [
        text for row_slice in slice_by_bytes(array, 8) for text in texts[row_slice]
    ] == texts
