"""Test the radix trie against a dict, and exact deduplication against a Python reference."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    make_corpus_df,
    make_edge_case_rows,
    generate_prose,
    words_in,
)
from tests.support import assert_rows, settings
from tillhouse.llm import exact_dedup
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.radix_trie import RadixTrie

ROWS = [
    *make_edge_case_rows(),
    *((n, generate_prose(n % 40, 30) + " " * (n % 3)) for n in range(200)),
    *((n, "the same in a third of all rows") for n in range(200, 310)),
    (None, "the same in a third of all rows"),
    (400, "a b"),
    (401, "a\u00a0b"),
    (402, "A b"),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(words_in(text))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            row[2],
            min(group)[2],
            len(group),
            rank == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for rank, row in enumerate(sorted(group))
    ]


@given(st.lists(st.tuples(st.text("ab", min_size=5, max_size=5), st.integers(0, 20))))
def test_trie_behaves_like_dict(operations):
    trie, reference = RadixTrie(), {}
    for index, (text, prefix_len) in enumerate(operations):
        key = text.encode()
        assert trie.setdefault(key, index) == reference.setdefault(key, index)
        if prefix_len <= 5:
            expected_spill = {
                k: reference.pop(k)
                for k in list(reference)
                if not k.startswith(key[:prefix_len])
            }
            assert dict(trie.spill(keep=key[:prefix_len])) == expected_spill
        assert (trie.keys, trie.key_bytes) == (len(reference), 5 * len(reference))
    assert dict(trie.spill()) == reference


@pytest.mark.parametrize("trie_bytes", [1, 2**24])
def test_duplicates_match_reference_regardless_of_spill_frequency(spark, trie_bytes):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        result_df = find_exact_duplicates(make_corpus_df(spark, ROWS), trie_bytes)
        assert_rows(result_df.drop("key"), reference_exact_dedup(ROWS))


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    class ConstantHash:
        @staticmethod
        def xxh3_64_intdigest(_):
            return 7

    monkeypatch.setattr(exact_dedup, "xxhash", ConstantHash)
    assert_rows(
        find_exact_duplicates(make_corpus_df(spark, ROWS), 1).drop("key"),
        reference_exact_dedup(ROWS),
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    retained_rows = [(2, "a  b"), (2, "other"), (4, " "), (None, "alone")]
    docs = make_corpus_df(
        spark, [*retained_rows, (1, "ab"), (2, "a  b"), (3, "a b "), (0, None)]
    )
    assert_rows(drop_exact_duplicates(docs), make_corpus_df(spark, retained_rows))


def test_empty_input(spark):
    assert drop_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
