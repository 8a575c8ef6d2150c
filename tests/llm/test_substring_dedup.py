"""Tests for substring deduplication against a brute-force n-gram count."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    make_corpus_df,
    make_edge_case_rows,
    generate_prose,
    words_in,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.suffix_tree import find_maximal_repeats


def find_repeated_word_positions(texts, window):
    """Return (text index, word position) for every word in an n-gram that occurs more than once."""
    ngrams = {
        (text_idx, start): tuple(words[start : start + window])
        for text_idx, words in enumerate(map(words_in, texts))
        for start in range(len(words) - window + 1)
    }
    ngram_counts = Counter(ngrams.values())
    repeated_starts = (
        location for location, words in ngrams.items() if ngram_counts[words] > 1
    )
    return {
        (text_idx, start + offset)
        for text_idx, start in repeated_starts
        for offset in range(window)
    }


@settings(deadline=None)
@given(
    st.lists(st.text("ab  ", max_size=60), min_size=1, max_size=5), st.integers(1, 7)
)
def test_maximal_repeats_cover_exactly_the_repeated_ngrams(texts, min_length):
    spans = zip(*find_maximal_repeats(pa.array(texts), min_length))
    covered_positions = {
        (text_idx, pos) for text_idx, start, end in spans for pos in range(start, end)
    }
    assert covered_positions == find_repeated_word_positions(texts, min_length)


@pytest.mark.parametrize(
    ("window", "group_words"), [(35, 50_000), (35, 150), (9, 40), (1, 20)]
)
def test_deduplicated_text_matches_brute_force(spark, window, group_words):
    rng = random.Random(1)
    passage = generate_prose(0, 90)
    texts = [
        *(
            f"{generate_prose(n, n % 40)}\n{passage} {generate_prose(-n, n % 7)}"
            for n in range(100, 160)
        ),
        *(
            f"a{n}{k} {generate_prose(k, k)} z{n}{k}"
            for k in (33, 34, 35, 36)
            for n in range(2)
        ),
        *(" ".join(rng.choices("ab", [9, 1], k=300)) for _ in range(5)),
        f"{generate_prose(1, 50)} in between {generate_prose(1, 50)}",
        "once " * 35,
        "twice " * 36,
        "one two three " * 13,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    removed_positions = find_repeated_word_positions([text for _, text in rows], window)
    expected = Counter()
    for text_idx, (doc_id, text) in enumerate(rows):
        words = words_in(text)
        remaining_words = tuple(
            word
            for pos, word in enumerate(words)
            if (text_idx, pos) not in removed_positions
        )
        expected[
            doc_id, remaining_words, len(words), len(words) - len(remaining_words)
        ] += 1

    deduped_df = remove_repeated_spans(make_corpus_df(spark, rows), window, group_words)
    actual = collect_rows(deduped_df.select("doc_id", "text", "n_words", "n_removed"))
    assert (
        Counter((n, tuple(words_in(text)), *counts) for n, text, *counts in actual)
        == expected
    )


def test_preserves_surrounding_text_and_other_columns(spark):
    rows = [
        (1, " keep\tthis\n\na b\nc  and\n that "),
        (2, "a b c"),
        (3, None),
        (4, " \n"),
    ]
    deduped_df = remove_repeated_spans(make_corpus_df(spark, rows), window=3).select(
        "text", "key", "spans", "cut"
    )
    expected_texts = [" keep\tthis\n\nand\n that ", "", None, " \n"]
    assert_rows(
        deduped_df, [(text, "extra", "extra", "extra") for text in expected_texts]
    )


def test_downstream_filter_does_not_evaluate_udf_twice(spark, capsys):
    remove_repeated_spans(make_corpus_df(spark, [(1, "a b")])).filter(
        "n_removed < n_words"
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_empty_input(spark):
    assert remove_repeated_spans(make_corpus_df(spark, [])).isEmpty()
