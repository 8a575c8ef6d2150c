"""Tests for language identification on unseen texts."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.samples import (
    SYLLABLES_BY_LANGUAGE,
    make_corpus_df,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm.language_id import train_language_filter, with_language

EXAMPLES = [
    (generate_prose(n, 200, lang), lang)
    for lang in SYLLABLES_BY_LANGUAGE
    for n in range(20)
]


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string").coalesce(2)


@pytest.fixture(scope="module")
def language_filter(spark):
    mixed_language_rows = [
        (generate_prose(n, 3_000, "en") + generate_prose(n, 50, "de"), "en")
        for n in range(20)
    ]
    edge_case_rows = [(None, "en"), ("", "xx"), (generate_prose(1, 500, "de"), None)]
    return train_language_filter(
        make_examples_df(spark, EXAMPLES + mixed_language_rows + edge_case_rows)
    )


def test_classifies_unseen_texts_despite_foreign_quotations(spark, language_filter):
    expected = [
        (generate_prose(n, n - 90, lang), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(100, 140)
    ]
    expected += [
        (generate_prose(7, 100, "ru").upper(), "ru"),
        (generate_prose(8, 500) + generate_prose(8, 5_000, "de"), "de"),
    ]
    predictions_df = with_language(
        make_corpus_df(spark, ((0, text) for text, _ in expected)), language_filter
    )
    assert_rows(predictions_df.select("text", "lang_pred"), expected)


def test_only_texts_without_letters_are_undetermined(spark, language_filter):
    predictions_df = with_language(
        make_corpus_df(spark, make_edge_case_rows()), language_filter
    )
    assert_rows(predictions_df.select("doc_id", "text"), make_edge_case_rows())
    rows = collect_rows(predictions_df.select("text", "lang_pred", "score", "guess"))
    for text, lang, score, extra in rows:
        assert lang in (
            SYLLABLES_BY_LANGUAGE if any(map(str.isalpha, text or "")) else ["und"]
        )
        assert 0 <= score <= 1 and extra == "extra"


def test_corrects_for_false_positives_in_undersized_filter(spark):
    undersized_filter = train_language_filter(
        make_examples_df(spark, EXAMPLES), cell_bits=11
    )
    assert undersized_filter.false_positive_rates.max() > 0.2
    unknown_text = "".join(random.Random(1).choices("bcjkqvwxyz", k=20_000))
    assert np.abs(
        undersized_filter.corrected_hits(pa.array([unknown_text]))
    ).max() < 0.1 * len(unknown_text)


def test_supports_more_than_eight_languages(spark):
    def generate_text(alphabet, seed):
        return "".join(random.Random(seed).choices(alphabet + " ", k=600))

    alphabets = [string.ascii_lowercase[n : n + 3] for n in range(20)]
    trained_filter = train_language_filter(
        make_examples_df(spark, [(generate_text(a, 1), a) for a in alphabets])
    )
    docs_df = make_corpus_df(
        spark, ((n, generate_text(a, 2)) for n, a in enumerate(alphabets))
    )
    assert_rows(
        with_language(docs_df, trained_filter).select("doc_id", "lang_pred"),
        enumerate(alphabets),
    )


def test_empty_input(spark, language_filter):
    untrained_filter = train_language_filter(make_examples_df(spark, []))
    predictions_df = with_language(
        make_corpus_df(spark, [(1, "some words")]), untrained_filter
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("und", 0.0)])
    assert with_language(make_corpus_df(spark, []), language_filter).isEmpty()
