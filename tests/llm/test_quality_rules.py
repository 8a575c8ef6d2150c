"""Tests for text signals against a Python reference, and the label model against known accuracies."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import (
    make_corpus_df,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
    words_in,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm.quality_rules import (
    RULES,
    Rule,
    fit_label_model,
    evaluate_quality,
    compute_text_signals,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_text_signals(text):
    words = words_in(text)
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 2 * len(repeated_positions) > len(words)


def test_text_signals_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "<c> ", "\n", " \n", "a\r\n"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    scored_df = evaluate_quality(make_corpus_df(spark, rows))
    expected = [(doc_id, *reference_text_signals(text)) for doc_id, text in rows]
    assert_rows(scored_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    assert scored_df.filter(
        "base_failed AND kept OR quality_probability NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_rejects_only_junk_despite_noisy_rule(spark):
    rows = [(n, generate_prose(n, 200)) for n in range(150)] + [
        (-n, generate_junk(n, 200)) for n in range(1, 40)
    ]
    noisy_rule = Rule("whim", "doc_id % 2 = 0", "doc_id % 2 != 0")
    scored_df = evaluate_quality(make_corpus_df(spark, rows), [*RULES, noisy_rule])
    assert_rows(
        scored_df.select("doc_id", "kept"),
        [(doc_id, doc_id >= 0) for doc_id, _ in rows],
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    scored_df = evaluate_quality(
        make_corpus_df(spark, ((n, generate_prose(n, 60 + 5 * n)) for n in range(100)))
    )
    assert collect_rows(scored_df.groupBy("kept").count()) == [(True, 100)]


def test_label_model_recovers_known_accuracies_without_labels(spark):
    rng = random.Random(2)
    accuracies = [0.95, 0.85, 0.75, 0.6]

    def simulate_votes(true_label):
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return {
            "n_words": 1,
            "votes": [vote if rng.random() < 0.7 else 0 for vote in votes],
        }

    signals = pa.Table.from_pylist(
        [simulate_votes(1 if n % 10 < 7 else -1) for n in range(20_000)]
    )
    rules = [Rule(str(n), f"votes[{n}] = 1", f"votes[{n}] = -1") for n in range(4)]
    model = fit_label_model(spark.createDataFrame(signals), rules)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark, capsys):
    compute_text_signals(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert plan.count("sort_array") == 1


def test_empty_input(spark):
    assert evaluate_quality(make_corpus_df(spark, [])).isEmpty()
