"""Quality filtering with weak supervision, using only built-in DataFrame functions.

Each rule is a labeling function that votes good, votes bad, or abstains. Expectation-maximization
(EM) estimates each rule's accuracy from the agreement between rules, without labeled data (Dawid
and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm").
Documents are then classified by their posterior probability of being good, so a single unreliable
rule cannot filter one out.

The text is read once and never shuffled. The model is fitted on document counts per vote pattern,
and there are at most 3 ** len(rules) patterns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    store,
    text_or_empty,
    extract_words,
)
from tillhouse.llm.stop_words import STOP_WORDS

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_RULES = 12

# Priors, weighted by a pseudo-count of _PRIOR_DOCUMENTS: most documents are good, and a rule
# rarely rejects a good document but detects only some of the bad ones.
_PRIOR_DOCUMENTS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.95
_PRIOR_ACCURACY_ON_BAD = 0.5

_WORD_WITHOUT_LETTERS = (
    rf"(?<![^{WHITESPACE_CHARS}])[^{WHITESPACE_CHARS}\p{{L}}]++(?!\p{{L}})"
)


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on `compute_text_signals` columns. The rule abstains if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain. Always abstain on text with no words."""
        label = when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)
        return when(col("n_words") > 0, label).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols <= 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "word_length",
        "word_chars BETWEEN 3.5 * n_words AND 8 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    Rule(
        "repeated_lines",
        "n_lines > 2 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule("capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.4 * word_chars"),
    Rule(
        "stop_words",
        "n_stop_words >= 6",
        f"n_stop_words < 2 AND n_words >= {MIN_WORDS}",
    ),
    Rule("letters", "n_letterless <= 0.1 * n_words", "n_letterless > 0.25 * n_words"),
    Rule(
        "exclamations",
        "n_exclamations <= 0.03 * n_words",
        "n_exclamations > 0.2 * n_words",
    ),
    Rule(
        "clutter",
        "n_symbols + n_exclamations <= 0.02 * word_chars",
        "n_symbols + n_exclamations > 0.1 * word_chars",
    ),
    Rule(
        "sentences", "n_words <= 60 * n_sentences", "n_words > 100 * (n_sentences + 1)"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good documents and each rule's per-class accuracy."""

    rules: Sequence[Rule]
    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def probability(self) -> Column:
        """Return the posterior probability that a `compute_text_signals` row is a good document."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, good_accuracy, bad_accuracy in zip(
            self.rules, self.accuracy_on_good, self.accuracy_on_bad
        ):
            log_likelihood_ratios = [
                math.log((1 - good_accuracy) / bad_accuracy),
                0.0,
                math.log(good_accuracy / (1 - bad_accuracy)),
            ]
            log_odds += lit(log_likelihood_ratios)[rule.vote() + 1]
        return 1 / (1 + exp(-log_odds))


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `compute_text_signals` columns plus `base_failed`, `kept` and `quality_probability`.

    A document fails the base checks if it has fewer than MIN_WORDS words (including null and empty
    text) or if more than MAX_REPEAT_PERCENT of its words are in repeated phrases. Otherwise it is
    kept if its probability is at least `min_probability`. Text is never truncated, and duplicate
    rows and null IDs get no special handling. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    signals = store(compute_text_signals(docs))
    probability = fit_label_model(signals, rules).probability()
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    scored = signals.withColumns(
        {"base_failed": base_failed, "quality_probability": probability}
    )
    return scored.withColumn(
        "kept", ~base_failed & (col("quality_probability") >= min_probability)
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the counts used by the quality rules for each row of `docs`.

    Only lines containing a word are counted. `n_repeat_words` counts words covered by trigrams that
    occur more than once in the text, and `n_stop_words` counts distinct stop words.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("phrases")),
        "n_lines": size(lines),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_stop_words": size(array_intersect(words, lit(sorted(STOP_WORDS)))),
        "n_letterless": count_matches(_WORD_WITHOUT_LETTERS),
        "n_exclamations": count_matches("!"),
        "n_sentences": count_matches(rf"[.?](?![^{WHITESPACE_CHARS}])"),
    }
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumn("words", extract_words(text))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        )
        .withColumn("phrases", _sorted_trigrams(words))
        .select(
            "doc_id",
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
        )
    )


def fit_label_model(
    signals: DataFrame, rules: Sequence[Rule] = RULES, tolerance: float = 1e-7
) -> LabelModel:
    """Estimate rule accuracies, running EM until no posterior changes by more than `tolerance`.

    Abstentions contribute no evidence. Each rule is assumed to be no worse than chance, which
    prevents label switching between the good and bad classes.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(
        signals.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(-1, len(rules))
    doc_counts = np.array([count for _, count in pattern_counts], float)
    voted_good = votes > 0
    voted_bad = votes < 0
    voted = votes != 0

    def smooth_ratio(count: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
        return (count + _PRIOR_DOCUMENTS * prior) / (total + _PRIOR_DOCUMENTS)

    posterior = 0.5 ** voted_bad.sum(axis=1)
    while True:
        good_counts = doc_counts * posterior
        bad_counts = doc_counts * (1 - posterior)
        good_share = smooth_ratio(
            good_counts.sum(), doc_counts.sum(), _PRIOR_GOOD_SHARE
        )
        good_accuracy = smooth_ratio(
            good_counts @ voted_good, good_counts @ voted, _PRIOR_ACCURACY_ON_GOOD
        )
        bad_accuracy = np.maximum(
            smooth_ratio(
                bad_counts @ voted_bad, bad_counts @ voted, _PRIOR_ACCURACY_ON_BAD
            ),
            1 - good_accuracy,
        )
        log_odds = (
            np.log(good_share / (1 - good_share))
            + voted_good @ np.log(good_accuracy / (1 - bad_accuracy))
            + voted_bad @ np.log((1 - good_accuracy) / bad_accuracy)
        )
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        if np.all(np.abs(posterior - prev_posterior) <= tolerance):
            return LabelModel(
                rules, float(good_share), good_accuracy.tolist(), bad_accuracy.tolist()
            )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams as (`phrase`, `start`) structs, sorted so duplicates are adjacent."""
    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(
        transform(
            first_words,
            lambda word, i: struct(
                concat_ws(" ", word, words[i + 1], words[i + 2]).alias("phrase"),
                i.alias("start"),
            ),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    repeated = F.filter(
        trigrams,
        lambda trigram, i: (trigram["phrase"] == get(trigrams, i - 1)["phrase"])
        | (trigram["phrase"] == get(trigrams, i + 1)["phrase"]),
    )
    word_positions = transform(
        repeated["start"], lambda start: array(start, start + 1, start + 2)
    )
    return size(array_distinct(flatten(word_positions)))
