"""A compression-based document quality classifier.

One Zstandard dictionary is trained on text labelled good and another on text labelled bad. The
bytes saved by the good dictionary relative to the bad one, per byte of text, are mapped to a
probability by a fitted logistic curve. Scoring takes one pass over the texts, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillhouse.llm.corpus import apply_arrow_udf, evaluate_once, text_or_empty

DICTIONARY_BYTES = 2**14

# Compress in chunks; otherwise a long text would mostly match itself rather than the dictionary.
_CHUNK_BYTES = 512
# Smooth each score with this many bytes of typical text, since short texts give little evidence.
_PRIOR_BYTES = 200


@dataclass(frozen=True)
class CompressionClassifier:
    """A trained model: two dictionaries, the median savings per byte, and the calibration."""

    good: bytes
    bad: bytes
    typical_saving: float
    slope: float
    intercept: float

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text is good.

        Null and empty texts receive the score of a typical text.
        """
        return apply_arrow_udf(
            self._probabilities, "double", text_or_empty(text).cast("binary")
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        bytes_saved, lengths = _compute_savings(
            texts.to_numpy(zero_copy_only=False), self.good, self.bad
        )
        savings_per_byte = _smoothed_savings_per_byte(
            bytes_saved, lengths, self.typical_saving
        )
        return pa.array(_sigmoid(self.slope * savings_per_byte + self.intercept))


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6_000,
    excerpt_chars: int = 2_000,
) -> CompressionClassifier:
    """Train on the documents that `labels` (`doc_id`, `quality`) marks as good (1) or bad (0).

    Training samples at most `max_rows` documents and an excerpt of `excerpt_chars` from each, both
    by hash. Half of each class trains its dictionary, and the other half calibrates the score.
    Null ids and labels are skipped, and rows are deduplicated. If either class has fewer than two
    examples, the model falls back to a constant score: the smoothed fraction of good labels, or
    0.8 if there are no examples.
    """
    sample = _sample_training_data(docs, labels, max_rows, excerpt_chars)
    good_texts, bad_texts = (
        [text for text, quality in sample if quality == label] for label in (1, 0)
    )
    if min(len(good_texts), len(bad_texts)) < 2:
        odds = (len(good_texts) + 0.8) / (len(bad_texts) + 0.2)
        return CompressionClassifier(b"", b"", 0.0, 0.0, float(np.log(odds)))

    shared_lines = _distinct_lines(good_texts[::2]) & _distinct_lines(bad_texts[::2])
    dictionaries = _build_dictionary(good_texts[::2], shared_lines), _build_dictionary(
        bad_texts[::2], shared_lines
    )
    bytes_saved, lengths = _compute_savings(
        good_texts[1::2] + bad_texts[1::2], *dictionaries
    )
    typical_saving = float(np.median(bytes_saved / np.maximum(lengths, 1)))
    is_good = np.arange(len(bytes_saved)) < len(good_texts[1::2])
    calibration = _calibrate(
        _smoothed_savings_per_byte(bytes_saved, lengths, typical_saving), is_good
    )
    return CompressionClassifier(*dictionaries, typical_saving, *calibration)


def with_quality_score(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = 0.7
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score` >= `threshold`, otherwise 0) to `docs`.

    Each row is scored independently on its full text. Columns with these names are overwritten.
    """
    scored = docs.withColumn("score", evaluate_once(classifier.score()))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, unchanged."""
    return docs.filter(classifier.score() >= threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, excerpt_chars: int
) -> list[tuple[bytes, int]]:
    """Collect a deterministic sample of (excerpt, label) pairs.

    Ids are sampled first so that a bounded broadcast join can avoid shuffling the texts.
    """
    sample_hash = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_hash, "quality")
        .limit(max_rows)
    )
    text = text_or_empty()
    start = pmod(sample_hash, greatest(length(text) - excerpt_chars, lit(0)) + 1) + 1
    excerpt = substring(text, start.cast("int"), excerpt_chars).cast("binary")
    rows = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy(sample_hash, "quality")
        .agg(F.min(excerpt))
        .collect()
    )
    return [(bytes(text), quality) for _, quality, text in sorted(rows)]


def _split_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _distinct_lines(texts: Sequence[bytes]) -> set[bytes]:
    return {line for text in texts for line in text.split(b"\n")}


def _build_dictionary(texts: Sequence[bytes], shared_lines: set[bytes]) -> bytes:
    """Train a dictionary, excluding uninformative lines found in both classes, such as notices."""
    filtered_texts = (
        b"\n".join(line for line in text.split(b"\n") if line not in shared_lines)
        for text in texts
    )
    chunks = [chunk for text in filtered_texts for chunk in _split_chunks(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data, so fall back to using the raw text as the dictionary.
        return b"".join(chunks)[:DICTIONARY_BYTES]


def _compute_savings(
    texts: Sequence[bytes], good_dict: bytes, bad_dict: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes saved by `good_dict` over `bad_dict` and the length of each text."""
    # Count only long matches, because short ones occur in any dictionary of the same language.
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3,
        source_size=_CHUNK_BYTES,
        dict_size=DICTIONARY_BYTES,
        min_match=7,
        write_dict_id=False,
    )

    def get_compressed_sizes(dictionary: bytes) -> np.ndarray:
        compress = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            compression_params=parameters,
        ).compress
        return np.array(
            [sum(map(len, map(compress, _split_chunks(text)))) for text in texts], float
        )

    return get_compressed_sizes(bad_dict) - get_compressed_sizes(good_dict), np.array(
        [len(text) for text in texts], float
    )


def _smoothed_savings_per_byte(
    bytes_saved: np.ndarray, lengths: np.ndarray, typical_saving: float
) -> np.ndarray:
    return (bytes_saved + _PRIOR_BYTES * typical_saving) / (lengths + _PRIOR_BYTES)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _calibrate(savings: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept by Platt scaling, whose soft targets keep both finite."""
    num_good = is_good.sum()
    num_bad = (~is_good).sum()
    targets = np.where(is_good, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2))
    design_matrix = np.column_stack([savings, np.ones(len(savings))])

    def loss(weights: np.ndarray) -> float:
        log_odds = design_matrix @ weights
        return np.sum(np.logaddexp(0, log_odds) - targets * log_odds)

    weights = np.zeros(2)
    while True:
        probabilities = _sigmoid(design_matrix @ weights)
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix
        step = np.linalg.lstsq(hessian, design_matrix.T @ (targets - probabilities))[0]
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights += step
