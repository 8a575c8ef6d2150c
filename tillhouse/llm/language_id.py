"""Language identification using a single bit-sliced Bloom filter for all languages.

Each filter cell stores one bit per language, so the bitwise AND of an n-gram's cells gives the mask
of all languages containing it in a single lookup. A text's hits are counted per language and
corrected for that language's false positive rate, and the language with the most hits is predicted.
Features are byte 4-grams of the text, normalised to lowercase letters and single spaces.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from tillhouse.llm.batches import (
    Batches,
    get_parent_indices,
    get_run_offsets,
    slice_by_bytes,
    get_text_bytes,
)
from tillhouse.llm.corpus import (
    apply_arrow_udf,
    evaluate_once,
    unique_column_name,
    store,
    text_or_empty,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# One arbitrary odd multiplier for each of the filter's multiply-shift hash functions.
_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
_NGRAM_BYTES = 4
_SPACE = ord(" ")
_NORMALISED_BYTES = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_COUNT_BATCH_BYTES = 2**22


@dataclass(frozen=True, eq=False)
class LanguageFilter:
    """A trained Bloom filter for language identification.

    `languages` is sorted by descending frequency. `masks` has one row of cells per eight languages.
    """

    languages: Sequence[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: str | Column = "text") -> Column:
        """Return a struct column of `lang_pred` and `score`. See `with_language` for details."""
        return apply_arrow_udf(
            self._predict, "lang_pred string, score double", text_or_empty(text)
        )

    def corrected_hits(self, texts: pa.Array) -> np.ndarray:
        """Return an unbiased estimate of the number of matching n-grams per text and language."""
        ngrams, ngram_counts = _extract_ngrams(texts)
        cell_indices = _hash_to_cells(ngrams, self.masks.shape[1])
        bin_offsets = get_parent_indices(ngram_counts) * 256
        hits = []
        for row in self.masks:
            masks = np.bitwise_and.reduce(
                [row.take(indices) for indices in cell_indices]
            )
            mask_counts = np.bincount(bin_offsets + masks, minlength=len(texts) * 256)
            hits.append(mask_counts.reshape(-1, 256).astype(float) @ _BYTE_TO_BITS)
        observed_hits = np.hstack(hits)[:, : len(self.languages)]
        fp_rates = self.false_positive_rates
        return (observed_hits - ngram_counts[:, None] * fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        for chunk in slice_by_bytes(texts) if self.languages else []:
            hits = self.corrected_hits(texts[chunk]).clip(min=0)
            lang_ids[chunk] = np.where(
                has_letters[chunk], hits.argmax(axis=1), lang_ids[chunk]
            )
            scores[chunk] = (
                has_letters[chunk] * hits.max(axis=1) / (hits.sum(axis=1) + 1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_filter(
    examples: DataFrame,
    cell_bits: int = 20,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.2,
) -> LanguageFilter:
    """Train a filter with `2 ** cell_bits` cells on all `examples` (`text`, `lang`).

    An n-gram is added for a language if its relative frequency in that language is at least
    `min_rate`, and at least `min_relative_rate` times its highest in any language. The second
    condition filters out quoted foreign text. Rows with a null `lang` or no n-grams are ignored,
    and rows are not deduplicated. Only the filter is collected to the driver: one bit per cell and
    language, for at most MAX_LANGUAGES languages.
    """
    labelled = examples.filter(col("lang").isNotNull()).select(
        "lang", text_or_empty().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "lang string, gram bigint, n bigint"
    )
    counts = store(partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    sorted_totals = (
        totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(sorted_totals) > MAX_LANGUAGES:
        raise ValueError(f"A filter holds at most {MAX_LANGUAGES} languages")
    languages = [row.lang for row in sorted_totals]

    num_cells = 2**cell_bits
    vocabulary = (
        counts.join(broadcast(totals), "lang")
        .withColumn("rate", col("n") / col("total"))
        .filter(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") >= min_relative_rate * col("highest"))
    )
    # Each vocabulary has at most 1 / min_rate n-grams, so its bit slice can be built in one task.
    by_language = vocabulary.select("lang", "gram").groupBy("lang")
    bit_slices = by_language.applyInArrow(
        lambda group: _build_bit_slice(num_cells, group), "lang string, bits binary"
    )

    masks = np.zeros((-(-len(languages) // 8), num_cells), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, packed in bit_slices.collect():
        index = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[index // 8] |= bits << (index % 8)
        fp_rates[index] = bits.mean() ** len(_HASH_MULTIPLIERS)
    return LanguageFilter(languages, masks, fp_rates)


def with_language(docs: DataFrame, language_filter: LanguageFilter) -> DataFrame:
    """Add the predicted language (`lang_pred`) and its smoothed share of all hits (`score`).

    Each row is classified independently from its full text. The result is `und` with score 0 if the
    text is null or has no letters, or if the filter has no languages. Ties go to the language with
    the most training text. Existing `lang_pred` and `score` columns are overwritten.
    """
    temp_col = unique_column_name(docs, "guess")
    predictions = docs.withColumn(temp_col, evaluate_once(language_filter.predict()))
    return predictions.withColumns(
        {c: col(temp_col)[c] for c in ("lang_pred", "score")}
    ).drop(temp_col)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of all texts as a flat uint32 array, and the n-gram count per text."""
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = get_text_bytes(pc.binary_join_element_wise("", lowercased, "", " "))
    data = _NORMALISED_BYTES.take(data)
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    counts = np.maximum(lengths - _NGRAM_BYTES + 1, 0)

    data = np.append(data[keep_mask], np.zeros(_NGRAM_BYTES, np.uint8))
    sliding_windows = np.ndarray(len(data) - _NGRAM_BYTES, "<u4", data, strides=1)
    run_lengths = np.column_stack([counts, lengths - counts]).ravel()
    return (
        sliding_windows[np.repeat(np.tile([True, False], len(texts)), run_lengths)],
        counts,
    )


def _hash_to_cells(ngrams: np.ndarray, num_cells: int) -> list[np.ndarray]:
    ngrams = ngrams ^ (ngrams >> 15)
    return [
        (ngrams * np.uint32(multiplier)) >> (33 - num_cells.bit_length())
        for multiplier in _HASH_MULTIPLIERS
    ]


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts, _COUNT_BATCH_BYTES):
                ngrams = np.sort(_extract_ngrams(texts[chunk])[0])
                run_offsets = get_run_offsets(ngrams)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(run_offsets) - 1),
                        "gram": ngrams[run_offsets[:-1]].astype(np.int64),
                        "n": np.diff(run_offsets),
                    }
                )


def _build_bit_slice(num_cells: int, vocabulary: pa.Table) -> pa.Table:
    bits = np.zeros(num_cells, bool)
    bits[
        np.concatenate(
            _hash_to_cells(vocabulary["gram"].to_numpy().astype(np.uint32), num_cells)
        )
    ] = True
    return pa.table(
        {"lang": vocabulary["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
    )
