"""Exact substring deduplication using prefix-partitioned suffix trees.

The suffix tree of a corpus is too large for one machine, so suffixes are partitioned by prefix into
groups that fit in a task, and the prefix is extended for oversized groups (Mansour et al., "ERA:
efficient serial and parallel suffix tree construction for very long strings"). Each group's subtree
is built from the actual words, and internal nodes at least one window deep identify the repeats.

Partitioning each suffix by its own leading words would shuffle a full window of text per suffix.
Instead, the partition key is the window's minimizer: the prefix with the smallest hash among the
suffixes starting in that window. Identical windows have the same minimizer and are still colocated,
while adjacent windows usually share a minimizer and are shuffled as one segment of text. Prefixes
are counted first, so no text is shuffled for a prefix that occurs only once. Hashes only control
partitioning; repeats are always determined by comparing words.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, struct, when

from tillhouse.llm.batches import (
    Batches,
    hash_words,
    list_lengths,
    mix,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    slice_batches,
    slice_by_bytes,
    rolling_reduce,
    split_words,
    get_text_bytes,
    rebatch_by_key,
)
from tillhouse.llm.corpus import (
    KEY_TYPE,
    apply_arrow_udf,
    evaluate_once,
    row_key,
    unique_column_name,
    store,
    text_or_empty,
)
from tillhouse.llm.suffix_tree import find_maximal_repeats
from tillhouse.operators.joins import aggregate_by_key, union_by_name

_SPAN_SCHEMA = f"key {KEY_TYPE}, start int, end int"
_MAX_WINDOWS_PER_SEGMENT = 128


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, max_group_words: int = 200_000
) -> DataFrame:
    """Remove from `text` every span of `window` words that occurs more than once in the corpus.

    Repeats are detected on the original input, and all occurrences are removed, including those
    within a single document. Each word is removed with its trailing whitespace, and the remaining
    text is unchanged. Adds or overwrites `n_words` (the original word count) and `n_removed`. Other
    columns are preserved.

    Text shorter than `window` words is unchanged, and null text stays null. Text of any length is
    searched in full. Duplicate rows count as repeats of each other, and null IDs get no special
    handling. Empty input returns an empty DataFrame. `max_group_words` limits the subtree size and
    affects only performance.
    """
    key_col, spans_col, result_col = (
        unique_column_name(docs, name) for name in ("key", "spans", "cut")
    )
    repeated_spans = find_repeated_spans(docs, window, max_group_words)
    spans_by_doc = repeated_spans.groupBy(col("key").alias(key_col)).agg(
        collect_set(struct("start", "end")).alias(spans_col)
    )
    schema = "text string, n_words bigint, n_removed bigint"
    return (
        docs.withColumn(key_col, row_key())
        .join(store(spans_by_doc), key_col, "left")
        .withColumn(
            result_col,
            evaluate_once(
                apply_arrow_udf(_remove_spans, schema, text_or_empty(), spans_col)
            ),
        )
        .withColumn("text", when(col("text").isNotNull(), col(result_col)["text"]))
        .withColumns({name: col(result_col)[name] for name in ("n_words", "n_removed")})
        .drop(key_col, spans_col, result_col)
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 35, max_group_words: int = 200_000
) -> DataFrame:
    """Return the word spans [`start`, `end`) covered by repeated windows, with their row `key`.

    Spans may overlap. Together they cover exactly the words that `remove_repeated_spans` removes.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    prefix_length = (window + 1) // 2
    segments = _find_candidate_segments(docs, window, prefix_length, max_group_words)
    small_group_dfs, duplicate_dfs = [], []
    while not (oversized := segments.filter("crowded")).isEmpty():
        small_group_dfs.append(segments.filter("NOT crowded"))
        # Identical segments map to the same leaves, so record them as repeats and deduplicate.
        first = F.min(struct("key", "start", "prefix")).alias("first")
        deduplicated = store(
            aggregate_by_key(oversized, "text", count("*").alias("copies"), first)
        )
        duplicate_dfs.append(
            oversized.join(deduplicated.filter("copies > 1"), "text", "left_semi")
        )
        segments = deduplicated.select("first.*", "text")
        if prefix_length == window:
            break
        prefix_length = min(window, prefix_length + window // 4 + 1)
        segments = store(
            _filter_shared_prefixes(
                store(_segment_by_prefix(segments, window, prefix_length, True)),
                max_group_words,
            )
        )

    repeated_spans = (
        union_by_name(*small_group_dfs, segments)
        .select("prefix", "key", "start", "text")
        .repartition("prefix")
        .sortWithinPartitions("prefix")
        .mapInArrow(partial(_search_subtrees, window), _SPAN_SCHEMA)
    )
    return union_by_name(
        repeated_spans, *(df.select(repeated_spans.columns) for df in duplicate_dfs)
    )


def _find_candidate_segments(
    docs: DataFrame, window: int, length: int, max_group_words: int
) -> DataFrame:
    """Return segments whose prefix occurs more than once, fetching text only for those segments."""
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    segments = store(
        _segment_by_prefix(texts.withColumn("start", lit(0)), window, length, False)
    )
    segments_agg = collect_set(struct("start", "end", "prefix", "crowded")).alias(
        "stretches"
    )
    candidates_by_doc = store(
        _filter_shared_prefixes(segments, max_group_words)
        .groupBy("key")
        .agg(segments_agg)
    )
    candidates = texts.join(candidates_by_doc, "key").mapInArrow(
        _extract_segment_texts,
        f"{_SPAN_SCHEMA}, prefix bigint, crowded boolean, text string",
    )
    return store(candidates)


def _segment_by_prefix(
    texts: DataFrame, window: int, length: int, with_text: bool
) -> DataFrame:
    """Split (`key`, `start`, `text`) rows into segments by their `length`-word minimizer prefix."""
    schema = f"{_SPAN_SCHEMA}, prefix bigint, occurrences int" + (
        ", text string" if with_text else ""
    )
    split_fn = partial(_split_segments, window, length, with_text)
    return texts.select("key", "start", "text").mapInArrow(split_fn, schema)


def _filter_shared_prefixes(segments: DataFrame, max_group_words: int) -> DataFrame:
    """Keep segments whose prefix occurs more than once, flagging oversized groups as `crowded`."""
    prefix_groups = aggregate_by_key(
        segments,
        "prefix",
        (F.sum("occurrences") > 1).alias("shared"),
        (F.sum(col("end") - col("start")) > max_group_words).alias("crowded"),
    )
    return segments.drop("occurrences").join(
        prefix_groups.filter("shared").drop("shared"), "prefix"
    )


def _split_segments(
    window: int, length: int, with_text: bool, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        words, word_counts = split_words(batch["text"])
        offsets = lengths_to_offsets(word_counts)
        window_counts = np.maximum(word_counts - window + 1, 0)
        suffixes = concat_ranges(offsets[:-1], window_counts)
        rows = get_parent_indices(window_counts)
        if not len(suffixes):
            continue
        prefix_hashes = rolling_reduce(hash_words(words), length, mix)
        minimizers = rolling_reduce(prefix_hashes, window - length + 1, np.minimum)[
            suffixes
        ]

        run_offsets = get_run_offsets(minimizers, rows)
        segments_per_run = -(-np.diff(run_offsets) // _MAX_WINDOWS_PER_SEGMENT)
        offsets_in_run = _MAX_WINDOWS_PER_SEGMENT * concat_ranges(
            np.zeros_like(segments_per_run), segments_per_run
        )
        first_windows = np.repeat(run_offsets[:-1], segments_per_run) + offsets_in_run
        sizes = np.diff(first_windows, append=len(suffixes)) + window - 1
        starts = suffixes[first_windows]
        rows = rows[first_windows]
        minimizers = minimizers[first_windows]

        prefix_counts = sizes - length + 1
        is_minimizer = prefix_hashes[concat_ranges(starts, prefix_counts)] == np.repeat(
            minimizers, prefix_counts
        )
        starts_in_doc = (
            starts - offsets[rows] + batch["start"].to_numpy()[rows]
        ).astype(np.int32)
        columns = {
            "key": batch["key"].take(rows),
            "start": starts_in_doc,
            "end": starts_in_doc + sizes.astype(np.int32),
            "prefix": minimizers.view(np.int64),
            "occurrences": np.add.reduceat(
                is_minimizer, lengths_to_offsets(prefix_counts)[:-1], dtype=np.int32
            ),
        }
        if with_text:
            columns["text"] = _concat_word_ranges(words, starts, sizes)
        yield pa.record_batch(columns)


def _extract_segment_texts(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words, word_counts = split_words(batch["text"])
        rows = get_parent_indices(list_lengths(batch["stretches"]))
        segments = pa.RecordBatch.from_struct_array(batch["stretches"].flatten())
        starts = segments["start"].to_numpy()
        ends = segments["end"].to_numpy()
        texts = _concat_word_ranges(
            words, lengths_to_offsets(word_counts)[rows] + starts, ends - starts
        )
        yield segments.add_column(0, "key", batch["key"].take(rows)).append_column(
            "text", texts
        )


def _concat_word_ranges(
    words: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    word_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(sizes), words.take(concat_ranges(starts, sizes))
    )
    return pc.binary_join(word_lists, " ")


def _search_subtrees(window: int, batches: Batches) -> Batches:
    """Yield repeated spans. Small groups share a suffix tree, which is cheaper than one each."""
    for batch in rebatch_by_key(batches, ["prefix"]):
        rows, starts, ends = find_maximal_repeats(batch["text"], window)
        segment_starts = batch["start"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "start": (segment_starts + starts).astype(np.int32),
                "end": (segment_starts + ends).astype(np.int32),
            }
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[rows], spans[rows])
            for rows in slice_by_bytes(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = get_text_bytes(texts)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[offsets] = True
    word_starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    doc_word_offsets = np.searchsorted(word_starts, offsets)

    base_offsets = np.repeat(doc_word_offsets[:-1], list_lengths(spans))
    start_counts, end_counts = (
        np.bincount(base_offsets + endpoints.to_numpy(), minlength=len(word_starts) + 1)
        for endpoints in spans.flatten().flatten()
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    rows = np.searchsorted(doc_word_offsets, removed_indices, "right") - 1
    ends = np.minimum(
        np.append(word_starts, len(data))[removed_indices + 1], offsets[rows + 1]
    )
    sizes = ends - word_starts[removed_indices]

    cleaned_data = np.delete(data, concat_ranges(word_starts[removed_indices], sizes))
    cleaned_offsets = offsets - lengths_to_offsets(
        np.bincount(rows, sizes, len(texts)).astype(np.int64)
    )
    cleaned_texts = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(cleaned_offsets), pa.py_buffer(cleaned_data)
    )
    return pa.StructArray.from_arrays(
        [
            cleaned_texts.cast(pa.string()),
            np.diff(doc_word_offsets),
            np.bincount(rows, minlength=len(texts)),
        ],
        ["text", "n_words", "n_removed"],
    )
