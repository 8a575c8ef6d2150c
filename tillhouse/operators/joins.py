"""Skew-aware join helpers that spread hot keys across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

TILE_ROWS = 256

# Spark compares its broadcast threshold with compressed file sizes. The decompressed data can be
# up to roughly this many times larger.
DECOMPRESSION_FACTOR = 12

SORTED_ROWS_PER_TASK = 1_000_000


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_by_key(
    rows: DataFrame, keys: str | Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `rows.groupBy(keys).agg(...)` for use directly before or after a join on `keys`.

    Adaptive query execution (AQE) splits a skewed join key only if the join has its own shuffles.
    With a plain aggregate, Spark would reuse one partitioning for both and leave the hot key in a
    single task. Grouping by a struct prevents that. It costs one extra shuffle of the aggregated
    rows, and only when neither side is small enough to broadcast.
    """
    key = struct(*([keys] if isinstance(keys, str) else keys)).alias("_key")
    grouped_df = (
        rows.groupBy(key).agg(*aggregates)
        if aggregates
        else rows.select(key).distinct()
    )
    return grouped_df.select("_key.*", *grouped_df.columns[1:])


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate lets it auto-broadcast `rows`. Triggers no job."""
    return (
        _estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_broadcast_budget_bytes(rows: DataFrame) -> int:
    """Return the uncompressed broadcast limit in bytes; negative if auto-broadcast is disabled."""
    return DECOMPRESSION_FACTOR * rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a stored table of numeric and string columns is small enough to broadcast.

    File sizes overestimate tables that compress poorly, such as a table of names. When Spark's
    estimate is inconclusive, the size is measured with one scan.
    """
    if is_broadcastable(rows):
        return True
    if _estimate_size_bytes(rows) > get_broadcast_budget_bytes(rows):
        return False
    string_bytes = (
        coalesce(octet_length(c), lit(0))
        for c, dtype in rows.dtypes
        if dtype == "string"
    )
    row_bytes = sum(string_bytes, lit(8 * (len(rows.columns) + 2)))
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_budget_bytes(
        rows
    )


def hint_hash_join(lookup_df: DataFrame) -> DataFrame:
    """Make `lookup_df`, which should have few rows per key, the build side of a hash join.

    The other side is streamed. A sort-merge join would sort that side, and a hot key compresses
    so well that its rows exhaust a task's memory before Spark detects the skew.
    """
    return lookup_df if is_broadcastable(lookup_df) else lookup_df.hint("shuffle_hash")


def repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by `keys`, using the approximate `row_count` to keep each task's sort small.

    AQE sizes partitions by compressed bytes, a poor proxy for memory use when rows are narrow.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(cores, math.ceil(row_count / SORTED_ROWS_PER_TASK)), *keys
    )


def select_join_keys(rows: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Select the keys for the right side of a semi or anti join, where Spark cannot split skew.

    The keys are deduplicated unless they are already small enough to broadcast.
    """
    keys_df = rows.select(keys if isinstance(keys, str) else list(keys))
    return keys_df if is_broadcastable(keys_df) else aggregate_by_key(keys_df, keys)


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to distribute hot keys.

    Such keys have a small input but a huge output, which Spark's skew detection misses. Their
    matches are split into tiles of about `TILE_ROWS` rows per side and spread across the cluster.
    """
    keys = list(keys)
    tagged_keys_df = union_by_name(
        left_df.select(*keys, lit(True).alias("_is_left")),
        right_df.select(*keys, lit(False).alias("_is_left")),
    )
    tile_counts_df = aggregate_by_key(
        tagged_keys_df,
        keys,
        ceil(count_if(col("_is_left")) / TILE_ROWS).alias("_rows"),
        ceil(count_if(~col("_is_left")) / TILE_ROWS).alias("_columns"),
    ).filter("_rows > 0 AND _columns > 0")

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(tile_counts_df, keys).select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{salt_col}s")).alias(salt_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )

    # The optimizer's size estimate ignores replication, so stop it from choosing a broadcast.
    salted_right_df = salt_and_replicate(right_df, "_column", "_row").hint("merge")
    joined_df = salt_and_replicate(left_df, "_row", "_column").join(
        salted_right_df, [*keys, "_row", "_column"]
    )
    return joined_df.drop("_row", "_column")


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
