"""Running aggregates that avoid processing a whole table or a hot key in a single task.

Spark evaluates each window partition in one task. This module splits any partition with a large
share of the rows into sort key ranges, using sampled boundaries. The window runs within each range,
and the result is combined with an offset aggregated from the other ranges. Boundaries are literals
in the plan, so a recomputed task sees the same ranges. Their choice never affects the result.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    from_json,
    get,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

# Use enough ranges to keep each one small and every core busy. Once MAX_RANGES is reached, ranges
# grow in size instead, which caps the sample at about a million sort keys.
ROWS_PER_RANGE = 2_000_000
MAX_RANGES = 50_000
RANGES_PER_CORE = 4
SAMPLES_PER_RANGE = 20

_STORED_BYTES_PER_ROW = 12
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over preceding (or following) rows, optionally including the current row."""

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = True
    following: bool = False


def running_sum(value: str | Column) -> RunningAggregate:
    """Define a cumulative sum that includes the current row."""
    return RunningAggregate(value, F.sum, _add_ignoring_nulls)


def sum_following(value: str | Column) -> RunningAggregate:
    """Define a sum over the rows after the current row."""
    return RunningAggregate(
        value, F.sum, _add_ignoring_nulls, inclusive=False, following=True
    )


def running_max(value: str | Column) -> RunningAggregate:
    """Define a cumulative maximum that includes the current row."""
    return RunningAggregate(value, F.max, greatest)


def max_preceding(value: str | Column) -> RunningAggregate:
    """Define a maximum over the rows before the current row."""
    return RunningAggregate(value, F.max, greatest, inclusive=False)


def min_following(value: str | Column) -> RunningAggregate:
    """Define a minimum over the rows after the current row."""
    return RunningAggregate(value, F.min, least, inclusive=False, following=True)


def with_running_aggregates(
    rows: DataFrame,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, equivalent to a window over `partition_by` and `order_by`.

    The ordering is ascending with nulls first and should be unique: tied rows stay in the same
    range, in arbitrary order. `rows` is read more than once, so materialize it first if it is
    expensive or nondeterministic.
    """
    keys = list(partition_by)
    order_cols = [col(c) if isinstance(c, str) else c for c in order_by]
    if keys:
        key_hash = xxhash64(*keys)
        sort_key = _composite_sort_key([key_hash, *order_cols])
        boundaries = _compute_range_boundaries(rows, sort_key)
        boundary_keys = [json.loads(boundary)["by0"] for boundary in boundaries]
        hot_keys = {key for key, count in Counter(boundary_keys).items() if count > 1}
        if not hot_keys:
            return rows.withColumns(
                {
                    n: _aggregate_over_window(m, keys, order_cols)
                    for n, m in measures.items()
                }
            )
        boundaries = [
            boundary
            for boundary, key in zip(boundaries, boundary_keys)
            if key in hot_keys
        ]
        is_hot_key = key_hash.isin(*hot_keys)
    else:
        sort_key, is_hot_key = _composite_sort_key(order_cols), lit(True)
        boundaries = _compute_range_boundaries(rows, sort_key)

    def assign_ranges(df: DataFrame) -> DataFrame:
        return _with_range_index(df, when(is_hot_key, sort_key), boundaries)

    partials_df = assign_ranges(rows).withColumns(
        {
            name: _aggregate_over_window(measure, ["_range", *keys], order_cols)
            for name, measure in measures.items()
        }
    )
    # There are at most two rows per boundary, so MAX_RANGES limits the broadcast size.
    offsets_df = broadcast(
        _compute_range_offsets(assign_ranges(rows.filter(is_hot_key)), keys, measures)
    )
    join_condition = [
        col(c).eqNullSafe(col(f"_carried_{c}")) for c in ("_range", *keys)
    ]
    return partials_df.join(offsets_df, join_condition, "left").select(
        *rows.columns,
        *(
            m.combine(col(n), col(f"_carried_{n}")).alias(n)
            for n, m in measures.items()
        ),
    )


def with_sequence(
    rows: DataFrame,
    name: str,
    order_by: Sequence[str | Column],
    partition_by: Sequence[str] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Add a gapless sequence (start, start + step, ...), regardless of input partitioning."""
    numbered_df = with_running_aggregates(
        rows, order_by, partition_by, **{name: running_sum(lit(1))}
    )
    return numbered_df.withColumn(name, (col(name) - 1) * step + start)


def _add_ignoring_nulls(one: Column, other: Column) -> Column:
    return coalesce(one + other, one, other)


def _composite_sort_key(order_cols: list[Column]) -> Column:
    """Combine `order_cols` into a single sort key with the same ordering."""
    if len(order_cols) == 1:
        return order_cols[0]
    return struct(
        *(column.alias(f"by{index}") for index, column in enumerate(order_cols))
    )


def _compute_range_boundaries(rows: DataFrame, sort_key: Column) -> list[str]:
    """Return ascending JSON boundaries that split `rows` evenly into up to ~MAX_RANGES ranges."""
    row_count = _estimate_row_count(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_ranges = min(
        MAX_RANGES, max(cores * RANGES_PER_CORE, math.ceil(row_count / ROWS_PER_RANGE))
    )
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(row_count, 1))
    sample_df = rows.select(sort_key.alias("position")).sample(fraction, seed=0)
    step = greatest(lit(SAMPLES_PER_RANGE), ceil(F.count("position") / MAX_RANGES))
    sorted_df = sample_df.agg(
        sort_array(collect_list("position")).alias("all"), step.alias("step")
    )
    boundaries = F.filter("all", lambda _, i: (i + 1) % col("step") == 0)
    json_df = sorted_df.select(explode(boundaries)).select(
        to_json(array("col"), _JSON_OPTIONS)
    )
    return [row[0].removeprefix("[").removesuffix("]") for row in json_df.collect()]


def _estimate_row_count(rows: DataFrame) -> int:
    """Estimate the input row count from plan size statistics, falling back to `rows.count()`."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    size_bytes = sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    default_size_bytes = rows.sparkSession._jconf.defaultSizeInBytes()
    return (
        size_bytes // _STORED_BYTES_PER_ROW
        if size_bytes < default_size_bytes
        else rows.count()
    )


def _with_range_index(
    rows: DataFrame, sort_key: Column, boundaries: list[str]
) -> DataFrame:
    """Add `_range`, the number of boundaries at or below `sort_key` (0 if it is null).

    Uses a binary search with one projection per level, which stays within Spark's generated code.
    """
    rows = rows.withColumns({"_position": sort_key, "_range": lit(0)})
    array_type = f"array<{rows.schema['_position'].dataType.simpleString()}>"
    for level in reversed(range(len(boundaries).bit_length())):
        pivots = ",".join(boundaries[2**level - 1 :: 2 ** (level + 1)])
        pivot = get(from_json(lit(f"[{pivots}]"), array_type, _JSON_OPTIONS), "_range")
        next_bit = when(pivot <= col("_position"), 1).otherwise(0)
        rows = rows.withColumn("_range", col("_range") * 2 + next_bit)
    return rows.drop("_position")


def _compute_range_offsets(
    df: DataFrame, keys: list[str], measures: dict[str, RunningAggregate]
) -> DataFrame:
    """Per key and range, aggregate each measure over the key's preceding (or following) ranges."""
    totals_df = df.groupBy("_range", *keys).agg(
        *(m.aggregate(m.value).alias(name) for name, m in measures.items())
    )
    return totals_df.select(
        *(col(c).alias(f"_carried_{c}") for c in ("_range", *keys)),
        *(
            m.aggregate(name)
            .over(_build_window_spec(keys, [col("_range")], False, m.following))
            .alias(f"_carried_{name}")
            for name, m in measures.items()
        ),
    )


def _aggregate_over_window(
    measure: RunningAggregate, keys: list[str], order_cols: list[Column]
) -> Column:
    window = _build_window_spec(keys, order_cols, measure.inclusive, measure.following)
    return measure.aggregate(measure.value).over(window)


def _build_window_spec(
    keys: list[str], order_cols: list[Column], inclusive: bool, following: bool
) -> WindowSpec:
    # Reverse the sort for following rows, because Spark takes quadratic time on shrinking frames.
    window = Window.partitionBy(*keys).orderBy(
        *(c.desc() if following else c for c in order_cols)
    )
    return window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
