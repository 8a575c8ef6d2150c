"""Joins and aggregations over time or any other ordered column.

A range join compares every pair of rows that share a key. These operators instead sort both sides
into one sequence per key, so their cost is linear even for a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    make_dt_interval,
    struct,
)

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import (
    aggregate_by_key,
    repartition_for_sort,
    union_by_name,
)
from tillhouse.operators.running import (
    max_preceding,
    running_max,
    min_following,
    running_sum,
    with_running_aggregates,
)
from tillhouse.session import materialize


def asof_join(
    events_df: DataFrame,
    states_df: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest state for its key where `since` <= `at`.

    `states_df` must have one row per key and `since`. A null `since` is an unbounded start, and
    only such a state matches an event with a null `at`. Unmatched events get null state columns.
    """
    value_cols = [c for c in states_df.columns if c not in (*keys, since)]
    timeline_df = union_by_name(
        events_df.withColumn("_is_event", lit(True)),
        states_df.dropna(subset=list(keys)).select(
            *keys,
            col(since).alias(at),
            lit(False).alias("_is_event"),
            struct(since, *value_cols).alias("_state"),
        ),
    )
    return (
        with_running_aggregates(
            timeline_df,
            [at, "_is_event", event_id],
            keys,
            _current=running_max("_state"),
        )
        .filter("_is_event")
        .select(*events_df.columns, *(col("_current")[c].alias(c) for c in value_cols))
    )


def compute_range_sums(
    ranges_df: DataFrame,
    points_df: DataFrame,
    keys: Sequence[str],
    range_id: str,
    start: Column,
    end: Column,
    at: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each `range_id`, sum `measures` over points with the same key and start <= `at` < end.

    Ranges may overlap. Each sum is the difference between the prefix sums at the range's end and
    start, which avoids joining points to ranges.
    """
    endpoints = array(
        struct(start.alias("_at"), lit(-1).alias("_sign")),
        struct(end.alias("_at"), lit(1).alias("_sign")),
    )
    valid_points_df = points_df.dropna(subset=[*keys, at]).withColumnRenamed(at, "_at")
    point_totals_df = aggregate_by_key(
        valid_points_df, [*keys, "_at"], *(F.sum(m).alias(m) for m in measures)
    )
    timeline_df = materialize(
        union_by_name(
            ranges_df.select(*keys, range_id, inline(endpoints)), point_totals_df
        )
    )
    endpoints_first = ["_at", col("_sign").isNull(), range_id]
    prefix_sums = {f"_total_{m}": running_sum(coalesce(m, lit(0))) for m in measures}
    return (
        with_running_aggregates(timeline_df, endpoints_first, keys, **prefix_sums)
        .filter(col("_sign").isNotNull())
        .groupBy(range_id)
        .agg(*(F.sum(col("_sign") * col(f"_total_{m}")).alias(m) for m in measures))
    )


def build_validity_periods(
    states_df: DataFrame, keys: Sequence[str], since: str, value_col: str
) -> DataFrame:
    """Build an SCD Type 2 history from observations of `value_col`, one per key and `since`.

    Each change of value starts a new period with a 1-based `version`, `valid_from`, and an
    exclusive `valid_to` that is null for the current period.
    """
    observations_df = materialize(
        states_df.select(*keys, col(since).alias("valid_from"), value_col)
    )
    changes_df = materialize(
        with_running_aggregates(
            observations_df,
            ["valid_from"],
            keys,
            _was=max_preceding(struct("valid_from", value_col)),
        )
        .filter(
            col("_was").isNull() | ~col("_was")[value_col].eqNullSafe(col(value_col))
        )
        .drop("_was")
    )
    periods_df = with_running_aggregates(
        changes_df,
        ["valid_from"],
        keys,
        version=running_sum(lit(1)),
        valid_to=min_following("valid_from"),
    )
    return periods_df.select(
        *keys, col("version").cast("int"), value_col, "valid_from", "valid_to"
    )


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_minutes: int,
    measures: Sequence[str],
    interval_count: int | None = None,
) -> DataFrame:
    """Merge each key's time intervals that are at most `gap_minutes` apart, summing `measures`.

    Intervals that start in the same `gap_minutes` bucket always merge, so pre-aggregating them
    limits the window's input to one row per bucket, even for a hot key. If `interval_count` is
    given, the data is repartitioned so that task size does not grow with the input.
    """
    aggregates = [F.min(start).alias(start), F.max(end).alias(end)]
    aggregates += [F.sum(m).alias(m) for m in measures]
    buckets_df = intervals_df.groupBy(
        *keys, F.window(start, f"{gap_minutes} minutes")
    ).agg(*aggregates)
    if interval_count is not None:
        buckets_df = repartition_for_sort(buckets_df, keys, interval_count)

    window = Window.partitionBy(*keys).orderBy(start)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_interval = col(start) > prev_max_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        buckets_df.withColumn("_opens", is_new_interval)
        .withColumn("_span", count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(*aggregates)
        .drop("_span")
    )


def build_time_proximity_filter(
    df: DataFrame,
    at: str,
    interval_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
) -> Column:
    """Build a filter on `interval_cols` (start, end) that keeps all intervals near a time in `df`.

    Tests one literal range per month in `df`, padded by `before` and `after`. This lets a scan
    skip the files between a batch's main time range and a few late-arriving rows.
    """
    start, end = interval_cols
    monthly_bounds = (
        df.groupBy(month_start(at)).agg(F.min(at), F.max(at)).dropna().collect()
    )
    predicates = (
        f"{end} >= TIMESTAMP_NTZ '{min_ts}' - INTERVAL {before.total_seconds()} SECONDS AND "
        f"{start} <= TIMESTAMP_NTZ '{max_ts}' + INTERVAL {after.total_seconds()} SECONDS"
        for _, min_ts, max_ts in monthly_bounds
    )
    return expr(" OR ".join(predicates) or "false")
