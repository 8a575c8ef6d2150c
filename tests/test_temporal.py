"""Edge-case tests for as-of joins, range sums, validity periods and sessionization."""

from datetime import datetime, timedelta

from pyspark.sql.functions import col

from tests.support import assert_rows, make_df
from tillhouse.operators import temporal
from tillhouse.schema import Field, TableSpec
from tillhouse.session import materialize

EVENTS = TableSpec(
    "events", (Field("key"), Field("at", "timestamp_ntz"), Field("n", "int"))
)
NOON = datetime(2025, 5, 5, 12)
TICK = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


def make_events_df(spark, *rows):
    return make_df(spark, EVENTS, rows)


def test_asof_join_is_inclusive_of_effective_timestamp(spark):
    states_df = make_events_df(
        spark, ("A", None, 10), ("A", NOON, 20), ("B", NOON, 30), (None, None, 40)
    )
    events = [
        ("A", None),
        ("A", NOON - TICK),
        ("A", NOON),
        ("B", NOON - TICK),
        (None, NOON),
    ]
    joined_df = temporal.asof_join(
        make_events_df(spark, *((*event, n) for n, event in enumerate(events))),
        states_df.toDF("key", "since", "price"),
        keys=["key"],
        at="at",
        since="since",
        event_id="n",
    )
    assert_rows(joined_df.select("n", "price"), enumerate([10, 10, 20, None, None]))


def test_range_sums_include_start_and_exclude_end(spark):
    ranges_df = make_events_df(
        spark, ("A", NOON, 1), ("A", NOON + TICK, 2), ("B", NOON, 3)
    )
    points_df = make_events_df(
        spark, ("A", NOON, 1), ("A", NOON + HOUR / 2, 10), ("A", NOON + HOUR, 100)
    )
    start = col("at")
    sums_df = temporal.compute_range_sums(
        ranges_df.withColumnRenamed("n", "id"),
        points_df,
        ["key"],
        "id",
        start,
        start + HOUR,
        "at",
        ["n"],
    )
    assert_rows(sums_df, [(1, 11), (2, 110), (3, 0)])


def test_reverting_to_earlier_value_starts_new_validity_period(spark):
    times = [NOON + hours * HOUR for hours in range(4)]
    observations_df = make_events_df(
        spark, *(("A", ts, value) for ts, value in zip(times, [5, 5, 7, 5]))
    )
    assert_rows(
        temporal.build_validity_periods(observations_df, ["key"], "at", "n").drop(
            "key"
        ),
        [
            (1, 5, times[0], times[2]),
            (2, 7, times[2], times[3]),
            (3, 5, times[3], None),
        ],
    )


def test_merges_nested_intervals_and_intervals_within_max_gap(spark):
    intervals_df = make_events_df(
        spark,
        ("A", NOON, 180),
        ("A", NOON + HOUR, 0),
        ("A", NOON + 3.5 * HOUR, 0),
        ("A", NOON + 4 * HOUR + TICK, 0),
    ).selectExpr("key", "at", "at + make_dt_interval(0, 0, n) AS until", "1 AS parts")
    assert_rows(
        temporal.merge_intervals(
            intervals_df, ["key"], "at", "until", 30, ["parts"]
        ).select("until", "parts"),
        [(NOON + 3.5 * HOUR, 3), (NOON + 4 * HOUR + TICK, 1)],
    )


def test_proximity_filter_skips_months_between_late_and_current_rows(spark, capsys):
    year = timedelta(days=365)
    batch_df = make_events_df(
        spark, ("A", NOON, 0), ("A", NOON - 2 * year, 0), ("A", None, 0)
    )
    times = [NOON - 2 * year, NOON - year, NOON - HOUR, NOON + TICK]
    stored_df = materialize(
        make_events_df(spark, *(("A", ts, n) for n, ts in enumerate(times)))
    )
    filtered_df = stored_df.filter(
        temporal.build_time_proximity_filter(
            batch_df, "at", ("at", "at"), HOUR, timedelta()
        )
    )
    assert_rows(filtered_df.select("n"), [(0,), (2,)])
    filtered_df.explain("formatted")
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(at," in capsys.readouterr().out
