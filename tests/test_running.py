"""Tests that running aggregates and ranks match Spark's built-in window functions."""

import random
import statistics
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import assert_rows, collect_rows
from tillhouse.operators import running
from tillhouse.operators.constraints import find_id_gaps
from tillhouse.operators.ranking import compute_exact_medians
from tillhouse.operators.running import with_running_aggregates, with_sequence


@pytest.fixture(scope="module")
def events(spark):
    """Skewed events with two hot keys (one null), a hot timestamp, and null times and values."""
    rng = random.Random(1)
    start = datetime(2025, 3, 30, 1)

    def make_event(event_id):
        later = start + timedelta(microseconds=rng.randrange(5000))
        return {
            "id": event_id,
            "key": rng.choice(["hot", None, f"cold {rng.randrange(300)}"]),
            "at": rng.choice([None, start, later, later]),
            "value": rng.choice([None, rng.randrange(-50, 50)]),
        }

    arrow_table = pa.Table.from_pylist(
        [make_event(event_id) for event_id in range(4000)]
    )
    return spark.createDataFrame(
        arrow_table, "id bigint, key string, at timestamp_ntz, value bigint"
    )


@pytest.mark.parametrize("keys", [[], ["key"], ["id"]])
@pytest.mark.parametrize("rows_per_range", [20, 1_000_000])
def test_running_aggregates_match_window_functions(
    events, keys, rows_per_range, monkeypatch
):
    monkeypatch.setattr(running, "ROWS_PER_RANGE", rows_per_range)
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected = events.withColumns(
        {
            "total": F.sum("value").over(window),
            "peak": F.max("value").over(window),
            "earlier": F.max("id").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "later": F.min("id").over(window.rowsBetween(1, Window.unboundedFollowing)),
        }
    )
    actual = with_running_aggregates(
        events,
        ["at", "id"],
        keys,
        total=running.running_sum("value"),
        peak=running.running_max("value"),
        earlier=running.max_preceding("id"),
        later=running.min_following("id"),
    )
    assert_rows(actual, expected)


@pytest.mark.parametrize("partitions", [1, 13])
def test_sequence_is_independent_of_input_partitioning(spark, partitions):
    df = spark.range(2000).repartition(partitions, "id")
    numbered_df = with_sequence(df, "key", [-col("id")], start=100, step=10)
    assert_rows(numbered_df, [(n, 100 + 10 * (1999 - n)) for n in range(2000)])


def test_text_is_ordered_by_code_point(spark):
    texts = [
        a + b + c for a in 'a"\\～\U0001f6d2' for b in "zZ é\n" for c in "0123456789"
    ]
    numbered_df = with_sequence(
        spark.createDataFrame(pa.table({"text": texts})), "n", ["text"]
    )
    assert_rows(numbered_df, [(text, n) for n, text in enumerate(sorted(texts), 1)])


def test_medians_are_exact(events):
    non_null_df = events.dropna(subset=["key", "value"])
    values_by_key = {}
    for key, value in collect_rows(non_null_df.select("key", "value")):
        values_by_key.setdefault(key, []).append(value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_rows(
        compute_exact_medians(non_null_df, "value", ["key"], "median"), expected
    )


def test_finds_id_gaps_across_block_boundaries_and_zero(spark):
    ids = [-(2**62), -65, -64, -1, 0, *range(62, 260), 319, 320, 383, 2**62]
    expected = [(a + 1, b - 1) for a, b in zip(ids, ids[1:]) if b - a > 1]
    assert_rows(
        find_id_gaps(spark.createDataFrame(pa.table({"id": ids})), "id"), expected
    )
