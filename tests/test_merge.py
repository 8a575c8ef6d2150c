"""Tests for MERGE and UPDATE semantics."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests import support
from tests.support import assert_rows, make_df
from tillhouse.operators.merge import (
    increment_assignments,
    merge,
    overwrite_assignments,
    update,
)
from tillhouse.schema import Field, TableSpec

ITEMS = TableSpec(
    "items", (Field("code"), Field("name"), Field("colour"), Field("stock", "int"))
)
EXISTING_ROWS = [("A", "Mug", "white", 10), ("B", "Pen", "blue", 5)]


@pytest.fixture(autouse=True, scope="module", params=["10MB", "-1"])
def broadcast_limit(spark, request):
    """Run with and without auto-broadcast, since merges too large to broadcast use another plan."""
    with support.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def merge_stock(spark, target_rows, source_rows):
    assignments = overwrite_assignments("name") | increment_assignments("stock")
    return merge(
        make_df(spark, ITEMS, target_rows),
        make_df(spark, ITEMS, source_rows),
        ["code"],
        assignments,
    )


def test_merge_overwrites_increments_and_preserves_columns_on_match(spark):
    source_rows = [("A", "Big mug", "ignored", 3), ("C", "Pad", "yellow", 7)]
    expected = [("A", "Big mug", "white", 13), EXISTING_ROWS[1], source_rows[1]]
    assert_rows(merge_stock(spark, EXISTING_ROWS, source_rows), expected)


def test_merge_writes_null_values_but_never_matches_null_keys(spark):
    null_key_row = (None, "Odd", "red", 1)
    merged_df = merge_stock(
        spark, [EXISTING_ROWS[0], null_key_row], [("A", None, "red", 1), null_key_row]
    )
    assert_rows(merged_df, [("A", None, "white", 11), null_key_row, null_key_row])


def test_merge_inserts_all_unmatched_duplicates(spark):
    source_rows = [("C", "Pad", "yellow", 7)] * 2
    assert_rows(
        merge_stock(spark, EXISTING_ROWS, source_rows), EXISTING_ROWS + source_rows
    )


def test_merge_fails_on_ambiguous_match_even_with_column_pruning(spark):
    with pytest.raises(PySparkException, match="Several source rows match"):
        merge_stock(spark, EXISTING_ROWS, [EXISTING_ROWS[0]] * 2).count()


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(*[st.dictionaries(st.sampled_from("aAbc "), st.integers(-99, 99))] * 2)
def test_merge_preserves_total_stock_per_code(spark, target_stock, source_stock):
    expected_stock = Counter(target_stock)
    expected_stock.update(source_stock)
    merge_inputs = (
        [(code, "", "", stock) for code, stock in stock_by_code.items()]
        for stock_by_code in (target_stock, source_stock)
    )
    assert_rows(
        merge_stock(spark, *merge_inputs).select("code", "stock"),
        expected_stock.items(),
    )


def test_update_reads_original_values_and_skips_rows_with_null_condition(spark):
    items_df = make_df(spark, ITEMS, [*EXISTING_ROWS, ("C", "Pad", "red", None)])
    assignments = {"name": col("colour"), "colour": col("name"), "stock": lit(0)}
    assert_rows(
        update(items_df, col("stock") > 5, assignments),
        [("A", "white", "Mug", 0), EXISTING_ROWS[1], ("C", "Pad", "red", None)],
    )
