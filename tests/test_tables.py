"""Tests that table writes are atomic and rewrite only the affected partitions."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, make_df, run_with_crashes, reopen_warehouse
from tillhouse import Warehouse
from tillhouse.filesystem import FileSystem
from tillhouse.functions.dates import Period
from tillhouse.retail import PRODUCTS, SALES

MUG_ROW = ("A", "Mug", "plain", "Home", Decimal("4.50"), "white", 10)
PEN_ROW = ("B", "Pen", "fine", "Office", Decimal("1.20"), "blue", 5)


def make_sale(sales_id, month, shop="BRN001"):
    return (sales_id, month and datetime(2025, month, 9), "A", 1, 1, 1, shop)


@pytest.fixture
def catalogue(spark, warehouse):
    table = warehouse.table(PRODUCTS)
    table.append(make_df(spark, PRODUCTS, [MUG_ROW]))
    return table


@pytest.fixture
def fact(spark, warehouse):
    table = warehouse.table(SALES)
    table.replace(
        make_df(spark, SALES, [make_sale(1, 1), make_sale(9, 2), make_sale(3, None)])
    )
    return table


def test_star_schema_creation_is_idempotent(spark, warehouse, catalogue):
    warehouse.create_star()
    Warehouse(spark, warehouse.database, warehouse.location).create_star()
    names = {
        t.name
        for t in spark.catalog.listTables(warehouse.database)
        if not t.isTemporary
    }
    assert names == {
        "products",
        "new_products",
        "customers",
        "shops",
        "staff",
        "shop_sales",
    }
    assert_rows(spark.sql(f"SELECT * FROM {warehouse.database}.products"), [MUG_ROW])


def test_opening_database_at_different_location_raises(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, warehouse.database, str(tmp_path))


def test_location_can_contain_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, "oddly_placed", str(tmp_path / "the chain's data"))
    warehouse.table(SALES).replace(make_df(spark, SALES, [make_sale(1, 1)]))
    assert_rows(reopen_warehouse(warehouse).table(SALES).read(), [make_sale(1, 1)])


def test_append_matches_columns_by_name(spark, catalogue):
    assert_rows(catalogue.read(), [MUG_ROW])
    catalogue.append(make_df(spark, PRODUCTS, [PEN_ROW]).select(PRODUCTS.columns[::-1]))
    assert_rows(catalogue.read(), [MUG_ROW, PEN_ROW])


def test_labelled_append_is_idempotent(spark, catalogue):
    for _ in range(2):
        assert_rows(catalogue.before("pens"), [MUG_ROW])
        catalogue.append(make_df(spark, PRODUCTS, [PEN_ROW]), "pens")
    assert_rows(catalogue.read(), [MUG_ROW, PEN_ROW])
    assert_rows(catalogue.written("pens"), [PEN_ROW])


@pytest.mark.parametrize("change", ["append", "replace"])
def test_null_in_required_column_fails_entire_write(
    spark, warehouse, catalogue, change
):
    with pytest.raises(Exception, match="Cannot store product_name: missing"):
        getattr(catalogue, change)(
            make_df(spark, PRODUCTS, [PEN_ROW, ("C", None, *PEN_ROW[2:])])
        )
    assert_rows(catalogue.read(), [MUG_ROW])
    assert_rows(reopen_warehouse(warehouse).table(PRODUCTS).read(), [MUG_ROW])


def test_truncate_preserves_schema(warehouse, catalogue):
    original_dtypes = catalogue.read().dtypes
    catalogue.truncate()
    for table in (catalogue, reopen_warehouse(warehouse).table(PRODUCTS)):
        assert table.read().dtypes == original_dtypes and table.read().isEmpty()
    assert len(catalogue.superseded_folders()) == 1


def test_update_rewrites_only_affected_partitions(warehouse, fact):
    files_before = set(fact.read().inputFiles())
    fact.update(col("sales_id") == 9, {"shop_id": lit("BRN003")})
    rewritten_files = files_before - set(fact.read().inputFiles())
    assert [path.split("/")[-2] for path in rewritten_files] == ["segment=2025-02"]
    assert [path.split("/")[-1] for path in fact.superseded_folders()] == [
        "segment=2025-02"
    ]
    for table in (fact, reopen_warehouse(warehouse).table(SALES)):
        assert_rows(
            table.read(),
            [make_sale(1, 1), make_sale(9, 2, "BRN003"), make_sale(3, None)],
        )


def test_read_reflects_writes_from_another_application(
    spark, warehouse, catalogue, fact
):
    other_warehouse = reopen_warehouse(warehouse)
    other_warehouse.table(PRODUCTS).replace(make_df(spark, PRODUCTS, [PEN_ROW]))
    for sales_id in (1, 9):
        other_warehouse.table(SALES).update(
            col("sales_id") == sales_id, {"shop_id": lit("BRN003")}
        )
    assert_rows(catalogue.read(), [PEN_ROW])
    assert_rows(
        fact.read(),
        [make_sale(1, 1, "BRN003"), make_sale(9, 2, "BRN003"), make_sale(3, None)],
    )


def test_update_can_move_row_to_another_partition(fact):
    fact.update(col("sales_id") == 9, {"sales_date": lit("2025-07-09 00:00:00")})
    assert_rows(fact.read(), [make_sale(1, 1), make_sale(9, 7), make_sale(3, None)])


@pytest.mark.parametrize(
    ("column", "value", "complaint"),
    [
        ("shop_id", "x" * 21, "too_long"),
        ("quantity", 2**31, "malformed"),
        ("sales_id", 7, "generated"),
        ("till", 7, "no column"),
    ],
)
def test_failed_update_leaves_table_unchanged(fact, column, value, complaint):
    with pytest.raises(Exception, match=complaint):
        fact.update(lit(True), {column: lit(value)})
    assert_rows(fact.read(), [make_sale(1, 1), make_sale(9, 2), make_sale(3, None)])


def test_emptied_partition_stays_empty_after_restart(warehouse, fact):
    def delete_february(restarted_warehouse):
        table = restarted_warehouse.table(SALES)
        table.delete(table.read().filter("sales_id = 9"))

    for reopened in (
        run_with_crashes(warehouse, delete_february),
        reopen_warehouse(warehouse),
    ):
        assert_rows(reopened.table(SALES).read(), [make_sale(1, 1), make_sale(3, None)])


def test_replace_drops_partitions_missing_from_new_data(spark, fact):
    fact.replace(make_df(spark, SALES, [make_sale(5, 2)]))
    assert_rows(fact.read(), [make_sale(5, 2)])


def test_next_id_follows_max_id_across_writes(spark, fact):
    for new_rows, expected_id in (
        ([], 10),
        ([make_sale(4, 1)], 10),
        ([make_sale(20, 1)], 21),
    ):
        fact.append(make_df(spark, SALES, new_rows))
        assert fact.next_id() == expected_id
    fact.truncate()
    assert fact.next_id() == 1


def test_target_partition_contains_moved_and_existing_rows(spark, warehouse, fact):
    fact.append(make_df(spark, SALES, [make_sale(4, 1), make_sale(5, 2)]))
    fact.update(col("sales_id") == 5, {"sales_date": lit("2025-01-09 00:00:00")})
    for table in (fact, reopen_warehouse(warehouse).table(SALES)):
        january_df = table.read(Period(date(2025, 1, 1), date(2025, 2, 1)))
        assert_rows(january_df, [make_sale(1, 1), make_sale(4, 1), make_sale(5, 1)])
        assert_rows(table.read(Period(date(2025, 2, 1))), [make_sale(9, 2)])


def test_append_file_listing_does_not_grow_with_history(spark):
    def get_append_listing_counts(num_commits):
        warehouse = Warehouse.scratch(spark)
        version_path = Path(
            warehouse.location.removeprefix("file:"), SALES.name, "v00000000"
        )
        for commit_number in range(1, num_commits + 1):
            (version_path / f"{commit_number:08d}" / "change-").mkdir(parents=True)
        table = warehouse.table(SALES)
        original_glob = FileSystem.glob
        listing_counts = []

        def glob_and_count(fs, pattern):
            listing_counts.append(len(matches := original_glob(fs, pattern)))
            return matches

        with mock.patch.object(FileSystem, "glob", glob_and_count):
            table.append(make_df(spark, SALES, [make_sale(1, 1)]))
        return listing_counts

    assert get_append_listing_counts(10) == get_append_listing_counts(1_000)
