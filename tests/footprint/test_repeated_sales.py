"""Test that duplicate sales are identified once and removed without shuffling the fact table."""

import pytest

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    SALE_COUNT,
    shuffled_rows,
    collect_plan_nodes,
)
from tests.rows import sale
from tests.support import assert_rows, settings, write_tables
from tillhouse.maintenance.repairs import remove_repeated_sales


def test_duplicates_are_joined_once_and_removed_without_fact_shuffle(spark, tmp_path):
    sales = [sale(n, buyer=n % (SALE_COUNT - 20)) for n in range(SALE_COUNT)]
    data_dir = write_tables(tmp_path, shop_sales=sales)
    with settings(spark, {BROADCAST_THRESHOLD: "4k"}):
        nodes = collect_plan_nodes(lambda: remove_repeated_sales(spark, data_dir))
    assert sum("Join" in node.name and "content" in node.columns for node in nodes) == 1
    assert shuffled_rows(nodes, "sales_id") == 0


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_dedup_is_null_safe_and_treats_duplicate_id_as_one_sale(
    spark, warehouse, tmp_path, threshold
):
    nulls = (None,) * 6
    retained_rows = [
        (*sale(1), 4),
        (*sale(1), 4),
        (3, *nulls, 2),
        (*sale(5, code="a"), 1),
    ]
    removed_rows = [(*sale(2), 1), (*sale(2), 1), (4, *nulls, 3)]
    data_dir = write_tables(
        tmp_path, shop_sales=[row[:-1] for row in removed_rows + retained_rows]
    )
    with settings(spark, {BROADCAST_THRESHOLD: threshold}):
        assert_rows(remove_repeated_sales(spark, data_dir, warehouse), retained_rows)
    assert_rows(spark.table(f"{warehouse.database}.shop_sales_removed"), removed_rows)


def test_empty_fact_table_creates_no_removed_sales_table(spark, warehouse, empty):
    assert remove_repeated_sales(spark, empty, warehouse).isEmpty()
    assert not warehouse.has("shop_sales_removed")
