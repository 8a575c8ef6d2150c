"""Test that the export writes its wide rows without a shuffle after the joins."""

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    shuffled_rows,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.support import settings
from tillhouse.maintenance.marts import sales_mart_export


def test_fully_joined_rows_are_not_shuffled(spark, tmp_path):
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        nodes = collect_plan_nodes(
            lambda: sales_mart_export(spark, write_sales_tables(tmp_path))
        )
    assert shuffled_rows(nodes, "sales_id") > 0
    assert shuffled_rows(nodes, "sales_id", "product_description") == 0
