"""Test that sales outside their product's delivery time range are priced without a sort."""

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.support import settings
from tillhouse.reports.pricing import sales_at_historic_price


def test_price_lookup_avoids_sort_merge_join(spark, tmp_path):
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        nodes = collect_plan_nodes(
            lambda: sales_at_historic_price(spark, write_sales_tables(tmp_path))
        )
    lookup_operators = {
        node.name for node in nodes if {"sales_id", "first_staged"} <= node.columns
    }
    assert lookup_operators and "SortMergeJoin" not in lookup_operators
