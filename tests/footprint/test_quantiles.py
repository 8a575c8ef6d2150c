"""Test that quantile sketches are built without sorting sales, even when skewed to one product."""

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.support import settings
from tillhouse.sketches.distribution import approx_amount_quantiles


def test_sales_are_not_sorted(spark, tmp_path):
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        nodes = collect_plan_nodes(
            lambda: approx_amount_quantiles(spark, write_sales_tables(tmp_path))
        )
    sales_operators = {node.name for node in nodes if "quantity" in node.columns}
    assert "Exchange" in sales_operators and "Sort" not in sales_operators
