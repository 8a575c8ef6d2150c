"""Test that sessionizing sales into visits scales task count, not task size, with batch size."""

from tests.footprint.steps import SALE_COUNT, collect_plan_nodes, write_sales_tables
from tillhouse.operators import joins
from tillhouse.streaming.trade import CUSTOMER_VISITS, stream_customer_visits


def test_partition_count_scales_with_batch_size(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 50)
    nodes = collect_plan_nodes(
        lambda: stream_customer_visits(spark, write_sales_tables(tmp_path), warehouse)
    )
    assert (
        max(node.partitions for node in nodes if "new_sales" in node.columns)
        >= SALE_COUNT / 50
    )
    assert warehouse.table(CUSTOMER_VISITS).read().count() == SALE_COUNT
