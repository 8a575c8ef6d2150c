"""Test that the sales view shuffles the fact table only for dimensions that are actually large."""

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    SALE_COUNT,
    shuffled_rows,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.support import assert_rows, query_duckdb, settings
from tillhouse.reports.sales_view import sales_detail
from tillhouse.statements import build_sql_statement


def test_overestimated_dimension_sizes_add_no_shuffle(spark, tmp_path):
    data_dir = write_sales_tables(tmp_path)
    no_aqe_broadcast = {"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, {BROADCAST_THRESHOLD: "200"} | no_aqe_broadcast):
        nodes = collect_plan_nodes(lambda: sales_detail(spark, data_dir))
        assert_rows(
            sales_detail(spark, data_dir),
            query_duckdb(data_dir, build_sql_statement(sales_detail)),
        )
    assert shuffled_rows(nodes, "sales_id") == SALE_COUNT
    assert not any(
        node.name == "BroadcastExchange" and "customer_name" in node.columns
        for node in nodes
    )
