"""Test that revenue reports match customers without shuffling the fact table by customer."""

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    shuffled_rows,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.support import assert_rows, query_duckdb, settings
from tillhouse.reports.monthly import latest_month_growth
from tillhouse.statements import build_sql_statement


def test_large_customer_table_adds_no_sales_shuffle(spark, tmp_path):
    data_dir = write_sales_tables(tmp_path)
    expected = query_duckdb(data_dir, build_sql_statement(latest_month_growth))
    with settings(spark, {BROADCAST_THRESHOLD: "200"}):
        nodes = collect_plan_nodes(lambda: latest_month_growth(spark, data_dir))
        assert_rows(latest_month_growth(spark, data_dir), expected)
    assert shuffled_rows(nodes, "customer_id", "quantity") == 0
