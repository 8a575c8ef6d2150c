"""Test that stream enrichment neither duplicates sales data nor rescans it per dimension."""

import pytest

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.rows import customer, sale
from tests.support import assert_rows, select, settings, write_tables
from tillhouse.operators.constraints import with_orphan_flags
from tillhouse.retail import CUSTOMERS, SALES
from tillhouse.sources import read
from tillhouse.streaming.dimensions import UNMATCHED_SALES, stream_sales_detail


def test_enriched_rows_exclude_unmatched_sale_columns(spark, warehouse, tmp_path):
    data_dir = write_sales_tables(tmp_path)
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        nodes = collect_plan_nodes(
            lambda: stream_sales_detail(spark, data_dir, warehouse)
        )
    enriched_nodes = [
        node for node in nodes if {"sales_id", "customer_name"} <= node.columns
    ]
    assert enriched_nodes and not any(
        node.columns & {"sale", "unmatched"} for node in enriched_nodes
    )
    unmatched_sales = select(data_dir, "SELECT * FROM shop_sales WHERE customer_id < 0")
    assert_rows(warehouse.table(UNMATCHED_SALES).read(), unmatched_sales)


def test_large_customer_table_adds_no_batch_scan(spark, warehouse, tmp_path):
    data_dir = write_sales_tables(tmp_path)
    with settings(spark, {BROADCAST_THRESHOLD: "1000"}):
        nodes = collect_plan_nodes(
            lambda: stream_sales_detail(spark, data_dir, warehouse)
        )
    # One scan for the enriched rows and one for the unmatched rows.
    assert (
        sum(
            node.name.startswith("Scan") and node.columns == {*SALES.columns}
            for node in nodes
        )
        == 2
    )
    unmatched_sales = select(data_dir, "SELECT * FROM shop_sales WHERE customer_id < 0")
    assert_rows(warehouse.table(UNMATCHED_SALES).read(), unmatched_sales)


@pytest.mark.parametrize(
    "accounts",
    [
        [],
        [None, -(2**63), -1, 0, 0, 511, 512, 2**63 - 1],
        [n * 10**6 for n in range(50)],
    ],
    ids=["none", "odd", "scattered"],
)
def test_only_non_null_unknown_customer_ids_are_flagged_as_orphans(
    spark, tmp_path, accounts
):
    customer_ids = [
        None,
        -(2**63),
        -2,
        -1,
        0,
        0,
        1,
        64,
        511,
        512,
        513,
        10**6,
        2**63 - 1,
    ]
    data_dir = write_tables(
        tmp_path,
        shop_sales=[sale(1, buyer=customer_id) for customer_id in customer_ids],
        customers=map(customer, accounts),
    )
    sales_df, customers_df = (
        read(spark, data_dir, spec) for spec in (SALES, CUSTOMERS)
    )
    with settings(spark, {BROADCAST_THRESHOLD: "80"}):
        flagged_df = with_orphan_flags(sales_df, {CUSTOMERS: customers_df})
        expected = [
            (customer_id, customer_id is not None and customer_id not in accounts)
            for customer_id in customer_ids
        ]
        assert_rows(flagged_df.select("customer_id", "lacks_customers"), expected)
    assert {*flagged_df.columns} == {*SALES.columns, "lacks_customers"}
