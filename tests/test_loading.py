"""Tests for reject handling, input validation and crash recovery during loads."""

from datetime import date

import pytest
from pyspark.sql.functions import concat, lit

from tests.support import (
    assert_rows,
    make_df,
    run_with_crashes,
    query_duckdb,
    collect_rows,
    select,
)
from tillhouse.loading.batches import get_rejects_table
from tillhouse.loading.feeds import load_feed, load_sales
from tillhouse.loading.resumable import ResumableLoad
from tillhouse.loading.values import insert_values
from tillhouse.retail import CUSTOMERS, PRODUCT_FEED, PRODUCTS, SALES, SALES_FEED
from tillhouse.sources import read, seeded
from tillhouse.statements import include_shared_relations

POS_LINE = (1, 1, "2026-03-16 08:00:00", "A", "2", 1, 1, "BRN001")


def test_rejected_batch_is_quarantined_with_reasons(spark, warehouse):
    feed_rows = [
        (1, 1, "A", "Mug", "plain", "Home", "4.505", "white", "007"),
        (2, 2, "B", "Pen", "fine", "Office", "1.20", "blue", "5"),
        (3, 2, "C", None, "lined", "Office", "two", "red", "5"),
    ]
    load_feed(warehouse, PRODUCT_FEED, make_df(spark, PRODUCT_FEED.lines, feed_rows))

    products_df = warehouse.table(PRODUCTS).read()
    assert_rows(
        products_df.selectExpr("string(product_price)", "product_quantity"),
        [("4.51", 7)],
    )
    expected_errors = [
        {"column_name": "product_name", "fault": "missing", "raw_value": None},
        {"column_name": "product_price", "fault": "malformed", "raw_value": "two"},
    ]
    assert_rows(
        get_rejects_table(warehouse, PRODUCT_FEED).read(),
        [
            (*feed_rows[1], "fault elsewhere in batch", None),
            (*feed_rows[2], "faulty value", expected_errors),
        ],
    )


def test_rejects_feed_that_supplies_generated_id_column(spark, warehouse, tmp_path):
    feed_df = make_df(spark, SALES_FEED.lines, [POS_LINE]).withColumn(
        "sales_id", lit(2**40)
    )
    with pytest.raises(ValueError, match="generated"):
        load_feed(warehouse, SALES_FEED, feed_df)

    feed_df.write.parquet(str(tmp_path / "sales_feed.parquet"))
    make_df(spark, SALES, []).write.parquet(str(tmp_path / "shop_sales.parquet"))
    with pytest.raises(Exception, match="generated"):
        load_sales(spark, str(tmp_path), warehouse)
    assert warehouse.table(SALES).read().isEmpty()


def test_load_resumed_after_crashes_matches_uninterrupted_load(
    spark, warehouse, awkward
):
    feed_df = read(spark, awkward, SALES_FEED)
    seeded(spark, awkward, warehouse, SALES)
    for incoming_df in (feed_df.filter("batch_id < 30"), feed_df):
        warehouse = run_with_crashes(
            warehouse, lambda w, df=incoming_df: ResumableLoad(w, SALES_FEED).run(df)
        )

    load = ResumableLoad(warehouse, SALES_FEED)
    assert_rows(
        load.reconciled_log(),
        query_duckdb(awkward, include_shared_relations("FROM sales_batch_log")),
    )
    [(initial_count,)] = select(awkward, "SELECT count(*) FROM shop_sales")
    assert (
        load.target.read().count() + load.rejects.read().count()
        == initial_count + feed_df.count()
    )
    assert load.staging.read().isEmpty()


def test_reassigns_staged_ids_already_used_by_another_job(spark, warehouse):
    feed_df = make_df(spark, SALES_FEED.lines, [POS_LINE])
    ResumableLoad(warehouse, SALES_FEED).stage(feed_df)
    insert_values(warehouse.table(SALES), ["quantity"], [[9]])
    ResumableLoad(warehouse, SALES_FEED).run(feed_df)
    assert_rows(
        warehouse.table(SALES).read().select("sales_id", "quantity"), [(1, 9), (2, 2)]
    )


def test_insert_values_casts_literals_and_generates_ids(warehouse):
    # Synthetic customer data.
    customer = {
        "Status": "Active",
        "customer_name": concat(lit("Ann "), lit("Lee")),
        "customer_postal": "QA1 1AA" + " " * 20,
        "customer_email": "ann@example.com",
        "customer_phone": "0700",
        "birth_date": date(2000, 2, 29),
        "customer_gender": "Female",
        "membership_type": "Premium",
    }
    table = warehouse.table(CUSTOMERS)
    insert_values(table, list(customer), [list(customer.values())] * 2)
    insert_values(table, list(customer)[::-1], [list(customer.values())[::-1]])

    expected_values = (
        "Ann Lee",
        "QA1 1AA" + " " * 8,
        "ann@example.com",
        700,
        date(2000, 2, 29),
    )
    assert_rows(
        table.read(),
        [(n, *expected_values, "Female", "Premium", "Active") for n in (1, 2, 3)],
    )


def test_insert_values_rejects_all_rows_if_any_literal_is_invalid(warehouse):
    fact_table = warehouse.table(SALES)
    with pytest.raises(Exception, match="Cannot store quantity: malformed"):
        insert_values(fact_table, ["quantity"], [[1], ["two"]])
    with pytest.raises(ValueError, match="generated"):
        insert_values(fact_table, ["sales_id"], [[1]])
    insert_values(fact_table, ["quantity"], [[3]])
    assert collect_rows(fact_table.read()) == [(1, None, None, 3, None, None, None)]
