"""Pipelines for the initial warehouse load and the regular end-to-end run."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillhouse.loading.batches import get_rejects_table
from tillhouse.loading.feeds import load_feed
from tillhouse.maintenance.corrections import update_description
from tillhouse.maintenance.restock import Restock
from tillhouse.operators.joins import union_by_name
from tillhouse.reports.customers import customer_age
from tillhouse.reports.monthly import latest_month_growth
from tillhouse.reports.sales_view import publish_sales_view
from tillhouse.reports.staff import staff_per_shop
from tillhouse.reports.stock import stock_valuation
from tillhouse.retail import (
    CUSTOMER_FEED,
    DELIVERIES,
    FEEDS,
    PRODUCT_FEED,
    SALES_FEED,
    SHOP_FEED,
    STAFF_FEED,
    STAR_SCHEMA,
)
from tillhouse.schema import FeedSpec
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, Warehouse, read, seeded

# The column to sum for the control total of each table and report.
CONTROL_TOTALS = {
    "products": "product_quantity",
    "staff": "salary",
    "shop_sales": "quantity",
    "stock_valuation": "revenue",
    "customer_age": "age",
    "staff_per_shop": "staff_number",
    "sales_detail": "total_amount",
    "latest_month_growth": "total_sales",
}


def star_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the star schema, load the five feeds and return load counts for each table.

    Tables without parents are loaded concurrently, and the rest after their parent tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.create_star()

    def load(feed: FeedSpec) -> None:
        load_feed(warehouse, feed, read(spark, source, feed))

    run_concurrently(
        spark, *(partial(load, feed) for feed in FEEDS if not feed.target.parents)
    )
    load(STAFF_FEED)
    load(SALES_FEED)
    publish_sales_view(warehouse)
    return union_by_name(
        *(
            _compute_load_counts(warehouse, feed, load_order)
            for load_order, feed in enumerate(FEEDS, 1)
        )
    )


def warehouse_run(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    as_of: date | None = None,
    descriptions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the warehouse pipeline end to end and return control totals for its tables and reports.

    Feeds are loaded and reported on in dependency order while products are restocked concurrently.
    The growth report runs next, then any `descriptions` are updated by product code. Ages are
    computed on `as_of` (default: today). Sales detail is published as the view `vw_sales`; every
    other report is saved as `report_<name>`, a snapshot of the data when that report ran.
    """
    warehouse = seeded(spark, source, warehouse, *STAR_SCHEMA)
    warehouse.create_star()
    reports: dict[str, DataFrame] = {}

    def load(feed: FeedSpec) -> None:
        load_feed(warehouse, feed, read(spark, source, feed))

    def save_report(name: str, report_df: DataFrame) -> None:
        reports[name] = warehouse.save(f"report_{name}", report_df)

    def process_stock() -> None:
        save_report("stock_valuation", stock_valuation(spark, warehouse))
        Restock(warehouse).run(read(spark, source, DELIVERIES))

    def process_customers() -> None:
        load(CUSTOMER_FEED)
        save_report("customer_age", customer_age(spark, warehouse, as_of))

    def process_shops_and_staff() -> None:
        load(SHOP_FEED)
        load(STAFF_FEED)
        save_report("staff_per_shop", staff_per_shop(spark, warehouse))

    def process_dimensions_and_sales() -> None:
        run_concurrently(spark, process_customers, process_shops_and_staff)
        load(SALES_FEED)

    load(PRODUCT_FEED)
    run_concurrently(spark, process_stock, process_dimensions_and_sales)
    save_report("latest_month_growth", latest_month_growth(spark, warehouse))
    for code, description in (descriptions or {}).items():
        update_description(
            spark, source, warehouse, product_code=code, description=description
        )
    reports["sales_detail"] = publish_sales_view(warehouse)

    tables = {
        spec.name: warehouse.table(spec).read() for spec in (*STAR_SCHEMA, DELIVERIES)
    }
    return union_by_name(
        *(_compute_control_totals(name, df) for name, df in (tables | reports).items())
    )


def _compute_load_counts(
    warehouse: Warehouse, feed: FeedSpec, load_order: int
) -> DataFrame:
    """Return one row of load counts from the feed's target and rejects tables."""
    spec = feed.target
    generated_id = col(spec.primary_key) if spec.identity else lit(None).cast("bigint")
    loaded_df = warehouse.table(spec).read().select(generated_id.alias("id"))
    rejected_df = get_rejects_table(warehouse, feed).read().groupBy("batch_id").count()
    return union_by_name(loaded_df, rejected_df).agg(
        lit(spec.name).alias("table_name"),
        lit(load_order).alias("load_order"),
        count_if(col("batch_id").isNull()).alias("rows_loaded"),
        coalesce(F.sum("count"), lit(0)).alias("rows_refused"),
        count("batch_id").alias("batches_refused"),
        F.max("id").alias("max_id"),
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    measure: Column = col(CONTROL_TOTALS[name]) if name in CONTROL_TOTALS else lit(None)
    return df.agg(
        lit(name).alias("object_name"),
        count("*").alias("row_count"),
        F.sum(measure.cast("decimal(28,2)")).cast("double").alias("total"),
    )
