"""Load text feeds in all-or-nothing batches.

A single missing, malformed or oversized value rejects its entire batch, which is written to the
rejects table with the reasons. Rows are not deduplicated and foreign keys are not enforced; the
audits report both duplicates and orphans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tillhouse.loading.batches import get_rejects_table, split_batches, with_identity
from tillhouse.loading.resumable import ResumableLoad
from tillhouse.operators.ingest import try_cast_lines
from tillhouse.retail import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    SALES_FEED,
    SHOP_FEED,
    STAFF_FEED,
)
from tillhouse.schema import FeedSpec
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, Warehouse, read, read_back, seeded


def load_feed(warehouse: Warehouse, feed: FeedSpec, lines_df: DataFrame) -> None:
    """Append valid batches to the feed's target table and the rest to its rejects table.

    This is not idempotent: rerunning it inserts the rows again. Sales lines are logged, however,
    so that `load_new_sales` and the sales stream skip them.
    """
    _append_accepted_and_rejected(warehouse, feed, *split_batches(lines_df, feed))


def load_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the product feed into the products table and return the full table."""
    return _load_and_read(spark, source, warehouse, PRODUCT_FEED)


def load_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the customer feed with generated ids and return the full table."""
    return _load_and_read(spark, source, warehouse, CUSTOMER_FEED)


def load_shops(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the shop feed, deriving each shop's email, and return the full table."""
    return _load_and_read(spark, source, warehouse, SHOP_FEED)


def load_staff(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the staff feed with generated ids and return the full table."""
    return _load_and_read(spark, source, warehouse, STAFF_FEED)


def load_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales feed into the fact table with generated ids and return the full table."""
    return _load_and_read(spark, source, warehouse, SALES_FEED)


def typed_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Cast sales lines to the fact table's schema and list the columns that fail validation."""
    return try_cast_lines(read(spark, source, SALES_FEED), SALES_FEED).select(
        "line_id",
        "batch_id",
        "typed.*",
        concat_ws(",", "faults.column_name").alias("faulty_columns"),
    )


def _append_accepted_and_rejected(
    warehouse: Warehouse, feed: FeedSpec, accepted_df: DataFrame, rejected_df: DataFrame
) -> None:
    if feed is SALES_FEED:
        ResumableLoad(warehouse, feed).insert(accepted_df, rejected_df)
        return
    target = warehouse.table(feed.target)
    rejects = get_rejects_table(warehouse, feed)

    def append_accepted() -> None:
        has_identity = target.spec.identity
        target.append(
            with_identity(accepted_df, target, ["line_id", "copy"])
            if has_identity
            else accepted_df
        )

    run_concurrently(
        warehouse.spark, append_accepted, lambda: rejects.append(rejected_df)
    )


def _load_and_read(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, feed: FeedSpec
) -> DataFrame:
    def prepare_warehouse() -> Warehouse:
        seeded_warehouse = seeded(spark, source, warehouse, feed.target)
        if feed.target.identity:
            seeded_warehouse.table(feed.target).next_id()
        return seeded_warehouse

    lines_df = read(spark, source, feed)
    target_warehouse, batches = run_concurrently(
        spark, prepare_warehouse, lambda: split_batches(lines_df, feed)
    )
    _append_accepted_and_rejected(target_warehouse, feed, *batches)
    return read_back(target_warehouse, feed.target, trial=warehouse is None)
