"""Streaming jobs that join incoming sales to the four dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.constraints import find_orphans
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import increment_assignments, source_column, merge
from tillhouse.reports.sales_view import cast_amount_to_double, enrich_sales
from tillhouse.retail import SALES
from tillhouse.schema import Field, TableSpec
from tillhouse.session import materialize
from tillhouse.sources import Source, Warehouse, read, read_stream
from tillhouse.streaming.batches import catch_up, foreach_batch_writer

ENRICHED_SALES = TableSpec(
    "sales_enriched",
    (
        Field("sales_id", "bigint"),
        Field("sales_date", "timestamp_ntz", required=False),
        Field("customer_name"),
        Field("product_code"),
        Field("product_description"),
        Field("quantity", "int", required=False),
        Field("total_amount", "decimal(23,2)", required=False),
        Field("staff_name"),
        Field("shop_name"),
    ),
)

UNMATCHED_SALES = TableSpec("sales_unmatched", SALES.fields)

MISSING_KEYS = TableSpec(
    "missing_keys",
    (
        Field("parent_table"),
        Field("missing_key"),
        Field("sale_count", "bigint"),
        Field("first_sales_id", "bigint"),
        Field("last_seen", "timestamp_ntz", required=False),
    ),
)


def sales_detail_writer(
    warehouse: Warehouse, sales_df: DataFrame, dimensions: Source
) -> DataStreamWriter:
    """Build a writer that appends enriched sales and routes unmatched sales to a separate table."""
    enriched_table = warehouse.table(ENRICHED_SALES)
    unmatched_table = warehouse.table(UNMATCHED_SALES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        enriched_df, unmatched_df = enrich_sales(warehouse.spark, dimensions, batch_df)
        enriched_table.append(enriched_df, label)
        unmatched_table.append(unmatched_df.distinct(), label)

    return foreach_batch_writer(warehouse, "sales_detail", sales_df, process_batch)


def orphan_monitor_writer(
    warehouse: Warehouse, sales_df: DataFrame, dimensions: Source
) -> DataStreamWriter:
    """Build a writer that tracks foreign keys in incoming sales with no matching dimension row."""
    missing_keys_table = warehouse.table(MISSING_KEYS)
    assignments = increment_assignments("sale_count") | {
        "first_sales_id": least("first_sales_id", source_column("first_sales_id")),
        "last_seen": greatest("last_seen", source_column("last_seen")),
    }

    def process_batch(batch_df: DataFrame, label: str) -> None:
        orphan_dfs = (
            _find_missing_keys(batch_df, read(warehouse.spark, dimensions, p), p)
            for p in SALES.parents
        )
        updates_df = materialize(union_by_name(*orphan_dfs))
        merge_keys = ["parent_table", "missing_key"]
        missing_keys_table.replace(
            merge(missing_keys_table.read(), updates_df, merge_keys, assignments), label
        )

    return foreach_batch_writer(
        warehouse, "orphan_monitor", sales_df.drop("quantity"), process_batch
    )


def stream_sales_detail(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich newly arrived sales and return the reporting table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(sales_detail_writer(warehouse, read_stream(spark, source, SALES), source))
    return cast_amount_to_double(warehouse.table(ENRICHED_SALES).read())


def stream_orphan_monitor(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the foreign keys of newly arrived sales and return the missing keys table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(
        orphan_monitor_writer(warehouse, read_stream(spark, source, SALES), source)
    )
    return warehouse.table(MISSING_KEYS).read()


def _find_missing_keys(
    sales_df: DataFrame, parent_df: DataFrame, parent_spec: TableSpec
) -> DataFrame:
    """Return one summary row per foreign key value in `sales_df` missing from `parent_df`."""
    key_stats_df = sales_df.groupBy(parent_spec.primary_key).agg(
        lit(parent_spec.name).alias("parent_table"),
        col(parent_spec.primary_key).cast("string").alias("missing_key"),
        count("*").alias("sale_count"),
        F.min("sales_id").alias("first_sales_id"),
        F.max("sales_date").alias("last_seen"),
    )
    return find_orphans(key_stats_df, parent_df, parent_spec).drop(
        parent_spec.primary_key
    )
