"""Approximate distinct counts using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.dates import month_label, month_start
from tillhouse.reports.revenue import filter_not_null
from tillhouse.retail import SALES
from tillhouse.sources import Source, Warehouse, read

# 2^14 registers: 16 KB at most, for a standard error of 0.8%.
PRECISION = 14

# Pre-merge table-wide sketches in this many groups to avoid merging them all in a single task.
MERGE_GROUPS = 256


def merge_group() -> Column:
    """Return a grouping key based on the partition ID, so each task builds a single sketch."""
    return (spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def approx_active_customers(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct customers per shop and month, per shop, per month and in total.

    One sketch per shop and month is stored in `active_customer_sketches`, and all four aggregation
    levels are computed from that table.
    """
    sketches_df = (
        filter_not_null(
            read(spark, source, SALES), "sales_date", "shop_id", "customer_id"
        )
        .groupBy("shop_id", month_start("sales_date").alias("sale_month"))
        .agg(
            count("*").alias("sales"),
            hll_sketch_agg("customer_id", PRECISION).alias("sketch"),
        )
        .withColumn("sale_month", month_label("sale_month"))
    )
    stored_df = (warehouse or Warehouse.scratch(spark)).save(
        "active_customer_sketches", sketches_df
    )
    level = get(
        lit(["shop_month", "shop", "month", "total"]), grouping_id().cast("int")
    )
    return (
        stored_df.cube("shop_id", "sale_month")
        .agg(
            level.alias("level"),
            F.sum("sales").alias("sale_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("customer_estimate"),
        )
        .select("level", "shop_id", "sale_month", "sale_count", "customer_estimate")
    )


def approx_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact null and approximate distinct counts per fact table column in a single scan."""

    def build_partial_stats(column: str) -> Column:
        # Hash first to support any data type, and empty strings, which the sketch would ignore.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        null_count = count_if(col(column).isNull()).alias("nulls")
        return struct(
            null_count, hll_sketch_agg(hashed, PRECISION).alias("sketch")
        ).alias(column)

    def merge_partial_stats(column: str) -> Column:
        return struct(
            lit(column).alias("column_name"),
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            coalesce(F.sum(f"{column}.nulls"), lit(0)).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(f"{column}.sketch")).alias(
                "distinct_estimate"
            ),
        )

    return (
        read(spark, source, SALES)
        .select("*", merge_group())
        .groupBy("merge_group")
        .agg(count("*").alias("rows"), *map(build_partial_stats, SALES.columns))
        .agg(array(*map(merge_partial_stats, SALES.columns)).alias("profiles"))
        .select(inline("profiles"))
    )
