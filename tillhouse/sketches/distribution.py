"""Quantiles and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from tillhouse.operators.joins import hint_hash_join
from tillhouse.reports.revenue import filter_not_null
from tillhouse.retail import PRODUCTS, SALES
from tillhouse.sketches.distinct import merge_group
from tillhouse.sources import Source, read

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size uses about 100 KB and has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per category, without interpolation.

    Sketches are merged in two stages so that no task receives every sketch of a large category.
    """
    amount = (col("quantity") * col("product_price")).cast("double").alias("amount")
    products_df = read(spark, source, PRODUCTS)
    prices_df = products_df.select("product_code", "product_category", "product_price")
    sketches_df = (
        filter_not_null(read(spark, source, SALES), "quantity")
        .join(hint_hash_join(prices_df), "product_code")
        .select("product_category", amount, merge_group())
        .groupBy("product_category", "merge_group")
        .agg(
            count("*").alias("lines"),
            kll_sketch_agg_double("amount", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("product_category")
        .agg(
            F.sum("lines").alias("line_count"),
            kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(q))
        for name, q in QUANTILES.items()
    }
    return sketches_df.withColumns(estimates).drop("sketch")


def approx_best_sellers(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Return product codes that account for at least `share` of all sales, with estimated counts.

    The frequent-items sketch is sized for an error below `share / 4`. A threshold of `0.75 * share`
    therefore has no false negatives and excludes every code with a frequency below `share / 2`.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(16 / share)
    sketch = expr(f"approx_top_k_accumulate(product_code, {max_tracked})")
    return (
        filter_not_null(read(spark, source, SALES), "product_code")
        .select("product_code", merge_group())
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Combining zero sketches fails, so group by a constant: empty input then yields no group.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "rows")
        .toDF("product_code", "sale_estimate", "total_sales_rows")
        .filter(col("sale_estimate") >= 0.75 * share * col("total_sales_rows"))
    )
