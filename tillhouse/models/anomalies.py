"""Anomaly scoring of sales, for loss prevention and data entry error review.

Each sale is scored on four components, all in bits of surprisal: -log2 of the relative frequency,
so 10 bits means about one sale in a thousand. Frequencies are estimated from the fact table itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    hour,
    lit,
    log2,
    struct,
    to_date,
    when,
)

from tillhouse.functions.numbers import or_zero, safe_divide
from tillhouse.reports.revenue import filter_not_null, get_product_categories
from tillhouse.retail import PRODUCTS, SALES, STAFF
from tillhouse.session import materialize
from tillhouse.sources import Source, read

_SCORE_COMPONENTS = ("quantity", "time", "seller", "refund")

# Smooth each seller's refund rate toward the chain's with a pseudocount of PRIOR_REFUNDS, so small
# samples carry little weight. Each doubling of the smoothed rate adds BITS_PER_DOUBLED_RATE bits.
PRIOR_REFUNDS = 5
BITS_PER_DOUBLED_RATE = 4

_NO_UNITS, _UNKNOWN_UNITS = -1, -2


def unusual_sales(
    spark: SparkSession, source: Source, review_from_bits: float = 14.0
) -> DataFrame:
    """Return each sale with its surprisal per component, their sum as `score`, and `main_reason`.

    - quantity: rarity of selling or refunding at least that many units in the category, or, for
      a zero or null quantity, rarity of that exact value;
    - time: chain-wide rarity of sales in that hour of the day;
    - seller: rarity of the seller's status: missing, unknown, not yet joined, away from the home
      shop, or at the home shop;
    - refund: rarity of refunds, plus how far this seller's refund rate exceeds the chain's.
    """
    sales = _build_sale_features(spark, source)
    feature_counts = materialize(
        sales.groupBy("product_category", "size", "hour", "standing").count()
    )
    count = F.sum("count")
    total = F.sum(F.sum("count"))

    category_window = Window.partitionBy("product_category")
    tail_count = total.over(category_window.orderBy(desc("size")))
    quantity_probability = when(col("size") < 0, count).otherwise(
        tail_count
    ) / total.over(category_window)
    quantity_scores = feature_counts.groupBy("product_category", "size").agg(
        _surprisal_bits(quantity_probability).alias("quantity_bits")
    )
    sales = sales.join(quantity_scores, ["product_category", "size"], "left")
    for feature, score_column in (("hour", "time_bits"), ("standing", "seller_bits")):
        probability = count / total.over(Window.partitionBy())
        feature_scores = feature_counts.groupBy(feature).agg(
            _surprisal_bits(probability).alias(score_column)
        )
        # Safe to broadcast: there are only 24 hours and five seller statuses.
        sales = sales.join(broadcast(feature_scores), feature, "left")

    refund_scores = _compute_refund_surprisal(read(spark, source, SALES))
    refunded_by = when(col("quantity") < 0, struct("staff_id"))
    scored = sales.join(refund_scores, refunded_by == col("seller"), "left")

    surprisals = [or_zero(f"{name}_bits") for name in _SCORE_COMPONENTS]
    score = sum(surprisals[1:], surprisals[0])
    reasons = (
        struct(b.alias("bits"), lit(n).alias("name"))
        for n, b in zip(_SCORE_COMPONENTS, surprisals)
    )
    return scored.select(
        *SALES.columns,
        *surprisals,
        score.alias("score"),
        greatest(*reasons)["name"].alias("main_reason"),
        (score >= review_from_bits).alias("needs_review"),
    )


def _build_sale_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per sale with its scoring features, none of which is null."""
    sellers = read(spark, source, STAFF).select(
        "staff_id", col("shop_id").alias("home_shop_id"), "date_of_joining"
    )
    seller_status = (
        when(col("staff_id").isNull(), "missing")
        .when(col("home_shop_id").isNull(), "unknown")
        .when(to_date("sales_date") < col("date_of_joining"), "not_yet_joined")
        .when(col("shop_id") != col("home_shop_id"), "away")
        .otherwise("at_home")
    )
    log2_quantity = ceil(log2(F.abs(col("quantity").cast("bigint"))))
    quantity_bucket = when(col("quantity") == 0, _NO_UNITS).otherwise(log2_quantity)
    return (
        read(spark, source, SALES)
        .join(sellers, "staff_id", "left")
        .join(
            get_product_categories(read(spark, source, PRODUCTS)),
            "product_code",
            "left",
        )
        .select(
            *SALES.columns,
            coalesce("product_category", lit("")).alias("product_category"),
            coalesce(quantity_bucket, lit(_UNKNOWN_UNITS)).alias("size"),
            coalesce(hour("sales_date"), lit(-1)).alias("hour"),
            seller_status.alias("standing"),
        )
    )


def _compute_refund_surprisal(sales: DataFrame) -> DataFrame:
    """Compute, per `seller`, the `refund_bits` score that applies to each of their refunds."""
    seller_counts = materialize(
        filter_not_null(sales, "quantity")
        .groupBy("staff_id")
        .agg(
            F.count("*").alias("sales"), count_if(col("quantity") < 0).alias("refunds")
        )
    )
    chain_rate = seller_counts.agg(
        safe_divide(F.sum("refunds"), F.sum("sales"))
    ).scalar()
    refunds = col("refunds")
    base_rate = col("usual")
    rate_ratio = (refunds + PRIOR_REFUNDS) / (col("sales") * base_rate + PRIOR_REFUNDS)
    bits = _surprisal_bits(base_rate) + BITS_PER_DOUBLED_RATE * greatest(
        log2(rate_ratio), lit(0.0)
    )
    return (
        seller_counts.filter(refunds > 0)
        .withColumn("usual", chain_rate)
        .select(struct("staff_id").alias("seller"), bits.alias("refund_bits"))
    )


def _surprisal_bits(probability: Column) -> Column:
    return log2(1 / probability)
