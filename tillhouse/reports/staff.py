"""Staff headcount and sales performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.numbers import as_double, or_zero, safe_divide
from tillhouse.operators.joins import aggregate_by_key
from tillhouse.operators.ranking import compute_value_ranks
from tillhouse.reports.revenue import filter_not_null, with_sale_amounts
from tillhouse.retail import PRODUCTS, SALES, SHOPS, STAFF
from tillhouse.session import materialize
from tillhouse.sources import Source, read


def staff_per_shop(spark: SparkSession, source: Source) -> DataFrame:
    """Count staff of any status per shop name. Shops that share a name are grouped together."""
    headcount = aggregate_by_key(
        read(spark, source, STAFF), "shop_id", count("*").alias("staff")
    )
    return (
        read(spark, source, SHOPS)
        .join(headcount, "shop_id")
        .groupBy("shop_name")
        .agg(F.sum("staff").alias("staff_number"))
    )


def staff_sales_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all staff within their home shop by their sales revenue across all shops."""
    sales = filter_not_null(read(spark, source, SALES), "staff_id", "quantity")
    sales_by_staff = (
        with_sale_amounts(sales, read(spark, source, PRODUCTS))
        .groupBy("staff_id")
        .agg(count("*").alias("sale_count"), F.sum("amount").alias("revenue"))
    )
    staff_totals = materialize(
        read(spark, source, STAFF)
        .join(sales_by_staff, "staff_id", "left")
        .select(
            "staff_id",
            "staff_name",
            "shop_id",
            or_zero("sale_count"),
            or_zero("revenue"),
        )
    )
    revenue_ranks = materialize(
        compute_value_ranks(staff_totals, "revenue", ["shop_id"])
    )
    return (
        staff_totals.join(revenue_ranks, ["shop_id", "revenue"])
        .join(
            aggregate_by_key(
                staff_totals, "shop_id", F.sum("revenue").alias("shop_revenue")
            ),
            "shop_id",
        )
        .select(
            "staff_id",
            "staff_name",
            "shop_id",
            "sale_count",
            as_double("revenue"),
            (col("above") + 1).cast("int").alias("shop_rank"),
            safe_divide("revenue", "shop_revenue").alias("shop_share"),
        )
    )
