"""Revenue reports by product and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, when

from tillhouse.functions.dates import month_label, month_start
from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.ranking import top_n
from tillhouse.operators.running import running_sum, with_running_aggregates
from tillhouse.reports.revenue import (
    filter_dated_sales,
    aggregate_monthly_revenue,
    with_sale_amounts,
    aggregate_units_sold,
)
from tillhouse.retail import PRODUCTS, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read

CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def top_products_per_category(
    spark: SparkSession, source: Source, places: int = 5
) -> DataFrame:
    """Return the top `places` products by revenue for each month and category."""
    sales = filter_dated_sales(read(spark, source, SALES))
    monthly_units = aggregate_units_sold(
        sales, month_start("sales_date").alias("month")
    )
    product_revenue = with_sale_amounts(
        monthly_units, read(spark, source, PRODUCTS), ["product_category"]
    )
    order_by = [desc("amount"), asc("product_code")]
    return top_n(
        product_revenue, ["month", "product_category"], order_by, places
    ).select(
        month_label("month").alias("sale_month"),
        "product_category",
        "place",
        "product_code",
        (col("quantity") * col("lines")).alias("units"),
        as_double("amount").alias("revenue"),
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products by cumulative share of revenue (ABC analysis).

    Class A covers the first 80%, B the next 15%, and C the rest, including those with no revenue.
    """
    revenue = col("revenue")
    product_revenue = materialize(
        read(spark, source, PRODUCTS)
        .groupBy("product_code")
        .agg(F.sum("product_price").alias("price"))
        .join(aggregate_units_sold(read(spark, source, SALES)), "product_code", "left")
        .selectExpr("product_code", "coalesce(quantity * price, 0) AS revenue")
    )
    total_revenue = product_revenue.filter(revenue > 0).agg(F.sum(revenue)).scalar()
    ranked = with_running_aggregates(
        product_revenue, [-revenue, "product_code"], cumulative=running_sum(revenue)
    )
    preceding_revenue = when(revenue > 0, col("cumulative") - revenue)
    return ranked.withColumn("total", total_revenue).select(
        "product_code",
        as_double("revenue"),
        when(revenue > 0, safe_divide("cumulative", "total")).alias("cumulative_share"),
        when(preceding_revenue * 100 < col("total") * CLASS_A_PERCENT, "A")
        .when(preceding_revenue * 100 < col("total") * CLASS_B_PERCENT, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def category_year_on_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per category with year-on-year growth and year-to-date totals."""
    monthly = aggregate_monthly_revenue(
        filter_dated_sales(read(spark, source, SALES)),
        read(spark, source, PRODUCTS),
        product_columns=["product_category"],
    )
    category_window = Window.partitionBy("product_category").orderBy(
        expr("year * 12 + month_of_sale")
    )
    ytd_window = Window.partitionBy("product_category", "year").orderBy("month_of_sale")
    comparison = monthly.withColumn(
        "revenue_last_year",
        F.sum("revenue").over(category_window.rangeBetween(-12, -12)),
    ).withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    yoy_change = col("revenue") - col("revenue_last_year")
    return comparison.select(
        "product_category",
        "year",
        "month_of_sale",
        *map(as_double, ("revenue", "year_to_date", "revenue_last_year")),
        safe_divide(yoy_change, "revenue_last_year").alias("year_growth"),
    )
