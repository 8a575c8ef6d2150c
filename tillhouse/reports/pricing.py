"""Reports on how price changes affect revenue, as the sales fact table stores no prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.dates import month_start, year_and_month
from tillhouse.operators.joins import hint_hash_join, aggregate_by_key, union_by_name
from tillhouse.operators.temporal import asof_join
from tillhouse.reports.revenue import filter_dated_sales, filter_to_known_customers
from tillhouse.retail import CUSTOMERS, DELIVERIES, PRODUCTS, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read


def get_staged_prices(deliveries: DataFrame) -> DataFrame:
    """Return one price per product code and `staged_at`, breaking ties by highest `line_id`."""
    return deliveries.groupBy("product_code", "staged_at").agg(
        max_by("product_price", "line_id").alias("product_price")
    )


def build_price_timeline(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Union the staged prices with each product's highest catalogue price (null `staged_at`)."""
    catalogue_prices = products.groupBy("product_code").agg(
        F.max("product_price").alias("product_price")
    )
    return union_by_name(
        catalogue_prices.withColumn("origin", lit("catalogue")),
        get_staged_prices(deliveries).withColumn("origin", lit("staged")),
    )


def revenue_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how historical monthly revenue would change if the staged prices were merged."""
    latest_price = max_by("product_price", struct("batch_no", "line_id")).alias(
        "staged_price"
    )
    staged_prices = aggregate_by_key(
        read(spark, source, DELIVERIES), "product_code", latest_price
    )
    prices = aggregate_by_key(
        read(spark, source, PRODUCTS).join(staged_prices, "product_code", "left"),
        "product_code",
        F.sum("product_price").alias("old_price"),
        F.sum(coalesce("staged_price", "product_price")).alias("new_price"),
        count_if(col("staged_price") != col("product_price")).alias("repriced"),
    )
    monthly_product_sales = (
        filter_to_known_customers(
            filter_dated_sales(read(spark, source, SALES)),
            read(spark, source, CUSTOMERS),
        )
        .groupBy("product_code", month_start("sales_date").alias("month"))
        .agg(F.sum("quantity").alias("units"), count("*").alias("sales"))
    )
    old_revenue, new_revenue = (
        F.sum(col("units") * col(c)) for c in ("old_price", "new_price")
    )
    return (
        monthly_product_sales.join(prices, "product_code")
        .groupBy(year_and_month("month"))
        .agg(
            old_revenue.cast("double").alias("total_before"),
            new_revenue.cast("double").alias("total_after"),
            (new_revenue - old_revenue).cast("double").alias("difference"),
            F.sum(col("sales") * col("repriced")).alias("repriced_lines"),
        )
    )


def sales_at_historic_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sale with the price in effect at the time of sale.

    Uses the latest staged price as of the sale, falling back to the highest catalogue price. Most
    sales occur before a product's first delivery or after its last and need only a lookup. Only
    the sales in between go through the as-of join, which requires a sort.
    """
    products = read(spark, source, PRODUCTS)
    deliveries = read(spark, source, DELIVERIES)
    prices = materialize(build_price_timeline(products, deliveries))
    price_struct = struct("staged_at", "product_price", "origin")
    price_lookup = aggregate_by_key(
        prices,
        "product_code",
        F.max(when(col("staged_at").isNull(), price_struct)).alias("listed"),
        F.min("staged_at").alias("first_staged"),
        F.max(price_struct).alias("latest"),
    )
    sales = read(spark, source, SALES).select(
        "sales_id", "sales_date", "product_code", "quantity"
    )
    price_lookup = materialize(price_lookup)
    joined_sales = sales.join(hint_hash_join(price_lookup), "product_code", "left")
    needs_asof_join = expr(
        "sales_date >= first_staged AND sales_date < latest.staged_at"
    )
    lookup_sales = joined_sales.filter(~needs_asof_join.eqNullSafe(True)).withColumn(
        "price", expr("if(sales_date >= first_staged, latest, listed)")
    )
    delivery_ranges = price_lookup.filter("first_staged < latest.staged_at").selectExpr(
        "product_code",
        "first_staged",
        "struct(latest.staged_at AS staged_at) AS latest",
    )
    asof_sales = sales.join(hint_hash_join(delivery_ranges), "product_code").filter(
        needs_asof_join
    )
    asof_sales = materialize(asof_sales.select(sales.columns))
    return union_by_name(
        lookup_sales.select(*sales.columns, "price.*"),
        asof_join(
            asof_sales, prices, ["product_code"], "sales_date", "staged_at", "sales_id"
        ),
    ).select(
        *sales.columns,
        col("product_price").alias("unit_price"),
        coalesce("origin", lit("none")).alias("price_source"),
        (col("quantity") * col("product_price")).cast("double").alias("total_amount"),
    )
