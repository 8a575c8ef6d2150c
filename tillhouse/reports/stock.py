"""Stock reports: valuation, days of cover, movements and ageing."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    expr,
    get,
    grouping_id,
    least,
    lit,
    to_date,
    when,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.numbers import or_zero, safe_divide
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.running import sum_following, with_running_aggregates
from tillhouse.reports.revenue import filter_dated_sales
from tillhouse.retail import DELIVERIES, PRODUCTS, REPORTING_DAY, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read, read_sales

COVER_PERIOD_DAYS = 90


def stock_valuation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product with its price and stock value (`revenue`), rounded to whole pounds.

    The stock value is computed from the exact price and rounded afterwards.
    """
    price = col("product_price")
    return read(spark, source, PRODUCTS).select(
        "product_code",
        "product_name",
        "product_description",
        "product_category",
        F.round(price).cast("double").alias("price"),
        "product_colour",
        "product_quantity",
        F.round(price * col("product_quantity")).cast("double").alias("revenue"),
    )


def stock_value_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate stock units and value by category and colour, by each alone, and overall."""
    category = "product_category"
    colour = "product_colour"
    products = read(spark, source, PRODUCTS)
    stock_value = col("product_price") * col("product_quantity")
    aggregations = (
        count_distinct("product_code").alias("product_count"),
        F.sum("product_quantity").alias("units"),
        F.sum(stock_value).cast("double").alias("stock_value"),
    )
    level = get(lit(["both", "category", "colour"]), grouping_id().cast("int"))
    grouping_sets = [(category, colour), (category,), (colour,)]
    grouped = products.groupingSets(grouping_sets, category, colour)
    # Compute the grand total separately, as a grouping set returns no row for an empty catalogue.
    grand_total = products.agg(lit("total").alias("level"), *aggregations)
    return union_by_name(
        grouped.agg(level.alias("level"), *aggregations), grand_total
    ).select("level", category, colour, "product_count", "units", "stock_value")


def stock_cover(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORTING_DAY,
    reorder_below_days: int = 30,
) -> DataFrame:
    """Compute days of stock cover from the last 90 days of sales and flag products to reorder."""
    stock = (
        read(spark, source, PRODUCTS)
        .groupBy("product_code")
        .agg(F.sum("product_quantity").alias("stock"))
    )
    quantity = col("quantity")
    is_recent = ~Period.through(as_of - timedelta(days=COVER_PERIOD_DAYS)).holds(
        "sales_date"
    )
    demand = (
        read_sales(spark, source, Period.through(as_of))
        .groupBy("product_code")
        .agg(
            to_date(F.max(when(quantity > 0, col("sales_date")))).alias("last_sold"),
            F.sum(when(is_recent, quantity)).alias("units_90d"),
        )
    )
    days_of_cover = when(
        col("units_90d") > 0, safe_divide(col("stock") * COVER_PERIOD_DAYS, "units_90d")
    )
    return stock.join(demand, "product_code", "left").select(
        "product_code",
        "stock",
        "last_sold",
        or_zero("units_90d"),
        days_of_cover.alias("days_of_cover"),
        when(col("last_sold").isNull(), "never_sold")
        .when(days_of_cover.isNull(), "idle")
        .when(days_of_cover < reorder_below_days, "reorder")
        .otherwise("ok")
        .alias("state"),
    )


def stock_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's deliveries, sales and running balance for every day with a movement.

    The catalogue quantity is the opening balance, as sales are never subtracted from it.
    """
    movements = union_by_name(
        read(spark, source, PRODUCTS).selectExpr(
            "product_code", "product_quantity AS opening"
        ),
        read(spark, source, DELIVERIES).selectExpr(
            "product_code",
            "to_date(staged_at) AS movement_date",
            "product_quantity AS received",
        ),
        filter_dated_sales(read(spark, source, SALES), "product_code").selectExpr(
            "product_code", "to_date(sales_date) AS movement_date", "quantity AS sold"
        ),
    )
    daily = movements.groupBy("product_code", "movement_date").agg(
        *(
            F.sum(or_zero(column)).alias(column)
            for column in ("opening", "received", "sold")
        )
    )
    # One row per day limits skew from best sellers; the opening balance (null date) sorts first.
    balance_window = Window.partitionBy("product_code").orderBy("movement_date")
    net_change = col("opening") + col("received") - col("sold")
    return (
        daily.withColumn("balance", F.sum(net_change).over(balance_window))
        .filter(col("movement_date").isNotNull())
        .drop("opening")
    )


def stock_ageing(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Allocate unsold stock to deliveries and compute its age, for markdown planning.

    Assumes FIFO, so the remaining stock belongs to the latest deliveries. Stock that cannot be
    attributed to a delivery gets one extra row per product, with a null `line_id` and age.
    """
    period = Period.through(as_of)
    deliveries = read(spark, source, DELIVERIES).filter(period.holds("staged_at"))
    sales = filter_dated_sales(read_sales(spark, source, period), "product_code")
    movements = union_by_name(
        read(spark, source, PRODUCTS).selectExpr(
            "product_code", "product_quantity AS units"
        ),
        deliveries.selectExpr(
            "product_code", "product_quantity AS units", "units > 0 AS delivered"
        ),
        sales.selectExpr("product_code", "-bigint(quantity) AS units"),
    )
    stock = materialize(
        movements.groupBy("product_code")
        .agg(expr("sum(units) AS stock"), expr("sum(if(delivered, 0, units)) AS older"))
        .filter("stock > 0")
    )
    receipts = deliveries.filter("product_quantity > 0").select(
        "product_code", "line_id", "staged_at", "product_quantity"
    )
    newer_units = sum_following("product_quantity")
    fifo_layers = (
        with_running_aggregates(
            receipts, ["staged_at", "line_id"], ["product_code"], newer=newer_units
        )
        .join(stock, "product_code")
        .select(
            "product_code",
            "line_id",
            "staged_at",
            least("product_quantity", col("stock") - or_zero("newer")).alias(
                "units_left"
            ),
            datediff(lit(as_of), "staged_at").alias("age_days"),
        )
    )
    unallocated_stock = stock.selectExpr("product_code", "older AS units_left")
    return union_by_name(fifo_layers, unallocated_stock).filter("units_left > 0")
