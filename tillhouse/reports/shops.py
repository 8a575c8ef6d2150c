"""Shop performance reports: revenue, daily trends, trading hours and payroll."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    get,
    grouping_id,
    hour,
    lag,
    lead,
    least,
    lit,
    sequence,
    to_date,
    weekday,
    when,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.numbers import as_double, or_zero, safe_divide
from tillhouse.operators.joins import aggregate_by_key
from tillhouse.operators.ranking import compute_exact_medians
from tillhouse.reports.revenue import (
    filter_dated_sales,
    filter_not_null,
    with_sale_amounts,
    aggregate_units_sold,
)
from tillhouse.retail import PRODUCTS, SALES, SHOPS, STAFF
from tillhouse.sources import Source, read, read_sales

# Rollup hierarchy, from the coarsest level to the finest.
_LOCATION_COLUMNS = {
    "country": "shop_country",
    "state": "shop_state",
    "city": "shop_city",
    "shop": "shop_id",
}

SHORT_AVERAGE_DAYS = 7
LONG_AVERAGE_DAYS = 28


def revenue_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up revenue, units and distinct customers by shop, city, state, country and overall."""
    location_columns = list(_LOCATION_COLUMNS.values())
    shops = aggregate_by_key(
        read(spark, source, SHOPS), location_columns, count("*").alias("entries")
    )
    customer_spend = (
        with_sale_amounts(
            filter_not_null(read(spark, source, SALES), "quantity"),
            read(spark, source, PRODUCTS),
        )
        .groupBy("shop_id", "customer_id")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(col("quantity") * col("lines")).alias("units"),
        )
    )
    levels = lit([*reversed(_LOCATION_COLUMNS), "total"])
    return (
        customer_spend.join(shops, "shop_id")
        .rollup(location_columns)
        .agg(
            get(levels, bit_count(grouping_id())).alias("level"),
            F.sum(col("amount") * col("entries")).cast("double").alias("revenue"),
            F.sum(col("units") * col("entries")).alias("units"),
            count_distinct("customer_id").alias("customer_count"),
        )
        .select("level", *location_columns, "revenue", "units", "customer_count")
    )


def shop_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each shop's daily revenue with its 7-day and 28-day moving averages.

    Days without sales are zero-filled only while the longer window still contains a sale, so an
    outlier timestamp that is years too early does not generate years of empty rows.
    """
    day = col("sale_day")
    sales = filter_dated_sales(read(spark, source, SALES), "shop_id")
    daily = (
        with_sale_amounts(sales, read(spark, source, PRODUCTS))
        .groupBy("shop_id", to_date("sales_date").alias("sale_day"))
        .agg(F.sum("amount").alias("revenue"))
    )
    shop_window = Window.partitionBy("shop_id").orderBy(day)
    gap_days = coalesce(datediff(lead(day).over(shop_window), day) - 1, lit(0))
    gap_filled = (
        daily.withColumn("filled", least(gap_days, lit(LONG_AVERAGE_DAYS - 1)))
        .withColumn("to_date", F.sum("revenue").over(shop_window))
        .withColumn("offset", explode(sequence(lit(0), "filled")))
        .withColumn("sale_day", date_add(day, "offset"))
    )

    # Dates are skipped only after 27 zero-filled days, so lagging by rows equals lagging by days.
    def moving_average(days: int) -> Column:
        lagged_total = lag("to_date", days, 0).over(shop_window)
        return safe_divide(col("to_date") - lagged_total, lit(days)).alias(
            f"average_{days}d"
        )

    return gap_filled.select(
        "shop_id",
        "sale_day",
        when(col("offset") == 0, as_double("revenue")).otherwise(0.0).alias("revenue"),
        moving_average(SHORT_AVERAGE_DAYS),
        moving_average(LONG_AVERAGE_DAYS),
    )


def trading_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each shop's sales by weekday (1 is Monday) and hour, for staff scheduling."""
    hourly_sales = (
        filter_not_null(read(spark, source, SALES), "sales_date", "shop_id")
        .groupBy(
            "shop_id",
            (weekday("sales_date") + 1).alias("day_of_week"),
            hour("sales_date").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("sale_count"),
            F.sum(or_zero("quantity")).alias("units"),
            count_distinct("staff_id").alias("sellers"),
        )
    )
    shop_sale_count = F.sum("sale_count").over(Window.partitionBy("shop_id"))
    return hourly_sales.withColumn(
        "share_of_shop", safe_divide("sale_count", shop_sale_count)
    )


def shop_payroll(spark: SparkSession, source: Source, year: int = 2025) -> DataFrame:
    """Compare each shop's active headcount and payroll with its revenue in `year`."""
    active_staff = read(spark, source, STAFF).filter(col("status") == "Active")
    payroll = active_staff.groupBy("shop_id").agg(
        count("*").alias("headcount"), F.sum("salary").alias("payroll")
    )
    sales = read_sales(spark, source, Period(date(year, 1, 1), date(year + 1, 1, 1)))
    shop_revenue = (
        with_sale_amounts(
            aggregate_units_sold(sales, "shop_id"), read(spark, source, PRODUCTS)
        )
        .groupBy("shop_id")
        .agg(F.sum("amount").alias("revenue"))
    )
    return (
        read(spark, source, SHOPS)
        .select("shop_id")
        .distinct()
        .join(payroll, "shop_id", "left")
        .join(
            compute_exact_medians(active_staff, "salary", ["shop_id"], "median_salary"),
            "shop_id",
            "left",
        )
        .join(shop_revenue, "shop_id", "left")
        .withColumns(
            {name: or_zero(name) for name in ("headcount", "payroll", "revenue")}
        )
        .select(
            "shop_id",
            "headcount",
            *map(as_double, ("payroll", "median_salary", "revenue")),
            safe_divide("revenue", "headcount").alias("revenue_per_head"),
            safe_divide("payroll", "revenue").alias("payroll_ratio"),
        )
    )
