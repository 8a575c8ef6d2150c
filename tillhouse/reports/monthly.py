"""Monthly revenue and growth reports for sales to known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_date, monthname

from tillhouse.functions.numbers import as_double
from tillhouse.operators.ranking import top_n
from tillhouse.reports.revenue import (
    filter_dated_sales,
    aggregate_monthly_revenue,
    filter_to_known_customers,
    with_growth,
)
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read

_CLOSING_COLUMNS = ("year", "month", "total_sales", "month_growth")


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per calendar month, with one extra row for sales with a null date.

    Staff and shops are not joined, so the totals can exceed those of the sales view.
    """
    total_sales = as_double("revenue").alias("total_sales")
    return _get_revenue_with_month_names(spark, source).select(
        "year", "month_of_sale", "month", total_sales
    )


def monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue and its growth, as a ratio, over the previous month with sales."""
    return with_growth(_get_revenue_with_month_names(spark, source))


def latest_month_growth(
    spark: SparkSession, source: Source, separate_maxima: bool = False
) -> DataFrame:
    """Return revenue and growth for the latest month with sales.

    With `separate_maxima`, the maximum year and maximum month number are computed independently
    and the row must match both. This is equivalent within a single year, but across years the
    result is empty until the latest year reaches the highest month number of any earlier year.
    """
    monthly = monthly_growth(spark, source).filter(col("year").isNotNull())
    if separate_maxima:
        monthly = materialize(monthly)
        is_max_year, is_max_month = (
            col(c) == monthly.agg(F.max(c)).scalar() for c in ("year", "month_of_sale")
        )
        latest_month = monthly.filter(is_max_year & is_max_month)
    else:
        latest_month = monthly.orderBy(desc("year"), desc("month_of_sale")).limit(1)
    return latest_month.select(*_CLOSING_COLUMNS)


def latest_month_in_year(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's latest month, with growth over that year's previous month with sales."""
    monthly = with_growth(
        _get_revenue_with_month_names(spark, source).filter(col("year").isNotNull()),
        "year",
    )
    return top_n(monthly, ["year"], [desc("month_of_sale")], 1).select(
        *_CLOSING_COLUMNS
    )


def shop_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue and month-on-month growth for each `shop_id` in the sales table."""
    sales = filter_dated_sales(read(spark, source, SALES), "shop_id")
    sales = filter_to_known_customers(sales, read(spark, source, CUSTOMERS))
    return with_growth(
        aggregate_monthly_revenue(sales, read(spark, source, PRODUCTS), "shop_id"),
        "shop_id",
    )


def _get_revenue_with_month_names(spark: SparkSession, source: Source) -> DataFrame:
    sales = filter_to_known_customers(
        read(spark, source, SALES), read(spark, source, CUSTOMERS)
    )
    month_name = monthname(make_date("year", "month_of_sale", lit(1)))
    return aggregate_monthly_revenue(sales, read(spark, source, PRODUCTS)).select(
        "year", month_name.alias("month"), "month_of_sale", "revenue"
    )
