"""Shared transformations for computing revenue from sales.

The fact table stores no price, so a sale's amount is its quantity times the current catalogue
price. A duplicate product code in the catalogue yields one line per matching row for each sale.
Summing prices per product code before the join gives the same totals without the fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from tillhouse.functions.dates import month_start, year_and_month
from tillhouse.functions.numbers import as_double, growth_rate
from tillhouse.operators.id_sets import semi_join_ids
from tillhouse.operators.joins import is_broadcastable, aggregate_by_key


def filter_to_known_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Keep sales whose `customer_id` exists in `customers`."""
    return semi_join_ids(sales, customers, "customer_id")


def filter_dated_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Keep sales where the date, quantity and all `required_columns` are non-null."""
    return filter_not_null(sales, "sales_date", "quantity", *required_columns)


def filter_not_null(sales: DataFrame, *columns: str) -> DataFrame:
    """Keep sales where all `columns` are non-null.

    Unlike `dropna`, this predicate is pushed down to the Parquet scan.
    """
    return sales.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def with_sale_amounts(
    sales: DataFrame, products: DataFrame, product_columns: Sequence[str] = ()
) -> DataFrame:
    """Inner join sales to prices, adding `amount` and `lines` (the matching catalogue row count).

    With `product_columns`, a sale appears once per distinct combination of its product's values
    in those columns.
    """
    prices = aggregate_by_key(
        products,
        ["product_code", *product_columns],
        # Spark stores decimals with a precision of up to 18 compactly as longs.
        F.sum("product_price").cast("decimal(18,2)").alias("summed_price"),
        count("*").alias("lines"),
    )
    amount = col("quantity") * col("summed_price")
    return sales.join(prices, "product_code").withColumn("amount", amount)


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one category per product code, taking the first in code point order on conflict."""
    return aggregate_by_key(
        products, "product_code", F.min("product_category").alias("product_category")
    )


def aggregate_units_sold(sales: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum `quantity` by product and `keys`, which reduces join skew from best-selling products."""
    return sales.groupBy("product_code", *keys).agg(F.sum("quantity").alias("quantity"))


def aggregate_monthly_revenue(
    sales: DataFrame,
    products: DataFrame,
    *keys: str,
    product_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute exact `revenue` by `year`, `month_of_sale`, sales `keys` and `product_columns`.

    If the catalogue is too large to broadcast, sales are aggregated by product before the join.
    """
    sales_with_month = sales.withColumn("month", month_start("sales_date"))
    if not is_broadcastable(
        products.select("product_code", "product_price", *product_columns)
    ):
        sales_with_month = aggregate_units_sold(sales_with_month, *keys, "month")
    return (
        with_sale_amounts(sales_with_month, products, product_columns)
        .groupBy(*keys, *product_columns, *year_and_month("month"))
        .agg(F.sum("amount").alias("revenue"))
    )


def with_growth(monthly: DataFrame, *partition_by: str) -> DataFrame:
    """Replace exact monthly `revenue` with `total_sales` and its month-on-month growth.

    Growth is relative to the previous row, regardless of gaps between months, and null dates sort
    first. Each window partition holds only one row per calendar month.
    """
    previous_revenue = lag("revenue").over(
        Window.partitionBy(*partition_by).orderBy("year", "month_of_sale")
    )
    return monthly.select(
        *(column for column in monthly.columns if column != "revenue"),
        as_double("revenue").alias("total_sales"),
        growth_rate(col("revenue"), previous_revenue).alias("month_growth"),
    )
