"""Audits of the sales fact table for dimension mismatches, late arrivals and invalid refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    greatest,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from tillhouse.functions.dates import month_label, month_start
from tillhouse.operators.joins import select_join_keys, aggregate_by_key
from tillhouse.operators.running import (
    max_preceding,
    running_sum,
    with_running_aggregates,
)
from tillhouse.operators.temporal import asof_join
from tillhouse.reports.revenue import filter_not_null
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES, SHOPS, STAFF
from tillhouse.session import materialize
from tillhouse.sources import Source, read


def sales_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile the fact table with the monthly report and the sales view, by month and reason.

    Each sale is assigned the first matching reason. `monthly_amount` is what those sales contribute
    to the monthly report, and `detail_amount` is what they contribute to the view.
    """
    # Each dimension join adds a column named after it with the match count, or null if unmatched.
    sales = read(spark, source, SALES)
    row_count = count("*")
    shops = aggregate_by_key(
        read(spark, source, SHOPS), "shop_id", row_count.alias("shops")
    )
    sales = sales.join(shops, "shop_id", "left")
    for dimension in (CUSTOMERS, STAFF):
        dimension_keys = read(spark, source, dimension).selectExpr(
            dimension.primary_key, f"1L AS {dimension.name}"
        )
        sales = sales.join(dimension_keys, dimension.primary_key, "left")
    price = F.sum("product_price").alias("price")
    products = aggregate_by_key(
        read(spark, source, PRODUCTS),
        "product_code",
        row_count.alias("products"),
        price,
    )
    sales = sales.join(products, "product_code", "left")

    reason = (
        when(col("products").isNull(), "no_product")
        .when(col("customers").isNull(), "no_customer")
        .when(col("staff").isNull(), "no_staff")
        .when(col("shops").isNull(), "no_shop")
        .when(greatest("products", "shops") > 1, "multiplied")
        .otherwise("ok")
    )
    # An unmatched dimension propagates null through the multiplication, so the sums skip the row.
    monthly_units = col("quantity") * col("customers")
    detail_units = monthly_units * col("staff") * col("shops")
    amounts = (
        coalesce(F.sum(units * col("price")), lit(0)).cast("double").alias(name)
        for name, units in (
            ("monthly_amount", monthly_units),
            ("detail_amount", detail_units),
        )
    )
    return (
        sales.groupBy(
            month_start("sales_date").alias("sale_month"), reason.alias("reason")
        )
        .agg(count("*").alias("sale_count"), *amounts)
        .withColumn("sale_month", month_label("sale_month"))
    )


def away_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Find staff with sales outside their home shop or before their joining date."""
    sellers = read(spark, source, STAFF).select(
        "staff_id", col("shop_id").alias("home_shop_id"), "date_of_joining"
    )
    is_before_joining = to_date("sales_date") < col("date_of_joining")
    is_other_shop = col("shop_id") != col("home_shop_id")
    staff_shop_counts = aggregate_by_key(
        read(spark, source, SALES).join(sellers, "staff_id"),
        ["staff_id", "home_shop_id", "shop_id"],
        count("*").alias("sales"),
        count_if(is_before_joining).alias("early"),
    )
    return (
        staff_shop_counts.groupBy("staff_id", "home_shop_id")
        .agg(
            F.sum("sales").alias("sale_count"),
            F.sum(when(is_other_shop, col("sales")).otherwise(0)).alias("away_count"),
            count_if(is_other_shop).alias("away_shops"),
            F.sum("early").alias("early_count"),
        )
        .filter("away_count > 0 OR early_count > 0")
    )


def late_sales(
    spark: SparkSession, source: Source, tolerance_hours: int = 24
) -> DataFrame:
    """Find late-arriving sales beyond `tolerance_hours` and flag those that reopen a prior month.

    Ids are assigned in arrival order, so `newest_before` is the latest event time among lower ids.
    """
    sales = filter_not_null(read(spark, source, SALES), "sales_date")
    arrivals = sales.select("sales_id", "shop_id", "sales_date")
    event_time = col("sales_date")
    high_watermark = col("newest_before")
    return (
        with_running_aggregates(
            arrivals, ["sales_id"], newest_before=max_preceding(event_time)
        )
        .filter(
            event_time + make_dt_interval(hours=lit(tolerance_hours)) < high_watermark
        )
        .withColumn("days_late", datediff(high_watermark, event_time))
        .withColumn(
            "reopens_month", month_start(high_watermark) != month_start(event_time)
        )
    )


def refund_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Match each refund to the customer's latest purchase of that product as of the refund time.

    `finding` is 'untraceable' if the customer, product or timestamp is null, 'no_purchase' if no
    purchase matches, 'exceeds_purchase' if cumulative refunded units exceed the units in that
    purchase, and 'matched' otherwise.
    """
    sales = read(spark, source, SALES)
    join_keys = ["customer_id", "product_code"]
    refunds = materialize(sales.filter(col("quantity") < 0))
    purchase_lines = filter_not_null(sales, "sales_date").filter(col("quantity") > 0)
    purchases = aggregate_by_key(
        purchase_lines.join(
            select_join_keys(refunds, join_keys), join_keys, "left_semi"
        ),
        [*join_keys, "sales_date"],
        F.max("sales_date").alias("purchased_at"),
        F.sum("quantity").alias("units_purchased"),
    )
    purchases = materialize(purchases)
    joined_df = asof_join(
        refunds, purchases, join_keys, "sales_date", "sales_date", "sales_id"
    )
    cumulative_df = with_running_aggregates(
        materialize(joined_df),
        ["sales_date", "sales_id"],
        [*join_keys, "purchased_at"],
        units_refunded=running_sum(-col("quantity").cast("bigint")),
    )
    has_null_key = expr(
        "customer_id IS NULL OR product_code IS NULL OR sales_date IS NULL"
    )
    return cumulative_df.withColumn(
        "finding",
        when(has_null_key, "untraceable")
        .when(col("purchased_at").isNull(), "no_purchase")
        .when(col("units_refunded") > col("units_purchased"), "exceeds_purchase")
        .otherwise("matched"),
    ).drop("units_refunded")
