"""Reports on customer demographics and purchasing behaviour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    current_date,
    datediff,
    expr,
    floor,
    greatest,
    lit,
    months_between,
    to_date,
    when,
)

from tillhouse.functions.dates import Period, age_in_years, month_label, month_start
from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.ranking import compute_value_ranks
from tillhouse.reports.revenue import (
    filter_dated_sales,
    filter_not_null,
    filter_to_known_customers,
    with_sale_amounts,
)
from tillhouse.retail import CUSTOMERS, PRODUCTS, REPORTING_DAY, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read, read_sales

SCORE_LEVELS = 5


def with_age(customers_df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add each customer's `age` in whole years on `as_of` (default: today)."""
    reference_date = current_date() if as_of is None else lit(as_of)
    columns: list = list(customers_df.columns)
    columns.insert(
        columns.index("birth_date") + 1,
        age_in_years("birth_date", reference_date).alias("age"),
    )
    return customers_df.select(columns)


def customer_age(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return all customer profiles with their age on `as_of` (default: today)."""
    return with_age(read(spark, source, CUSTOMERS), as_of)


def compute_rfm_metrics(spark: SparkSession, source: Source, as_of: date) -> DataFrame:
    """Return `recency_days`, `purchase_days`, exact `spend` per known customer with priced sales."""
    sales_df = filter_dated_sales(
        read_sales(spark, source, Period.through(as_of)), "customer_id"
    )
    rfm_df = (
        with_sale_amounts(sales_df, read(spark, source, PRODUCTS))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max("sales_date")).alias("recency_days"),
            count_distinct(to_date("sales_date")).alias("purchase_days"),
            F.sum("amount").alias("spend"),
        )
    )
    return materialize(
        filter_to_known_customers(rfm_df, read(spark, source, CUSTOMERS))
    )


def customer_rfm(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and spend.

    Scores are quintiles based on the share of customers who rank strictly lower, so ties get the
    same score. Only the lower threshold of each score is computed, which avoids sorting customers.
    """
    rfm_df = compute_rfm_metrics(spark, source, as_of)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("purchase_days"),
        "m_score": col("spend"),
    }
    unpivoted_df = rfm_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quintile = expr(f"{SCORE_LEVELS} * below DIV (below + ties + above) + 1").alias(
        "level"
    )
    thresholds = (
        compute_value_ranks(unpivoted_df, "merit", ["score"])
        .groupBy("score", quintile)
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, lit(1))
    for name, level, threshold in thresholds:
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, level))
    return rfm_df.withColumns(scores).withColumn("spend", as_double("spend"))


def spend_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue by membership type, gender and 10-year age band at the time of sale."""
    sales_df = filter_dated_sales(read(spark, source, SALES), "customer_id")
    daily_spend_df = (
        with_sale_amounts(sales_df, read(spark, source, PRODUCTS))
        .groupBy("customer_id", to_date("sales_date").alias("day"))
        .agg(F.sum("amount").alias("amount"))
    )
    decade = floor(age_in_years("birth_date", "day") / 10).cast("int") * 10
    age_band = when(col("day") >= col("birth_date"), decade)
    customer_count = count_distinct("customer_id")
    return (
        daily_spend_df.join(read(spark, source, CUSTOMERS), "customer_id")
        .groupBy("membership_type", "customer_gender", age_band.alias("age_band"))
        .agg(
            customer_count.alias("customer_count"),
            F.sum("amount").cast("double").alias("revenue"),
            safe_divide(F.sum("amount"), customer_count).alias("revenue_per_customer"),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention rates for customer cohorts defined by first purchase month."""
    monthly_active_df = (
        filter_not_null(read(spark, source, SALES), "sales_date", "customer_id")
        .filter(col("quantity") > 0)
        .select("customer_id", month_start("sales_date").alias("month"))
        .distinct()
    )
    months_since = months_between("month", "cohort").cast("int").alias("months_since")
    cohorts_df = (
        filter_to_known_customers(monthly_active_df, read(spark, source, CUSTOMERS))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return cohorts_df.select(
        month_label("cohort").alias("cohort_month"),
        months_since,
        "active_customers",
        "cohort_size",
        safe_divide("active_customers", "cohort_size").alias("retention"),
    )
