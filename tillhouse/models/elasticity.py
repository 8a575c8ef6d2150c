"""Price elasticity of demand, estimated from price changes at restock.

Each product's monthly units are compared with its previous month's to control for popularity. The
log odds of a unit being sold in the later month are modelled as a category-month fixed effect,
which absorbs seasonality and trend, plus the elasticity times the change in log price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    exp,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    log,
    size,
    sort_array,
    sqrt,
    struct,
    to_date,
    when,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.numbers import or_zero, safe_divide
from tillhouse.reports.pricing import build_price_timeline
from tillhouse.reports.revenue import (
    filter_not_null,
    get_product_categories,
    aggregate_units_sold,
)
from tillhouse.retail import DELIVERIES, PRODUCTS, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read

# Newton's method converges in a few steps. A fit that hits this limit has no likelihood maximum.
MAX_NEWTON_STEPS = 48
STEPS_PER_CHECK = 4

# Minimum Fisher information for a usable estimate. Below it, the standard error would exceed 1,000.
MIN_INFORMATION = 1e-6


def price_elasticity_model(
    spark: SparkSession,
    source: Source,
    tolerance: float = 1e-4,
    change_decimals: int = 4,
) -> DataFrame:
    """Estimate each category's percentage change in units sold per 1% change in price.

    `price_changes` counts the product-months whose price differs from the previous month, and
    `units_compared` is the total units sold in those month pairs. The elasticity and its standard
    error are null if a category has insufficient price variation or its fit does not converge.

    The fit iterates until no elasticity changes by more than `tolerance`. Log price changes are
    rounded to `change_decimals` places, which bounds the aggregated row count per category
    regardless of its size.
    """
    products = read(spark, source, PRODUCTS)
    categories = get_product_categories(products)
    month_pairs = (
        _pair_consecutive_months(read(spark, source, SALES))
        .join(categories, "product_code")
        .join(
            _build_price_periods(products, read(spark, source, DELIVERIES)),
            "product_code",
        )
    )
    month = col("month")
    log_price_change = _mean_log_price(month) - _mean_log_price(add_months(month, -1))
    log_price_change = when(
        size("spells") > 1, F.round(log_price_change, change_decimals)
    ).otherwise(0.0)
    observations = (
        month_pairs.groupBy("product_category", month, log_price_change.alias("change"))
        .agg(*(F.sum(c).alias(c) for c in ("later", "both")), count("*").alias("pairs"))
        .filter(col("change").isNotNull())
    )
    return (
        categories.groupBy("product_category")
        .agg(count("*").alias("products"))
        .join(
            _fit_logistic_regressions(observations, tolerance),
            "product_category",
            "left",
        )
        .withColumns(
            {name: or_zero(name) for name in ("price_changes", "units_compared")}
        )
    )


def _pair_consecutive_months(sales: DataFrame) -> DataFrame:
    """Return units per product and month (`later`) and their sum with the previous month's (`both`)."""
    valid_sales = filter_not_null(sales, "sales_date").filter(col("quantity") > 0)
    pair_entries = array(
        struct(col("sold_in").alias("month"), col("quantity").alias("later")),
        struct(add_months("sold_in", 1).alias("month"), lit(0).alias("later")),
    )
    return (
        aggregate_units_sold(valid_sales, month_start("sales_date").alias("sold_in"))
        .select("product_code", "quantity", inline(pair_entries))
        .groupBy("product_code", "month")
        .agg(F.sum("later").alias("later"), F.sum("quantity").alias("both"))
    )


def _build_price_periods(products: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Collect each product's price validity periods into `spells`, using each day's closing price."""
    closing_price = F.max(struct("staged_at", "product_price"))["product_price"]
    valid_until = lead("since").over(
        Window.partitionBy("product_code").orderBy("since")
    )
    return (
        build_price_timeline(products, deliveries)
        .groupBy("product_code", to_date("staged_at").alias("since"))
        .agg(log(closing_price).alias("log_price"))
        .withColumn("until", valid_until)
        .groupBy("product_code")
        .agg(
            sort_array(collect_list(struct("since", "until", "log_price"))).alias(
                "spells"
            )
        )
    )


def _mean_log_price(month: Column) -> Column:
    """Return the month's mean daily log price, or null if the price was zero on any day."""
    next_month = add_months(month, 1)

    def accumulate_period(acc: Column, period: Column) -> Column:
        overlap_days = datediff(
            least(period["until"], next_month), greatest(period["since"], month)
        )
        return when(
            overlap_days > 0, acc + overlap_days * period["log_price"]
        ).otherwise(acc)

    return aggregate("spells", lit(0.0), accumulate_period) / datediff(
        next_month, month
    )


def _fit_logistic_regressions(df: DataFrame, tolerance: float) -> DataFrame:
    """Fit all per-category logistic regressions together by iteratively reweighted least squares."""
    category_window = Window.partitionBy("product_category")
    month_window = Window.partitionBy("product_category", "month")
    later_units = col("later")
    total_units = col("both")
    log_odds = col("log_odds")
    weight = col("weight")
    working_response = col("working")
    centred_change = col("centred")

    def weighted_monthly_mean(value: Column) -> Column:
        return F.sum(weight * value).over(month_window) / F.sum(weight).over(
            month_window
        )

    probability = 1 / (1 + exp(-log_odds))
    variance = greatest(total_units * probability * (1 - probability), lit(1e-9))
    linearised = {
        "weight": variance,
        "working": log_odds + (later_units - total_units * probability) / variance,
    }
    change = col("change")
    demeaned = {
        "drift": weighted_monthly_mean(working_response),
        "centred": change - weighted_monthly_mean(change),
    }
    information = F.sum(weight * centred_change * centred_change)
    slope = when(
        information.over(category_window) > MIN_INFORMATION,
        F.sum(weight * centred_change * working_response).over(category_window)
        / information.over(category_window),
    )

    observed_log_odds = log((later_units + 0.5) / (total_units - later_units + 0.5))
    df = df.withColumns({"log_odds": observed_log_odds, "slope": lit(0.0)})
    has_converged = F.abs(or_zero("slope") - or_zero("previous")) <= tolerance
    for _ in range(MAX_NEWTON_STEPS // STEPS_PER_CHECK):
        df = df.repartition("product_category")
        for _ in range(STEPS_PER_CHECK):
            df = df.withColumns(linearised).withColumns(demeaned)
            df = df.withColumn("previous", col("slope")).withColumn("slope", slope)
            df = df.withColumn(
                "log_odds", col("drift") + or_zero("slope") * centred_change
            )
        df = materialize(df)
        if df.filter(~has_converged).isEmpty():
            break

    # A sale can include several units, so correct for overdispersion relative to the binomial model.
    degrees_of_freedom = count("*") - size(collect_set("month")) - 1
    dispersion = greatest(
        safe_divide(
            F.sum(weight * (working_response - log_odds) ** 2), degrees_of_freedom
        ),
        lit(1.0),
    )
    elasticity = first(when(has_converged, col("slope")))
    is_repriced = (col("change") != 0).cast("int")
    return df.groupBy("product_category").agg(
        F.sum(is_repriced * col("pairs")).alias("price_changes"),
        F.sum(is_repriced * total_units).alias("units_compared"),
        elasticity.alias("elasticity"),
        when(elasticity.isNotNull(), sqrt(dispersion / information)).alias(
            "standard_error"
        ),
    )
