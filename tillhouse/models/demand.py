"""Daily demand forecasting per shop."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    pmod,
    sequence,
    when,
)

from tillhouse.functions.dates import Period
from tillhouse.functions.numbers import or_zero
from tillhouse.reports.revenue import filter_not_null
from tillhouse.session import materialize
from tillhouse.sources import Source, read_sales

BASE_DAYS = 28
TRADING_YEAR_DAYS = 364
SHARE_HALF_LIFE_DAYS = 180

# Pseudo-counts that shrink the seasonal factor towards 1 and a shop's weekday mix towards the chain's.
SEASON_PRIOR_SALES = 500
WEEKDAY_PRIOR_SALES = 2000


def shop_demand_forecast(
    spark: SparkSession, source: Source, start: date = date(2026, 2, 1), days: int = 28
) -> DataFrame:
    """Return forecast and actual daily sales counts per shop for `days` days from `start`.

    The forecast uses only sales before `start`. Shop-level counts are noisy, so the chain-wide
    rate is forecast first, as the last four weeks' average adjusted for prior years' seasonality.
    It is then allocated by shop and weekday, with weekday shares smoothed towards the chain's.
    """
    offset = col("offset")
    daily_sales = materialize(
        filter_not_null(
            read_sales(spark, source, Period(before=start + timedelta(days=days))),
            "shop_id",
        )
        .groupBy("shop_id", datediff("sales_date", lit(start)).alias("offset"))
        .agg(count("*").alias("actual"))
    )
    history = daily_sales.filter(offset < 0)

    weight = col("actual") * F.pow(2.0, offset / SHARE_HALF_LIFE_DAYS)
    weekday_weights = array(
        *(F.sum(when(pmod(offset, 7) == d, weight).otherwise(0)) for d in range(7))
    )
    chain_weekday_weights = [
        sales or 0.0 for sales in history.agg(weekday_weights).first()[0]
    ]
    chain_weight = sum(chain_weekday_weights) or 1.0
    shop_weights = history.groupBy("shop_id").agg(
        weekday_weights.alias("week"), F.sum(weight).alias("weight")
    )

    weekday = pmod(offset, 7)
    chain_weekday_share = get(lit(chain_weekday_weights), weekday) / chain_weight
    weekday_share = (
        get("week", weekday) + WEEKDAY_PRIOR_SALES * chain_weekday_share
    ) / (col("weight") + WEEKDAY_PRIOR_SALES)
    weekly_sales = (
        7 * _forecast_chain_daily_sales(history, days) * col("weight") / chain_weight
    )
    return (
        shop_weights.withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .join(daily_sales.filter(offset >= 0), ["shop_id", "offset"], "left")
        .select(
            "shop_id",
            date_add(lit(start), offset).alias("forecast_day"),
            or_zero("actual"),
            F.round(weekly_sales * weekday_share, 6).alias("forecast"),
        )
    )


def _forecast_chain_daily_sales(history: DataFrame, days: int) -> float:
    """Forecast average chain-wide daily sales over the next `days` days."""
    offset = col("offset")
    years_ago = ceil((-offset - BASE_DAYS) / TRADING_YEAR_DAYS)
    aligned_offset = offset + years_ago * TRADING_YEAR_DAYS
    rates_by_year = history.groupBy(years_ago.alias("years_ago")).agg(
        (F.sum(when(aligned_offset < 0, col("actual"))) / BASE_DAYS).alias("base"),
        (F.sum(when(aligned_offset.between(0, days - 1), col("actual"))) / days).alias(
            "ahead"
        ),
        F.min(aligned_offset).alias("first_day"),
    )
    # Exclude years whose data starts partway through the base period, as they overstate growth.
    is_comparable = (col("first_day") < 7 - BASE_DAYS) & col("ahead").isNotNull()
    current_base_rate, past_base_rate, past_horizon_rate = (
        rate or 0.0
        for rate in rates_by_year.agg(
            F.sum(when(col("years_ago") == 0, col("base"))),
            F.sum(when(is_comparable, col("base"))),
            F.sum(when(is_comparable, col("ahead"))),
        ).first()
    )
    prior = SEASON_PRIOR_SALES / BASE_DAYS
    return current_base_rate * (past_horizon_rate + prior) / (past_base_rate + prior)
