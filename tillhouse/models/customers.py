"""Customer segmentation and churn prediction."""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    every,
    exp,
    get,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    to_date,
    when,
)

from tillhouse.functions.numbers import as_double
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.reports.revenue import filter_not_null
from tillhouse.retail import CUSTOMERS, REPORTING_DAY, SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read

logger = logging.getLogger(__name__)

DAYS_PER_MONTH = 30.4
ACTIVITY_WINDOWS_DAYS = (30, 90, 180, 365)

# Smoothing term added to a customer's active span so a single visit does not inflate the visit rate.
VISIT_RATE_PRIOR_DAYS = 90


def customer_segments(
    spark: SparkSession,
    source: Source,
    as_of: date = REPORTING_DAY,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster customers with purchases by k-means on standardised log recency, frequency and spend.

    Segments are numbered from 0 in ascending order of spend.
    """
    rfm = compute_rfm_metrics(spark, source, as_of).withColumn(
        "spend", as_double("spend")
    )
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    log_metrics = (
        log1p(greatest(c, lit(0))) for c in ("spend", "purchase_days", "recency_days")
    )
    features = rfm.withColumn("logs", array_to_vector(array(*log_metrics)))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    model = KMeans(k=segments, seed=seed, tol=0.02, maxIter=30).fit(features)

    centroid_spends = [centroid[0] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(centroid_spends)), key=centroid_spends.__getitem__)
    segment = get(
        lit([cluster_order.index(i) for i in range(len(centroid_spends))]), "prediction"
    )
    return model.transform(features).select(*rfm.columns, segment.alias("segment"))


def customer_lapse_model(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 9, 1),
    months: int = 6,
) -> DataFrame:
    """Return each customer's predicted churn probability and actual outcome.

    A customer has churned (`lapsed`) if they make no purchase for `months` months from `cutoff`.

    To avoid data leakage, a logistic regression is trained on snapshots from one and two such
    periods before `cutoff`. This requires nearly two periods of history and both label classes.
    Otherwise, a warning is logged and the probability is estimated from the customer's visit rate.
    """
    snapshots = materialize(_build_feature_snapshots(spark, source, cutoff, months))
    features = array_to_vector(col("features"))
    training_df = snapshots.filter("periods_back > 0").select(
        features.alias("features"),
        col("lapsed").cast("double").alias("label"),
        "tenure",
    )
    scoring_df = snapshots.filter("periods_back = 0")

    period_days = months * DAYS_PER_MONTH
    churn_rate, history_days = training_df.agg(avg("label"), F.max("tenure")).first()
    if history_days and history_days >= 0.75 * period_days and 0 < churn_rate < 1:
        model = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=30).fit(training_df)
        # Score manually: the model references the session, which is not serializable after an Observation.
        weights = model.coefficients.toArray().tolist()
        terms = (
            col("features")[index] * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-sum(terms, lit(model.intercept))))
    else:
        logger.warning(
            "Too little history to train on; using each customer's own pace of visits"
        )
        probability = _no_visit_probability(
            scoring_df.agg(F.max("tenure")).first()[0] or 1, period_days
        )
    rounded_probability = F.round(probability, 6).alias("lapse_probability")
    return scoring_df.select("customer_id", "lapsed", rounded_probability)


def _no_visit_probability(history_days: int, period_days: float) -> Column:
    """Return the negative binomial probability of no visit in the period, given recency-weighted visits."""
    decay_days = period_days / 2
    observed_days = decay_days * -math.expm1(-history_days / decay_days)
    return F.pow(observed_days / (observed_days + period_days), col("weighted_visits"))


def _build_feature_snapshots(
    spark: SparkSession, source: Source, cutoff: date, months: int
) -> DataFrame:
    """Build customer `features` and `lapsed` labels as of `cutoff` and two earlier cutoffs."""
    active_days = (
        filter_not_null(read(spark, source, SALES), "customer_id", "sales_date")
        .select("customer_id", to_date("sales_date").alias("day"))
        .distinct()
    )
    periods = (
        struct(
            lit(periods_back).alias("periods_back"),
            add_months(lit(cutoff), -periods_back * months).alias("opens"),
            add_months(lit(cutoff), (1 - periods_back) * months).alias("closes"),
        )
        for periods_back in range(3)
    )
    day = col("day")
    days_ago = when(day < col("opens"), datediff("opens", day))
    activity = (
        active_days.select("*", inline(array(*periods)))
        .filter(day < col("closes"))
        .groupBy("customer_id", "periods_back")
        .agg(
            every(days_ago.isNotNull()).alias("lapsed"),
            F.min(days_ago).alias("recency"),
            F.max(days_ago).alias("tenure"),
            count(days_ago).alias("visits"),
            F.sum(exp(-2 * days_ago / (months * DAYS_PER_MONTH))).alias(
                "weighted_visits"
            ),
            *(
                count_if(days_ago <= n).alias(f"visits_{n}")
                for n in ACTIVITY_WINDOWS_DAYS
            ),
        )
        .filter("visits > 0")
    )
    recency = col("recency")
    tenure = col("tenure")
    visits = col("visits")
    missed_visits = recency * visits / (tenure - recency + VISIT_RATE_PRIOR_DAYS)
    recent_visit_columns = (f"visits_{n}" for n in ACTIVITY_WINDOWS_DAYS)
    count_features = (recency, tenure, visits, missed_visits, *recent_visit_columns)
    is_premium = (col("membership_type") == "Premium").cast("double")
    return activity.join(read(spark, source, CUSTOMERS), "customer_id").select(
        "customer_id",
        "periods_back",
        "lapsed",
        "tenure",
        "weighted_visits",
        array(*map(log1p, count_features), is_premium).alias("features"),
    )
