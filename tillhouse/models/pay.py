"""Expected salary model for detecting pay outliers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    lit,
    regr_sxx,
    regr_sxy,
    when,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import aggregate_by_key
from tillhouse.retail import REPORTING_DAY, STAFF
from tillhouse.sources import Source, read


def salary_model(
    spark: SparkSession, source: Source, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Compare each salary with a least-squares fit on job title and length of service.

    With one intercept per title and a common slope, the fit has a closed form: the slope pools the
    within-title covariances, and each title's line passes through its means. One aggregation is
    therefore enough, regardless of the number of titles.
    """
    staff = read(spark, source, STAFF).select(
        "staff_id",
        "job_title",
        "salary",
        datediff(lit(as_of), "date_of_joining").alias("service_days"),
    )
    salary = col("salary").cast("double")
    service_days = col("service_days")
    title_stats = aggregate_by_key(
        staff,
        "job_title",
        avg(salary).alias("mean_salary"),
        avg(service_days).alias("mean_service"),
        regr_sxy(salary, service_days).alias("sxy"),
        regr_sxx(salary, service_days).alias("sxx"),
    )
    slope = title_stats.agg(
        coalesce(safe_divide(F.sum("sxy"), F.sum("sxx")), lit(0.0))
    ).scalar()
    fitted_salary = col("mean_salary") + slope * (service_days - col("mean_service"))
    expected_salary = col("expected_salary")
    return (
        staff.join(title_stats, "job_title")
        .select(*staff.columns, fitted_salary.alias("expected_salary"))
        .withColumn("pay_ratio", when(expected_salary >= 1, salary / expected_salary))
    )
