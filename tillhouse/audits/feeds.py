"""Pre-load validation of the input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from tillhouse.functions.parsing import significant_length
from tillhouse.operators.ingest import try_cast_lines, with_derived_columns
from tillhouse.operators.joins import union_by_name
from tillhouse.retail import FEEDS
from tillhouse.schema import FeedSpec
from tillhouse.sources import Source, read


def count_nulls(feed_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Count nulls in each required feed column, and the batches they would cause to be rejected."""
    required_cols = [field.name for field in feed.sent_fields if field.required]
    batch_counts = feed_df.groupBy("batch_id").agg(
        count("*").alias("lines"),
        *(count_if(col(c).isNull()).alias(c) for c in required_cols),
    )
    findings = (
        struct(
            lit(column).alias("column_name"),
            coalesce(F.sum("lines"), lit(0)).alias("row_count"),
            coalesce(F.sum(column), lit(0)).alias("null_count"),
            count_if(col(column) > 0).alias("batch_count"),
        )
        for column in required_cols
    )
    return _explode_findings(batch_counts.agg(array(*findings).alias("findings")), feed)


def count_length_violations(feed_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the violation count and longest observed length of each length-limited feed column."""
    findings = (
        struct(
            lit(field.name).alias("column_name"),
            lit(field.max_length).alias("max_length"),
            count_if(significant_length(field.name) > field.max_length).alias(
                "too_long"
            ),
            F.max(significant_length(field.name)).alias("longest"),
        )
        for field in feed.target.fields
        if field.max_length
    )
    return _explode_findings(
        with_derived_columns(feed_df, feed).agg(array(*findings).alias("findings")),
        feed,
    )


def find_invalid_values(feed_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return every feed value that fails validation, reporting duplicate lines once."""
    return (
        try_cast_lines(feed_df, feed)
        .filter("faulty")
        .select(
            lit(feed.name).alias("table_name"), "line_id", "batch_id", inline("faults")
        )
        .select(
            "table_name", "line_id", "column_name", "batch_id", "fault", "raw_value"
        )
        .distinct()
    )


def not_null_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count nulls in the required columns of every feed."""
    feeds = (
        feed for feed in FEEDS if any(field.required for field in feed.sent_fields)
    )
    return union_by_name(
        *(count_nulls(read(spark, source, feed), feed) for feed in feeds)
    )


def varchar_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count values that exceed their column's length limit in every feed."""
    feeds = (
        feed for feed in FEEDS if any(field.max_length for field in feed.target.fields)
    )
    return union_by_name(
        *(count_length_violations(read(spark, source, feed), feed) for feed in feeds)
    )


def feed_fault_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report every missing, malformed or overlong feed value so it can be corrected upstream."""
    return union_by_name(
        *(find_invalid_values(read(spark, source, feed), feed) for feed in FEEDS)
    )


def _explode_findings(summary_df: DataFrame, feed: FeedSpec) -> DataFrame:
    return summary_df.select(lit(feed.name).alias("table_name"), inline("findings"))
