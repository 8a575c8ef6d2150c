"""Ranks, medians and top-n lists for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.running import (
    sum_following,
    running_sum,
    with_running_aggregates,
)
from tillhouse.session import materialize


def compute_value_ranks(
    df: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return rank statistics for each distinct value of `value_col` within each group.

    `ties`, `below` and `above` count the rows with an equal, lower and higher value.
    """
    counts_df = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("ties")))
    ranked_df = with_running_aggregates(
        counts_df,
        [value_col],
        keys,
        below=running_sum("ties"),
        above=sum_following("ties"),
    )
    return ranked_df.withColumns(
        {"below": col("below") - col("ties"), "above": or_zero("above")}
    )


def compute_exact_medians(
    df: DataFrame, value_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's exact median. Spark's built-in would collect a group in one task."""
    non_null_df = df.filter(col(value_col).isNotNull())
    middle_values_df = compute_value_ranks(non_null_df, value_col, keys).filter(
        "abs(below - above) <= ties"
    )
    return middle_values_df.groupBy(*keys).agg(avg(value_col).alias(output_col))


def top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the limit within each task before the shuffle, so large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)
