"""Compact the small files that frequent loads create in the fact table."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    substring_index,
)

from tillhouse.retail import SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, Warehouse, seeded
from tillhouse.sources.tables import PartitionedTable


def compact_fact(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Compact each month's small files and return its file and row counts before and after.

    A month is rewritten into files of about `file_bytes` only if that at least halves its file
    count. Each output file gets its own task, regardless of the month's size. Data is unchanged.
    """
    if file_bytes < 1:
        raise ValueError("A file holds at least one byte")
    fact_table = seeded(spark, source, warehouse, SALES).table(SALES)
    old_stats_df = materialize(_get_monthly_file_stats(fact_table))
    target_counts = {
        month: target_count
        for month, file_count, total_bytes in old_stats_df.select(
            "month", "files", "bytes"
        ).collect()
        if 2 * (target_count := math.ceil(total_bytes / file_bytes)) <= file_count
    }
    if target_counts:
        fact_table.replace_partitions(
            sorted(target_counts),
            repartition_for_compaction(_with_month(fact_table), target_counts),
        )
    new_stats_df = materialize(
        _get_monthly_file_stats(fact_table).filter(
            col("month").isin(list(target_counts))
        )
    )
    return (
        old_stats_df.alias("old")
        .join(new_stats_df.alias("new"), "month", "left")
        .selectExpr(
            "month",
            "old.files AS files_before",
            "coalesce(new.files, old.files) AS files_after",
            "old.sales AS sales_before",
            "coalesce(new.sales, old.sales) AS sales_after",
        )
    )


def repartition_for_compaction(
    sales_df: DataFrame, file_counts: Mapping[str, int]
) -> DataFrame:
    """Filter to the months in `file_counts` and repartition into one partition per output file.

    A write task sorts its entire partition, so each task gets the rows for only one file.
    """

    def lookup_by_month(values: list[int]) -> Column:
        return map_from_arrays(lit(list(file_counts)), lit(values))[col("month")]

    *offsets, num_partitions = accumulate(file_counts.values(), initial=0)
    partition_id = lookup_by_month(offsets) + pmod(
        F.hash("sales_id"), lookup_by_month(list(file_counts.values()))
    )
    return sales_df.filter(col("month").isin(list(file_counts))).repartitionById(
        num_partitions, partition_id
    )


def _with_month(fact_table: PartitionedTable) -> DataFrame:
    """Read the table with `month` derived from the partition name, to allow partition pruning."""
    month = substring_index(SALES.split.column, ".", 1)
    return fact_table.read_with_partition().withColumn("month", month)


def _get_monthly_file_stats(fact_table: PartitionedTable) -> DataFrame:
    per_file = _with_month(fact_table).groupBy(
        "month", "_metadata.file_path", "_metadata.file_size"
    )
    return (
        per_file.count()
        .groupBy("month")
        .agg(count("*"), F.sum("file_size"), F.sum("count"))
        .toDF("month", "files", "bytes", "sales")
    )
