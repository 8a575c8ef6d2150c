"""Archive sales past their retention date, and restore them to the fact table for audits."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.dates import Period
from tillhouse.operators.joins import union_by_name
from tillhouse.retail import SALES
from tillhouse.schema import TableSpec
from tillhouse.sources import Source, Warehouse, seeded
from tillhouse.sources.tables import PartitionedTable

SALES_ARCHIVE = TableSpec(
    "shop_sales_archive", SALES.fields, "sales_id", split=SALES.split
)


def archive_old_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    *,
    cutoff: date | datetime,
) -> DataFrame:
    """Move sales dated before `cutoff` to `shop_sales_archive` and return the union of both tables.

    The move scans only the monthly partitions before the cutoff, and a rerun completes an
    interrupted move. Archived ids are reserved so that later loads never reuse them.
    """
    warehouse = seeded(spark, source, warehouse, SALES)
    fact_table = warehouse.table(SALES)
    expired_period = Period(before=cutoff)
    if (
        max_id := fact_table.read(expired_period).agg(F.max("sales_id")).first()[0]
    ) is not None:
        fact_table.reserve_ids(max_id)
        _move_sales(expired_period, fact_table, warehouse.table(SALES_ARCHIVE))
    return _union_fact_and_archive(warehouse)


def restore_archived_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    *,
    since: date | datetime | None = None,
    before: date | datetime | None = None,
) -> DataFrame:
    """Restore a period's archived sales to the fact table and return the union of both tables.

    `since` is inclusive, `before` is exclusive, and either may be omitted. Sales keep their ids.
    The move scans only the period's monthly partitions, and a rerun completes an interrupted move.
    """
    warehouse = seeded(spark, source, warehouse, SALES)
    _move_sales(
        Period(since, before), warehouse.table(SALES_ARCHIVE), warehouse.table(SALES)
    )
    return _union_fact_and_archive(warehouse)


def _move_sales(
    period: Period, source_table: PartitionedTable, target_table: PartitionedTable
) -> None:
    """Copy the period's sales to the target if missing there, then delete them from the source."""
    source_df = source_table.read(period)
    missing_df = source_df.join(
        target_table.read(period), ["sales_id", "sales_date"], "left_anti"
    )
    if not missing_df.isEmpty():
        target_table.append(missing_df)
    source_table.rewrite(source_df, lambda df: df.filter(~period.holds("sales_date")))


def _union_fact_and_archive(warehouse: Warehouse) -> DataFrame:
    return union_by_name(
        warehouse.table(SALES).read().withColumn("stored_in", lit("fact")),
        warehouse.table(SALES_ARCHIVE).read().withColumn("stored_in", lit("archive")),
    )
