"""Data marts derived from the star schema and persisted for reporting tools."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.functions.dates import UNDATED, Period
from tillhouse.functions.numbers import as_double, or_zero
from tillhouse.loading.batches import split_batches
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import (
    increment_assignments,
    source_column,
    merge,
    overwrite_assignments,
    find_unmatched_rows,
)
from tillhouse.operators.temporal import build_validity_periods
from tillhouse.reports.pricing import get_staged_prices
from tillhouse.reports.revenue import (
    filter_dated_sales,
    aggregate_monthly_revenue,
    filter_to_known_customers,
)
from tillhouse.reports.sales_view import build_sales_view
from tillhouse.retail import CUSTOMERS, DELIVERIES, PRODUCTS, SALES, SALES_FEED
from tillhouse.schema import Field, PartitionSpec, TableSpec
from tillhouse.sources import Source, Warehouse, read, read_sales

_TOTAL_TYPE = "decimal(38,2)"
_MONTH_FIELDS = (Field("year", "int"), Field("month_of_sale", "int"))

# Revenue per month from the fact table, from feeds and in total, with the last refresh that
# updated it.
MONTHLY_REVENUE = TableSpec(
    "monthly_revenue",
    (
        *_MONTH_FIELDS,
        Field("total_before", _TOTAL_TYPE, required=False),
        Field("total_added", _TOTAL_TYPE, required=False),
        Field("total_after", _TOTAL_TYPE),
        Field("last_refresh", "bigint"),
    ),
)

# The feed lines processed by each refresh, and its monthly revenue deltas (null `line_id`).
MONTHLY_REVENUE_LOG = TableSpec(
    "monthly_revenue_log",
    (
        Field("refresh", "bigint"),
        Field("line_id", "bigint", required=False),
        Field("refused_batch", "bigint", required=False),
        *(
            Field(field.name, field.data_type, required=False)
            for field in _MONTH_FIELDS
        ),
        Field("revenue", _TOTAL_TYPE, required=False),
    ),
)


def sales_mart_export(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    month: str | None = None,
) -> DataFrame:
    """Write the sales view to `sales_mart`, partitioned by month, and return its manifest.

    A rerun replaces the previous export once the new one is complete. With `month` ('yyyy-MM' or
    'undated'), only that partition is computed and overwritten.

    The join tasks write their output directly, one file per task and month. Repartitioning by
    month first would shuffle all the view's string columns, which are larger than the export.
    """
    sales = None if month is None else _read_sales_for_month(spark, source, month)
    view = build_sales_view(spark, source, sales, hash_joins=True)
    partition_spec = PartitionSpec.by_month("sale_month", "sales_date", in_order=True)
    mart = (warehouse or Warehouse.scratch(spark)).table_for(
        "sales_mart", view, partition_spec
    )
    if month is None:
        mart.replace(view)
    else:
        mart.replace_partitions([month], view)
    return (
        mart.read_with_partition()
        .groupBy("sale_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("sales_id").alias("sale_count"),
            F.sum(or_zero("quantity")).alias("units"),
            F.sum(or_zero("total_amount")).cast("double").alias("total_amount"),
        )
    )


def monthly_sales_refresh(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Incrementally merge new sales from the feed into `monthly_revenue` and return the table.

    The fact table is read only for the initial load. After that, a refresh scales with the number
    of unprocessed lines and updates only their months. If a batch arrives in parts, each part is
    accepted unless it or an earlier part fails validation.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = warehouse.table(MONTHLY_REVENUE)
    log = warehouse.table(MONTHLY_REVENUE_LOG)
    products = read(spark, source, PRODUCTS)
    customers = read(spark, source, CUSTOMERS)
    month_keys = [field.name for field in _MONTH_FIELDS]

    def compute_revenue(sales: DataFrame) -> DataFrame:
        return aggregate_monthly_revenue(
            filter_to_known_customers(filter_dated_sales(sales), customers), products
        )

    null_total = lit(None).cast(_TOTAL_TYPE)
    if totals.revision() == 0:
        initial_columns = dict.fromkeys(["total_before", "total_after"], col("revenue"))
        initial_columns |= {"total_added": null_total, "last_refresh": lit(0)}
        totals.replace(
            compute_revenue(read(spark, source, SALES)).withColumns(initial_columns)
        )

    new_lines = find_unmatched_rows(
        read(spark, source, SALES_FEED), log.read(), ["line_id"]
    )
    if not new_lines.isEmpty():
        rejected_batches = (
            log.read()
            .selectExpr("refused_batch AS batch_id")
            .filter("batch_id IS NOT NULL")
        )
        accepted, rejected = split_batches(new_lines, SALES_FEED, rejected_batches)
        entries = union_by_name(
            accepted.select("line_id"),
            rejected.selectExpr("line_id", "batch_id AS refused_batch"),
            compute_revenue(accepted),
        )
        log.append(entries.withColumn("refresh", lit(log.revision() + 1)))

    # Normally only this refresh is pending, but any that stopped after logging is also recovered.
    last_merged_refresh = totals.read().agg(F.max("last_refresh")).first()[0] or 0
    if last_merged_refresh < log.revision():
        deltas = (
            log.read()
            .filter((col("refresh") > last_merged_refresh) & col("line_id").isNull())
            .groupBy(month_keys)
            .agg(
                F.sum("revenue").alias("total_added"),
                F.max("refresh").alias("last_refresh"),
            )
            .withColumns(
                {"total_before": null_total, "total_after": col("total_added")}
            )
        )
        assignments = increment_assignments("total_after") | overwrite_assignments(
            "last_refresh"
        )
        assignments["total_added"] = or_zero("total_added") + source_column(
            "total_added"
        )
        totals.replace(merge(totals.read(), deltas, month_keys, assignments))

    total_columns = map(as_double, ("total_before", "total_added", "total_after"))
    return totals.read().select(*month_keys, *total_columns)


def price_history(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save and return each delivered price's validity period, which a merge does not retain."""
    prices = get_staged_prices(read(spark, source, DELIVERIES))
    periods = build_validity_periods(
        prices, ["product_code"], "staged_at", "product_price"
    )
    return (warehouse or Warehouse.scratch(spark)).save("price_history", periods)


def _read_sales_for_month(spark: SparkSession, source: Source, month: str) -> DataFrame:
    if month == UNDATED:
        return read(spark, source, SALES).filter(col("sales_date").isNull())
    month_start = date.fromisoformat(f"{month}-01")
    next_month = date(
        month_start.year + month_start.month // 12, month_start.month % 12 + 1, 1
    )
    return read_sales(spark, source, Period(month_start, next_month))
