"""Streaming sales aggregations by month, sliding one-hour window and customer visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import as_double, or_zero
from tillhouse.operators.joins import select_join_keys, union_by_name
from tillhouse.operators.temporal import merge_intervals
from tillhouse.reports.revenue import (
    filter_dated_sales,
    filter_not_null,
    aggregate_monthly_revenue,
    filter_to_known_customers,
    with_sale_amounts,
    with_growth,
)
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES
from tillhouse.schema import Field, PartitionSpec, TableSpec
from tillhouse.session import materialize
from tillhouse.sources import Source, Warehouse, read, read_stream
from tillhouse.streaming.batches import catch_up, foreach_batch_writer

VISIT_GAP_MINUTES = 30

_VISIT_KEYS = ["customer_id", "shop_id"]
_VISIT_INTERVAL_COLUMNS = ("visit_start", "visit_end")

# Long visits get their own partition, so any other visit near a sale starts within a day of it.
_IS_LONG_VISIT = "visit_end > visit_start + INTERVAL 23 HOURS"

MONTHLY_GROWTH = TableSpec(
    "monthly_growth",
    (
        Field("year", "int", required=False),
        Field("month_of_sale", "int", required=False),
        Field("total_sales", "decimal(38,2)", required=False),
        Field("month_growth", "double", required=False),
    ),
)

SHOP_TAKINGS = TableSpec(
    "shop_takings",
    (
        Field("shop_id"),
        Field("window_start", "timestamp_ntz"),
        Field("line_count", "bigint"),
        Field("units", "bigint"),
        Field("revenue", "decimal(38,2)"),
    ),
    split=PartitionSpec.by_month("month", "window_start"),
)

CUSTOMER_VISITS = TableSpec(
    "customer_visits",
    (
        Field("customer_id", "bigint"),
        Field("shop_id"),
        Field("visit_start", "timestamp_ntz"),
        Field("visit_end", "timestamp_ntz"),
        Field("sale_count", "bigint"),
        Field("units", "bigint"),
    ),
    split=PartitionSpec(
        "day",
        lambda: expr(f"if({_IS_LONG_VISIT}, 'long', string(to_date(visit_start)))"),
    ),
)


def monthly_growth_writer(
    warehouse: Warehouse, sales: DataFrame, dimensions: Source
) -> DataStreamWriter:
    """Build a writer that upserts months with new sales and recomputes month-over-month growth.

    The stored totals are the state, one row per month, so historical sales are never reread.
    """
    spark = warehouse.spark
    table = warehouse.table(MONTHLY_GROWTH)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        known_customer_sales = filter_to_known_customers(
            batch_df, read(spark, dimensions, CUSTOMERS)
        )
        batch_totals = aggregate_monthly_revenue(
            known_customer_sales, read(spark, dimensions, PRODUCTS)
        )
        totals = (
            union_by_name(
                table.read().withColumnRenamed("total_sales", "revenue"), batch_totals
            )
            .groupBy("year", "month_of_sale")
            .agg(F.sum("revenue").alias("revenue"), F.sum("revenue").alias("exact"))
        )
        table.replace(
            with_growth(totals).withColumn("total_sales", col("exact")), label
        )

    input_stream = sales.select("sales_date", "product_code", "quantity", "customer_id")
    return foreach_batch_writer(
        warehouse, "monthly_growth", input_stream, process_batch
    )


def shop_takings_writer(
    warehouse: Warehouse, sales: DataFrame, dimensions: Source
) -> DataStreamWriter:
    """Build a writer that aggregates sales per shop in one-hour windows with a 30-minute slide."""
    table = warehouse.table(SHOP_TAKINGS)
    keys = SHOP_TAKINGS.columns[:2]
    measures = SHOP_TAKINGS.columns[2:]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        sliding_window = window("sales_date", "1 hour", "30 minutes")
        batch_totals = materialize(
            with_sale_amounts(batch_df, read(warehouse.spark, dimensions, PRODUCTS))
            .groupBy("shop_id", sliding_window["start"].alias("window_start"))
            .agg(
                F.sum("lines").alias("line_count"),
                F.sum(col("quantity") * col("lines")).alias("units"),
                F.sum("amount").alias("revenue"),
            )
        )

        def merge_totals(existing_totals: DataFrame) -> DataFrame:
            return (
                union_by_name(existing_totals, batch_totals)
                .groupBy(keys)
                .agg(*(F.sum(c).alias(c) for c in measures))
            )

        table.rewrite(batch_totals, merge_totals, label)

    input_stream = filter_dated_sales(sales, "shop_id").drop(
        "sales_id", "customer_id", "staff_id"
    )
    return foreach_batch_writer(warehouse, "shop_takings", input_stream, process_batch)


def customer_visits_writer(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Build a writer that sessionizes sales by customer and shop, with a maximum gap of 30 minutes.

    New sales are merged with nearby existing visits, so a late-arriving sale can merge two visits.
    Only the day partitions that contain a changed visit are rewritten.
    """
    table = warehouse.table(CUSTOMER_VISITS)
    merge_keys = [*_VISIT_KEYS, "visit_start"]

    def process_batch(batch_df: DataFrame, label: str) -> None:
        existing_visits = table.before(label, near=_build_candidate_visits(batch_df))
        matched_visits = existing_visits.join(
            select_join_keys(batch_df, _VISIT_KEYS), _VISIT_KEYS, "semi"
        )
        visits = materialize(
            _sessionize_sales(
                matched_visits, batch_df, existing_visits.count() + batch_df.count()
            )
        )
        superseded_visits = matched_visits.join(
            visits.filter("new_sales IS NULL"), merge_keys, "anti"
        )
        table.upsert(
            visits.filter("new_sales > 0"),
            merge_keys,
            removed=superseded_visits,
            label=label,
        )

    input_stream = filter_not_null(sales, *_VISIT_KEYS, "sales_date").select(
        *_VISIT_KEYS, "sales_date", "quantity"
    )
    return foreach_batch_writer(
        warehouse, "customer_visits", input_stream, process_batch
    )


def stream_monthly_growth(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available sales and return each month's revenue and growth."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(
        monthly_growth_writer(warehouse, read_stream(spark, source, SALES), source)
    )
    monthly_totals = warehouse.table(MONTHLY_GROWTH).read()
    return monthly_totals.withColumn("total_sales", as_double("total_sales"))


def stream_shop_takings(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available sales and return each shop's totals per sliding one-hour window."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(shop_takings_writer(warehouse, read_stream(spark, source, SALES), source))
    return (
        warehouse.table(SHOP_TAKINGS).read().withColumn("revenue", as_double("revenue"))
    )


def stream_customer_visits(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available sales and return all customer visits."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(customer_visits_writer(warehouse, read_stream(spark, source, SALES)))
    return warehouse.table(CUSTOMER_VISITS).read()


def _build_candidate_visits(sales: DataFrame) -> DataFrame:
    """Build placeholder visits for partition pruning.

    Returns one short and one long visit for each day on which a visit that `sales` could merge
    into may have started.
    """
    days = sales.selectExpr(
        "to_date(sales_date) AS day", "explode(array(-1, 0, 1)) AS shift"
    )
    visit_starts = days.selectExpr(
        "CAST(day + shift AS timestamp_ntz) AS visit_start"
    ).distinct()
    visit_end_expr = (
        "explode(array(visit_start, visit_start + INTERVAL 24 HOURS)) AS visit_end"
    )
    return visit_starts.selectExpr("visit_start", visit_end_expr)


def _sessionize_sales(
    visits: DataFrame, sales: DataFrame, interval_count: int
) -> DataFrame:
    """Merge `sales` into `visits`; `new_sales` is null for visits with no new sales."""
    single_sale_visits = sales.select(
        *_VISIT_KEYS,
        *(col("sales_date").alias(bound) for bound in _VISIT_INTERVAL_COLUMNS),
        lit(1).alias("sale_count"),
        or_zero("quantity").alias("units"),
        lit(1).alias("new_sales"),
    )
    measures = ["sale_count", "units", "new_sales"]
    intervals = union_by_name(visits, single_sale_visits)
    return merge_intervals(
        intervals,
        _VISIT_KEYS,
        *_VISIT_INTERVAL_COLUMNS,
        VISIT_GAP_MINUTES,
        measures,
        interval_count,
    )
