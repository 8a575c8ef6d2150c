"""Streaming inventory metrics: out-of-stock alerts and sell-through per delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import select_join_keys, union_by_name
from tillhouse.operators.running import running_sum, with_running_aggregates
from tillhouse.operators.temporal import build_time_proximity_filter, compute_range_sums
from tillhouse.reports.revenue import filter_dated_sales, filter_not_null
from tillhouse.retail import DELIVERIES, PRODUCTS, SALES
from tillhouse.schema import Field, PartitionSpec, TableSpec
from tillhouse.session import materialize
from tillhouse.sources import Source, Table, Warehouse, read, read_stream
from tillhouse.streaming.batches import catch_up, foreach_batch_writer

SELL_THROUGH_PERIOD = timedelta(hours=168)

STOCK_ALERTS = TableSpec(
    "stock_alerts",
    (
        Field("sales_id", "bigint"),
        Field("product_code"),
        Field("sales_date", "timestamp_ntz", required=False),
        Field("stock_after", "bigint"),
    ),
    primary_key="sales_id",
)

# State per product sold so far: its stock level after the last processed sale.
STOCK_LEVELS = TableSpec(
    "stock_levels",
    (Field("product_code"), Field("stock", "bigint"), Field("last_sales_id", "bigint")),
    primary_key="product_code",
)

# History of processed sales, used to replay a product's sales when one arrives out of order.
COUNTED_SALES = TableSpec(
    "stock_counted_sales",
    (*STOCK_ALERTS.fields[:3], Field("quantity", "int")),
    primary_key="sales_id",
    split=PartitionSpec.by_range("ids", "sales_id"),
)

SELL_THROUGH = TableSpec(
    "sell_through",
    (
        Field("line_id", "bigint"),
        Field("product_code"),
        Field("staged_at", "timestamp_ntz"),
        Field("received", "int"),
        Field("sale_count", "bigint"),
        Field("units_sold", "bigint"),
        Field("sell_through", "double", required=False),
    ),
    primary_key="line_id",
    split=PartitionSpec.by_month("month", "staged_at"),
)

# Restock lines (with a `line_id`) and sales (without), kept so late lines can join to past sales.
STOCK_MOVEMENTS = TableSpec(
    "stock_movements",
    (
        Field("product_code"),
        Field("moved_at", "timestamp_ntz"),
        Field("quantity", "int"),
        Field("line_id", "bigint", required=False),
    ),
    split=PartitionSpec.by_month("month", "moved_at", in_order=True),
)


def stock_alerts_writer(
    warehouse: Warehouse, sales: DataFrame, dimensions: Source
) -> DataStreamWriter:
    """Build a writer that records each sale that takes a product's stock from positive to 0 or less.

    Sales may arrive out of order. If one precedes already processed sales of the same product,
    that product's sales are replayed from that point and its alerts are corrected.
    """
    alerts_table = warehouse.table(STOCK_ALERTS)
    levels_table = warehouse.table(STOCK_LEVELS)
    history_table = warehouse.table(COUNTED_SALES)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        history_table.append(batch_df, label)
        previous_levels = levels_table.before(label)
        products = read(warehouse.spark, dimensions, PRODUCTS)
        pending_sales = history_table.written(label).withColumn("undone", lit(0))
        sales_to_replay = _find_sales_to_replay(
            pending_sales, previous_levels, history_table, label
        )
        if sales_to_replay is not None:
            pending_sales = union_by_name(
                pending_sales, sales_to_replay.withColumn("undone", col("quantity"))
            )
        updated_levels = materialize(
            _decrement_stock(pending_sales, previous_levels, products)
        )
        alerts = _find_stockout_sales(pending_sales, updated_levels)
        if sales_to_replay is None:
            alerts_table.append(alerts, label)
        else:
            alerts_table.upsert(
                alerts, ["sales_id"], removed=sales_to_replay, label=label
            )
        levels_table.upsert(updated_levels, ["product_code"], label=label)

    input_stream = filter_not_null(sales, "product_code", "quantity").drop(
        "customer_id", "staff_id", "shop_id"
    )
    return foreach_batch_writer(warehouse, "stock_alerts", input_stream, process_batch)


def sell_through_writer(
    warehouse: Warehouse, deliveries: DataFrame, sales: DataFrame
) -> DataStreamWriter:
    """Build a writer that tracks each restock line's product sales in the week after delivery.

    Either side may arrive first: new lines are joined to all sales so far, and existing lines
    to the new sales.
    """
    table = warehouse.table(SELL_THROUGH)
    movements_table = warehouse.table(STOCK_MOVEMENTS)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        movements_table.append(batch_df, label)
        new_movements = movements_table.written(label)
        new_lines = new_movements.filter("line_id IS NOT NULL").selectExpr(
            "line_id",
            "product_code",
            "moved_at AS staged_at",
            "quantity AS received",
            "0L AS sale_count",
            "0L AS units_sold",
        )
        new_sales = new_movements.filter("line_id IS NULL")
        period, zero = SELL_THROUGH_PERIOD, timedelta()
        sales_time_filter = build_time_proximity_filter(
            new_lines, "staged_at", ("moved_at", "moved_at"), zero, period
        )
        lines_time_filter = build_time_proximity_filter(
            new_sales, "moved_at", ("staged_at", "staged_at"), period, zero
        )
        lookahead_bounds = _get_period_bounds(
            new_lines, "staged_at", period, "moved_at"
        )
        lookback_bounds = _get_period_bounds(
            new_sales, "moved_at", -period, "staged_at"
        )
        candidate_movements = movements_table.before(
            None, near=lookahead_bounds
        ).filter(sales_time_filter)
        existing_lines = table.before(label, near=lookback_bounds).filter(
            lines_time_filter
        )
        changed_lines = union_by_name(
            _add_sales_to_totals(
                new_lines, candidate_movements.filter("line_id IS NULL")
            ),
            _add_sales_to_totals(existing_lines, new_sales).filter("added_sales > 0"),
        )
        sell_through_rate = when(
            col("received") > 0, safe_divide("units_sold", "received")
        )
        updates = materialize(
            changed_lines.withColumn("sell_through", sell_through_rate)
        )
        table.upsert(updates, ["line_id"], label=label)

    input_stream = union_by_name(
        deliveries.selectExpr(
            "product_code",
            "staged_at AS moved_at",
            "product_quantity AS quantity",
            "line_id",
        ),
        filter_dated_sales(sales, "product_code").selectExpr(
            "product_code", "sales_date AS moved_at", "quantity"
        ),
    )
    return foreach_batch_writer(warehouse, "sell_through", input_stream, process_batch)


def stream_stock_alerts(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available sales and return all out-of-stock alerts."""
    warehouse = warehouse or Warehouse.scratch(spark)
    catch_up(stock_alerts_writer(warehouse, read_stream(spark, source, SALES), source))
    return warehouse.table(STOCK_ALERTS).read()


def stream_sell_through(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Process all available restock lines and sales; return first-week sell-through per line."""
    warehouse = warehouse or Warehouse.scratch(spark)
    deliveries, sales = (
        read_stream(spark, source, spec) for spec in (DELIVERIES, SALES)
    )
    catch_up(sell_through_writer(warehouse, deliveries, sales))
    return warehouse.table(SELL_THROUGH).read()


def _find_sales_to_replay(
    new_sales: DataFrame, levels: DataFrame, history_table: Table, label: str
) -> DataFrame | None:
    """Return processed sales with a higher ID than a new sale of the same product, or None."""
    first_ids = new_sales.groupBy("product_code").agg(
        F.min("sales_id").alias("first_id")
    )
    affected_products = materialize(
        first_ids.join(levels, "product_code").filter("first_id < last_sales_id")
    )
    if affected_products.isEmpty():
        return None
    candidate_sales = history_table.before(label).filter(
        col("sales_id") > affected_products.agg(F.min("first_id")).first()[0]
    )
    sales_to_replay = candidate_sales.join(affected_products, "product_code").filter(
        "sales_id > first_id"
    )
    return materialize(sales_to_replay.select(COUNTED_SALES.columns))


def _decrement_stock(
    sales: DataFrame, levels: DataFrame, products: DataFrame
) -> DataFrame:
    """Return `opening` stock, updated `stock` and `gross` units sold per known product in `sales`.

    `undone` holds the units already subtracted for a replayed sale, which are added back first.
    """
    initial_stock = products.groupBy("product_code").agg(
        F.sum("product_quantity").alias("listed")
    )
    return (
        sales.groupBy("product_code")
        .agg(
            F.sum("quantity").alias("net"),
            F.sum(greatest("quantity", lit(0))).alias("gross"),
            F.sum("undone").alias("undone"),
            F.max("sales_id").alias("last_id"),
        )
        .join(initial_stock, "product_code")
        .join(levels, "product_code", "left")
        .withColumn("opening", coalesce("stock", "listed") + col("undone"))
        .selectExpr(
            "product_code",
            "gross",
            "opening",
            "opening - net AS stock",
            "last_id AS last_sales_id",
        )
    )


def _get_period_bounds(
    df: DataFrame, start_col: str, duration: timedelta, output_col: str
) -> DataFrame:
    """Explode each row into its two period bounds: `start_col` and `start_col + duration`."""
    return df.select(
        explode(array(col(start_col), col(start_col) + duration)).alias(output_col)
    )


def _find_stockout_sales(sales: DataFrame, updated_levels: DataFrame) -> DataFrame:
    # Only sort the sales of products whose stock could go from positive to 0 or less.
    at_risk_products = updated_levels.filter("opening <= gross AND stock + gross > 0")
    candidate_sales = materialize(
        sales.join(at_risk_products.select("product_code", "opening"), "product_code")
    )
    return (
        with_running_aggregates(
            candidate_sales,
            ["sales_id"],
            ["product_code"],
            sold=running_sum("quantity"),
        )
        .withColumn("stock_after", col("opening") - col("sold"))
        .filter("stock_after <= 0 AND stock_after + quantity > 0")
    )


def _add_sales_to_totals(lines: DataFrame, movements: DataFrame) -> DataFrame:
    """Add matching sales in `movements` to each line's totals, with their count as `added_sales`."""
    if lines.isEmpty():
        return lines.withColumn("added_sales", lit(0))
    sales = movements.join(
        select_join_keys(lines, "product_code"), "product_code", "semi"
    ).selectExpr(
        "product_code", "moved_at", "1 AS added_sales", "quantity AS added_units"
    )
    start = col("staged_at")
    increments = compute_range_sums(
        lines,
        sales,
        keys=["product_code"],
        range_id="line_id",
        start=start,
        end=start + SELL_THROUGH_PERIOD,
        at="moved_at",
        measures=["added_sales", "added_units"],
    )
    return lines.join(increments, "line_id").withColumns(
        {
            "sale_count": col("sale_count") + col("added_sales"),
            "units_sold": col("units_sold") + col("added_units"),
        }
    )
