"""Streaming loads into the star schema: POS lines into the fact table, restocks into the catalogue."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.loading.batches import get_rejects_table, with_rejection_reason
from tillhouse.loading.resumable import get_seen_lines_table
from tillhouse.maintenance.restock import (
    PRESERVED_COLUMNS,
    OVERWRITTEN_COLUMNS,
    aggregate_lines_by_code,
)
from tillhouse.operators.ingest import try_cast_lines
from tillhouse.operators.joins import aggregate_by_key, union_by_name
from tillhouse.operators.merge import (
    increment_assignments,
    source_column,
    merge,
    find_unmatched_rows,
)
from tillhouse.operators.running import with_sequence
from tillhouse.retail import CATALOGUE, DELIVERIES, SALES, SALES_FEED
from tillhouse.schema import Field, TableSpec
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources import Source, Warehouse, read_stream, seeded
from tillhouse.streaming.batches import catch_up, foreach_batch_writer

_LINE_POSITION_TYPE = "struct<staged_at:timestamp_ntz,line_id:bigint>"

# State per product code: its earliest and latest restock lines, and whether the stream created it.
RESTOCK_PROGRESS = TableSpec(
    "restock_progress",
    (
        Field("product_code"),
        Field("first_line", _LINE_POSITION_TYPE),
        Field("last_line", _LINE_POSITION_TYPE),
        Field("created", "boolean"),
    ),
    primary_key="product_code",
)


def sales_load_writer(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that appends each valid POS line to the fact table exactly once.

    Lines are deduplicated against earlier loads, including batch loads, and validated
    individually. Invalid lines are written to the rejects table with a rejection reason.
    """
    fact_table = warehouse.table(SALES)
    seen_table = get_seen_lines_table(warehouse, SALES_FEED)
    rejects_table = get_rejects_table(warehouse, SALES_FEED)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        seen_lines = seen_table.before(label, near=batch_df)
        new_lines = materialize(
            try_cast_lines(
                find_unmatched_rows(batch_df.distinct(), seen_lines, ["line_id"]),
                SALES_FEED,
            )
        )
        valid_lines = new_lines.filter("NOT faulty").select("line_id", "typed.*")
        invalid_lines = new_lines.filter("faulty")
        start_id = fact_table.next_id(label)
        new_sales = materialize(
            with_sequence(valid_lines, "sales_id", ["line_id"], start=start_id)
        )
        run_concurrently(
            warehouse.spark,
            lambda: fact_table.append(new_sales, label),
            lambda: rejects_table.append(with_rejection_reason(invalid_lines), label),
        )
        seen_table.append(
            union_by_name(new_sales, invalid_lines.select("line_id")), label
        )

    return foreach_batch_writer(warehouse, "sales_load", lines, process_batch)


def restock_writer(warehouse: Warehouse, lines: DataFrame) -> DataStreamWriter:
    """Build a writer that merges restock lines into the catalogue by event time (`staged_at`).

    A late-arriving line adds its stock but does not overwrite a newer name or price. If it precedes
    the line that created its product, it supplies the description, category and colour. If the
    catalogue is bucketed, a micro-batch reads and rewrites only the buckets for its product codes.
    """
    catalogue_table = warehouse.table(CATALOGUE)
    progress_table = warehouse.table(
        replace(RESTOCK_PROGRESS, split=catalogue_table.spec.split)
    )
    assignments = (
        _conditional_overwrite_assignments("is_newest", OVERWRITTEN_COLUMNS)
        | _conditional_overwrite_assignments("describes", PRESERVED_COLUMNS)
        | increment_assignments("product_quantity")
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        catalogue = catalogue_table.before(label, near=batch_df)
        progress = progress_table.before(label, near=batch_df)
        changes = materialize(_compute_restock_changes(batch_df, catalogue, progress))
        catalogue_table.rewrite(
            changes,
            lambda target: merge(target, changes, ["product_code"], assignments),
            label,
        )
        progress_table.upsert(changes, ["product_code"], label=label)

    return foreach_batch_writer(warehouse, "restock", lines, process_batch)


def stream_sales_load(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load all available POS lines and return the sales from the feed with their `line_id`."""
    warehouse = seeded(spark, source, warehouse, SALES)
    catch_up(sales_load_writer(warehouse, read_stream(spark, source, SALES_FEED)))
    seen_lines = get_seen_lines_table(warehouse, SALES_FEED).read()
    first_id = seen_lines.agg(F.min("sales_id")).first()[0]
    streamed_sales = (
        warehouse.table(SALES).read().filter(col("sales_id") >= lit(first_id))
    )
    return seen_lines.join(streamed_sales, "sales_id").select("line_id", *SALES.columns)


def stream_restock(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    buckets: int = 32,
) -> DataFrame:
    """Merge all available restock lines and return the catalogue.

    `buckets` sets the bucket count if the catalogue does not yet exist in the warehouse.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    warehouse.bucket_catalogue(buckets)
    seeded(spark, source, warehouse, CATALOGUE)
    catch_up(restock_writer(warehouse, read_stream(spark, source, DELIVERIES)))
    return warehouse.table(CATALOGUE).read()


def _compute_restock_changes(
    lines: DataFrame, catalogue: DataFrame, progress: DataFrame
) -> DataFrame:
    """Aggregate `lines` to one row per product code, with updated progress and overwrite flags.

    `is_newest` is true if no previously processed line is later. `describes` is true if the stream
    created the product and no previously processed line is earlier.
    """
    previous_progress = progress.select("product_code", struct("*").alias("earlier"))
    listing_counts = aggregate_by_key(
        catalogue, "product_code", count("*").alias("listings")
    )
    first_line = least("first_line", "earlier.first_line")
    last_line = greatest("last_line", "earlier.last_line")
    created_by_stream = coalesce("earlier.created", col("listings").isNull())
    return (
        aggregate_lines_by_code(lines, ["staged_at", "line_id"])
        .join(previous_progress, "product_code", "left")
        .join(listing_counts, "product_code", "left")
        .select(
            *CATALOGUE.columns,
            (created_by_stream & (first_line == col("first_line"))).alias("describes"),
            (last_line == col("last_line")).alias("is_newest"),
            first_line.alias("first_line"),
            last_line.alias("last_line"),
            created_by_stream.alias("created"),
        )
    )


def _conditional_overwrite_assignments(
    flag_col: str, columns: tuple[str, ...]
) -> dict[str, Column]:
    return {
        c: when(source_column(flag_col), source_column(c)).otherwise(col(c))
        for c in columns
    }
