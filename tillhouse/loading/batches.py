"""All-or-nothing validation of feed batches, and id generation for the accepted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, when

from tillhouse.operators.ingest import try_cast_lines
from tillhouse.operators.joins import is_broadcastable, select_join_keys, union_by_name
from tillhouse.operators.running import with_sequence
from tillhouse.schema import FeedSpec, Field, TableSpec
from tillhouse.session import materialize
from tillhouse.sources import Table, Warehouse

_VALIDATION_ERRORS_TYPE = (
    "array<struct<column_name:string,fault:string,raw_value:string>>"
)


def build_rejects_spec(feed: FeedSpec) -> TableSpec:
    """Build the spec of a feed's rejects table: the raw columns plus the rejection reasons."""
    fields = (
        *feed.lines.fields,
        Field("reason"),
        Field("faults", _VALIDATION_ERRORS_TYPE, required=False),
    )
    return TableSpec(f"{feed.name}_rejects", fields)


def get_rejects_table(warehouse: Warehouse, feed: FeedSpec) -> Table:
    """Return the table that stores a feed's rejected lines."""
    return warehouse.table(build_rejects_spec(feed))


def with_rejection_reason(rejected_df: DataFrame) -> DataFrame:
    """Add a `reason` column stating whether the line itself or another in its batch is invalid."""
    reason = when(col("faulty"), "faulty value").otherwise("fault elsewhere in batch")
    return rejected_df.withColumn("reason", reason)


def split_batches(
    lines_df: DataFrame, feed: FeedSpec, previously_rejected_df: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the typed rows of valid batches and the raw lines of rejected ones, with reasons.

    Lines are parsed only once. Any `batch_id` in `previously_rejected_df` stays rejected. Typed
    rows get a `copy` column as a tiebreaker between duplicate lines, so that even a very large
    group of duplicates can be split across partitions.
    """
    indexed_df = try_cast_lines(lines_df, feed).withColumn(
        "copy", monotonically_increasing_id()
    )
    parsed_df = materialize(indexed_df)
    rejected_ids_df = parsed_df.filter("faulty").select("batch_id")
    if previously_rejected_df is not None:
        rejected_ids_df = union_by_name(
            rejected_ids_df, previously_rejected_df.select("batch_id")
        )
    rejected_ids_df = select_join_keys(rejected_ids_df, "batch_id")
    if not is_broadcastable(rejected_ids_df):
        # Materialize to avoid rescanning all lines and shuffling by batch on each use of a result.
        rejected_ids_df = materialize(rejected_ids_df)
    accepted_df = parsed_df.join(rejected_ids_df, "batch_id", "left_anti")
    rejected_df = parsed_df.join(rejected_ids_df, "batch_id", "left_semi")
    return accepted_df.select(
        "line_id", "batch_id", "copy", "typed.*"
    ), with_rejection_reason(rejected_df)


def with_identity(df: DataFrame, table: Table, order_by: Sequence[str]) -> DataFrame:
    """Assign consecutive ids in `order_by` order, starting from the next id of `table`."""
    return with_sequence(df, table.spec.primary_key, order_by, start=table.next_id())
