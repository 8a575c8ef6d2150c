"""Copy the star schema with primary and foreign keys enforced, for tools that rely on them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tillhouse.operators.constraints import with_orphan_flags
from tillhouse.operators.id_sets import anti_join_ids
from tillhouse.operators.joins import aggregate_by_key, union_by_name
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES, SHOPS, STAFF, STAR_SCHEMA
from tillhouse.schema import Field, TableSpec
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources import Source, Table, Warehouse, read

_ORPHAN_REASONS = {
    PRODUCTS.name: "no_product",
    CUSTOMERS.name: "no_customer",
    STAFF.name: "no_staff",
    SHOPS.name: "no_shop",
}


def enforce_star_keys(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the star schema in `warehouse` with `source` rows that meet all key constraints.

    Duplicate primary keys are resolved by keeping the greatest row in column order. Orphan rows are
    excluded, and this cascades: excluding a staff member with no shop also excludes their sales.
    Excluded rows are quarantined in full in `<table>_set_aside` with the first applicable reason.
    Returns the retained and quarantined row counts per key.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if isinstance(source, Warehouse) and source.location == warehouse.location:
        raise ValueError("The copy needs a warehouse of its own")

    def copy_table(spec: TableSpec) -> None:
        df = read(spark, source, spec)
        if spec.identity:
            valid_df, invalid_df = _split_orphans(warehouse, df, spec)
        else:
            valid_df, invalid_df = _split_duplicates(df, spec)
        _get_quarantine_table(warehouse, spec).replace(invalid_df)
        warehouse.table(spec).replace(valid_df)

    run_concurrently(
        spark, *(partial(copy_table, spec) for spec in STAR_SCHEMA if not spec.parents)
    )
    copy_table(STAFF)
    copy_table(SALES)
    return union_by_name(
        *(_compute_enforcement_counts(warehouse, spec) for spec in STAR_SCHEMA)
    )


def _get_quarantine_table(warehouse: Warehouse, spec: TableSpec) -> Table:
    return warehouse.table(
        TableSpec(f"{spec.name}_set_aside", (*spec.fields, Field("reason")))
    )


def _split_duplicates(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    key = spec.primary_key
    indexed_df = materialize(df.withColumn("copy", monotonically_increasing_id()))
    survivors_df = aggregate_by_key(
        indexed_df, key, F.max(struct(*indexed_df.columns))["copy"].alias("best")
    )
    joined_df = indexed_df.join(materialize(survivors_df), key).withColumn(
        "reason", lit("repeated_key")
    )
    return joined_df.filter("copy = best"), joined_df.filter("copy != best")


def _split_orphans(
    warehouse: Warehouse, df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, DataFrame]:
    parent_dfs = {parent: warehouse.table(parent).read() for parent in spec.parents}
    reasons = (
        when(col(f"lacks_{p.name}"), _ORPHAN_REASONS[p.name]) for p in spec.parents
    )
    flagged_df = with_orphan_flags(df, parent_dfs).select(
        *spec.columns, coalesce(*reasons, lit(None).cast("string")).alias("reason")
    )
    orphans_df = materialize(flagged_df.filter("reason IS NOT NULL"))
    return anti_join_ids(df, orphans_df, spec.primary_key), orphans_df


def _compute_enforcement_counts(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    combined_df = union_by_name(
        warehouse.table(spec).read(), _get_quarantine_table(warehouse, spec).read()
    )
    counts_df = combined_df.select(
        lit(spec.name).alias("table_name"),
        col(spec.primary_key).cast("string").alias("key_value"),
        col("reason").isNull().cast("bigint").alias("rows_kept"),
        col("reason").isNotNull().cast("bigint").alias("rows_set_aside"),
        "reason",
    )
    if spec.identity:
        return counts_df
    sums = (F.sum(column).alias(column) for column in ("rows_kept", "rows_set_aside"))
    return counts_df.groupBy("table_name", "key_value").agg(
        *sums, F.max("reason").alias("reason")
    )
