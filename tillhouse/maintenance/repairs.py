"""Repairs for violations of unenforced key constraints. Rows are quarantined before removal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    trim,
    xxhash64,
)

from tillhouse.functions.text import ascii_lower
from tillhouse.operators.constraints import find_orphans
from tillhouse.operators.joins import aggregate_by_key
from tillhouse.operators.running import with_sequence
from tillhouse.retail import PRODUCTS, SALES, SHOPS
from tillhouse.schema import TableSpec
from tillhouse.session import materialize
from tillhouse.sources import (
    Source,
    Table,
    Warehouse,
    read,
    read_back,
    read_current,
    seeded,
)

PLACEHOLDER_TEXT = "Unknown"


def repair_repeated_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the catalogue by product code, quarantining duplicates in `products_removed`.

    Keeps the most frequent variant, breaking ties by the greatest values in column order. Returns
    the catalogue with the original number of `input_rows` and `variants` for each code.
    """
    is_dry_run = warehouse is None
    warehouse = seeded(spark, source, warehouse, PRODUCTS)
    catalogue = warehouse.table(PRODUCTS)
    variants = (
        catalogue.read().groupBy(PRODUCTS.columns).agg(count("*").alias("copies"))
    )
    variant = struct("copies", *PRODUCTS.columns)
    duplicates = materialize(
        variants.groupBy("product_code")
        .agg(
            F.max(variant).alias("kept"),
            F.sum("copies").alias("input_rows"),
            count("*").alias("variants"),
        )
        .filter("input_rows > 1")
    )
    if not duplicates.isEmpty():
        extra_copies = col("copies") - (variant == col("kept")).cast("int")
        removed = variants.join(duplicates, "product_code").filter(extra_copies > 0)
        quarantine_rows(
            warehouse,
            catalogue,
            removed.select(*PRODUCTS.columns, extra_copies.alias("copies")),
        )
        unique_products = catalogue.read().join(duplicates, "product_code", "left_anti")
        catalogue.replace(
            unique_products.unionByName(duplicates.select("kept.*").drop("copies"))
        )

    with_counts = read_back(warehouse, PRODUCTS, is_dry_run).join(
        duplicates, "product_code", "left"
    )
    return with_counts.drop("kept").fillna(1, ["input_rows", "variants"])


def remove_repeated_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the first of each set of identical sales, setting others aside in `shop_sales_removed`.

    Only the months that hold a repeat are rewritten. Returns the fact with the number of `copies`
    that each sale had.
    """
    warehouse = seeded(spark, source, warehouse, SALES)
    fact = warehouse.table(SALES)
    # Struct fields are compared with null-safe equality.
    dedup_key = struct(*(field.name for field in SALES.supplied_fields))
    # Count 8-byte hashes first so that only the few candidate duplicates need a full comparison.
    sales = fact.read().withColumn("digest", xxhash64(dedup_key))
    duplicate_hashes = materialize(sales.groupBy("digest").count().filter("count > 1"))
    candidates = materialize(sales.join(duplicate_hashes, "digest", "left_semi"))
    duplicates = materialize(
        candidates.groupBy(dedup_key.alias("content"))
        .agg(F.min("sales_id").alias("kept_sales_id"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    if not duplicates.isEmpty():
        # Spark overestimates the size of an unmaterialized join and would shuffle the fact table
        # for the delete.
        removed = materialize(
            candidates.join(duplicates, dedup_key == col("content"))
            .filter("sales_id != kept_sales_id")
            .select(*SALES.columns, "kept_sales_id")
        )
        quarantine_rows(warehouse, fact, removed)
        fact.delete(removed)

    copy_counts = duplicates.select(col("kept_sales_id").alias("sales_id"), "copies")
    return fact.read().join(copy_counts, "sales_id", "left").fillna(1, ["copies"])


def add_missing_products(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert a placeholder for each orphaned product code in sales, and return the catalogue.

    Reports drop the sales of unknown products; with a placeholder they are kept, at a price of 0.
    """
    target_warehouse = seeded(spark, source, warehouse, PRODUCTS)
    catalogue = target_warehouse.table(PRODUCTS)
    sold_codes = (
        read_current(source, target_warehouse, SALES).select("product_code").distinct()
    )
    defaults = {
        field.name: lit(PLACEHOLDER_TEXT if field.data_type == "string" else 0)
        for field in PRODUCTS.fields
        if field.name != PRODUCTS.primary_key
    }
    catalogue.append(
        find_orphans(sold_codes, catalogue.read(), PRODUCTS).withColumns(defaults)
    )
    return read_back(target_warehouse, PRODUCTS, trial=warehouse is None)


def repair_sale_keys(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Correct product codes and shop ids entered with the wrong case or surrounding spaces.

    An orphaned foreign key is replaced if it matches exactly one dimension key after trimming and
    lowercasing, which restores its sales to the reports. Dimension keys come from the warehouse,
    and the original rows are quarantined in `shop_sales_mistyped`. Returns the fact table.
    """
    warehouse = seeded(spark, source, warehouse, SALES)
    fact = warehouse.table(SALES)
    corrections = {
        spec.primary_key: _find_key_corrections(
            fact.read(), read_current(source, warehouse, spec), spec
        )
        for spec in (PRODUCTS, SHOPS)
    }

    def apply_corrections(sales: DataFrame) -> DataFrame:
        sales = sales.withColumns(
            {"changed": lit(False), "was": struct(*SALES.columns)}
        )
        for key, key_mapping in corrections.items():
            sales = (
                sales.join(key_mapping, key, "left")
                .withColumn("changed", expr("changed OR meant IS NOT NULL"))
                .withColumn(key, coalesce("meant", key))
                .drop("meant")
            )
        return sales

    mistyped = materialize(
        apply_corrections(fact.read()).filter("changed").select("was.*")
    )
    if not mistyped.isEmpty():
        quarantine_rows(warehouse, fact, mistyped, "mistyped")
        fact.rewrite(mistyped, apply_corrections)
    return fact.read()


def identity_keys(
    spark: SparkSession, source: Source, start: int = 1, step: int = 1
) -> DataFrame:
    """Map each sales id to a gap-free surrogate key assigned in chronological order.

    Undated sales sort last, and ties are broken by arrival order (`sales_id`).
    """
    sales = read(spark, source, SALES).select("sales_id", "sales_date")
    order_by = [col("sales_date").isNull(), "sales_date", "sales_id"]
    return with_sequence(sales, "new_sales_id", order_by, start=start, step=step)


def _find_key_corrections(
    sales: DataFrame, dimension: DataFrame, spec: TableSpec
) -> DataFrame:
    """Map orphaned keys in `sales` to their unique normalized match in `dimension`, as `meant`."""
    key = spec.primary_key
    normalized_key = {"folded": ascii_lower(trim(key))}
    candidates = aggregate_by_key(
        dimension.withColumns(normalized_key),
        "folded",
        F.min(key).alias("meant"),
        F.max(key).alias("rival"),
    )
    orphans = find_orphans(sales.select(key).distinct(), dimension, spec).withColumns(
        normalized_key
    )
    unambiguous = orphans.join(candidates, "folded").filter("meant = rival")
    return materialize(unambiguous.select(key, "meant"))


def quarantine_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, reason: str = "removed"
) -> None:
    """Append `df` to `<table>_<reason>`. Idempotent for each revision of `table`."""
    quarantine_table = warehouse.table_for(f"{table.spec.name}_{reason}", df)
    quarantine_table.append(df, label=f"revision-{table.revision()}")
