"""Atomic updates and upserts. A failed operation leaves its target table unchanged."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tillhouse.functions.dates import Period
from tillhouse.functions.text import normalise_email
from tillhouse.loading.batches import (
    get_rejects_table,
    with_identity,
    with_rejection_reason,
)
from tillhouse.operators.ingest import try_cast_lines
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import (
    overwrite_assignments,
    find_unmatched_rows,
    update_matched,
)
from tillhouse.retail import CUSTOMER_FEED, CUSTOMERS, PRODUCT_EDITS, PRODUCTS, SALES
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources import Source, Warehouse, read, read_back, seeded

UPDATABLE_CUSTOMER_COLUMNS = (
    "customer_postal",
    "customer_phone",
    "membership_type",
    "status",
)


def update_description(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    *,
    product_code: str,
    description: str,
) -> DataFrame:
    """Update one product's description and return the products table."""
    if description is None:
        raise ValueError("A product must have a description")
    target_warehouse = seeded(spark, source, warehouse, PRODUCTS)
    target_warehouse.table(PRODUCTS).update(
        col("product_code") == product_code, {"product_description": lit(description)}
    )
    return read_back(target_warehouse, PRODUCTS, trial=warehouse is None)


def update_sales_where(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    *,
    from_shop: str,
    to_shop: str,
    since: date | datetime,
) -> DataFrame:
    """Reassign sales on or after `since` from `from_shop` to `to_shop` and return the fact table.

    Earlier monthly partitions are pruned, and only partitions with matching sales are rewritten.
    Use `run_change_script` for arbitrary conditions and assignments.
    """
    fact_table = seeded(spark, source, warehouse, SALES).table(SALES)
    fact_table.update(
        col("shop_id") == from_shop, {"shop_id": lit(to_shop)}, Period(since)
    )
    return fact_table.read()


def apply_product_edits(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply the latest description edit to each product and return the products table.

    Edits with a null code or description are ignored, and unknown codes are not inserted.
    """
    target_warehouse = seeded(spark, source, warehouse, PRODUCTS)
    products = target_warehouse.table(PRODUCTS)
    latest_description = max_by("product_description", struct("edited_at", "edit_id"))
    latest_edits_df = (
        read(spark, source, PRODUCT_EDITS)
        .dropna(subset=["product_code", "product_description"])
        .groupBy("product_code")
        .agg(latest_description.alias("product_description"))
    )
    assignments = overwrite_assignments("product_description")
    products.replace(
        update_matched(products.read(), latest_edits_df, ["product_code"], assignments)
    )
    return read_back(target_warehouse, PRODUCTS, trial=warehouse is None)


def customer_upsert(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the customer feed by email and return the customers table.

    The latest valid line per email is used. Existing customers keep their id and have their
    postcode, phone, membership and status updated; new customers get the next ids. Invalid lines
    are rejected individually rather than by batch, and lines without an email are skipped.
    """
    warehouse = seeded(spark, source, warehouse, CUSTOMERS)
    customers = warehouse.table(CUSTOMERS)
    rejects = get_rejects_table(warehouse, CUSTOMER_FEED)
    parsed_df = try_cast_lines(read(spark, source, CUSTOMER_FEED), CUSTOMER_FEED)
    rejected_df = with_rejection_reason(parsed_df.filter("faulty")).select(
        rejects.spec.columns
    )
    latest_df = (
        parsed_df.filter(~col("faulty"))
        .groupBy(normalise_email("typed.customer_email").alias("email"))
        .agg(
            F.max("line_id").alias("line_id"), max_by("typed", "line_id").alias("typed")
        )
        .filter(col("email").isNotNull())
        .select("email", "line_id", "typed.*")
    )
    latest_df, _ = run_concurrently(
        spark,
        lambda: materialize(latest_df),
        lambda: rejects.append(rejected_df.subtract(rejects.read())),
    )

    existing_df = customers.read().withColumn(
        "email", normalise_email("customer_email")
    )
    updated_df = update_matched(
        existing_df,
        latest_df,
        ["email"],
        overwrite_assignments(*UPDATABLE_CUSTOMER_COLUMNS),
    )
    inserts_df = with_identity(
        find_unmatched_rows(latest_df, existing_df, ["email"]), customers, ["line_id"]
    )
    customers.replace(union_by_name(updated_df, inserts_df))
    return customers.read()
