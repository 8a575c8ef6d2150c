"""Audits of key constraints and derived columns, which are not enforced on write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from tillhouse.operators.constraints import (
    find_id_gaps,
    find_key_violations,
    with_orphan_flags,
)
from tillhouse.operators.joins import union_by_name
from tillhouse.retail import (
    DELIVERIES,
    EMAIL_SUFFIX,
    FEEDS,
    PRODUCTS,
    SHOPS,
    STAR_SCHEMA,
    shop_email,
)
from tillhouse.schema import TableSpec
from tillhouse.sources import Source, Warehouse, read


def primary_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find null and duplicate primary keys in the star schema, each delivery and the keyed feeds."""
    feeds = () if isinstance(source, Warehouse) else FEEDS
    checks = [
        (DELIVERIES, PRODUCTS.primary_key, ["batch_no"]),
        *((spec, spec.primary_key, []) for spec in STAR_SCHEMA),
        *(
            (feed, feed.target.primary_key, [])
            for feed in feeds
            if not feed.target.identity
        ),
    ]
    violations = (
        find_key_violations(read(spark, source, spec), key, group_cols).select(
            lit(spec.name).alias("table_name"),
            *group_cols,
            col(key).cast("string").alias("key_value"),
            "row_count",
        )
        for spec, key, group_cols in checks
    )
    return union_by_name(*violations)


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find staff and sales rows that reference a missing shop, product, customer or seller."""

    def find_orphans(child: TableSpec) -> DataFrame:
        parents = {parent: read(spark, source, parent) for parent in child.parents}
        fk_checks = (
            struct(
                lit(f"{child.name}_{parent.name}_fk").alias("constraint_name"),
                col(child.primary_key).alias("child_id"),
                col(parent.primary_key).cast("string").alias("missing_key"),
                col(f"lacks_{parent.name}").alias("broken"),
            )
            for parent in parents
        )
        flagged_df = with_orphan_flags(read(spark, source, child), parents)
        orphans_df = flagged_df.filter(
            " OR ".join(f"lacks_{parent.name}" for parent in parents)
        )
        return (
            orphans_df.select(inline(array(*fk_checks))).filter("broken").drop("broken")
        )

    return union_by_name(
        *(find_orphans(child) for child in STAR_SCHEMA if child.parents)
    )


def identity_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find missing ranges in identity columns, for upstream systems that expect consecutive ids."""
    id_dfs = (
        read(spark, source, spec).select(
            lit(spec.name).alias("table_name"), col(spec.primary_key).alias("id")
        )
        for spec in STAR_SCHEMA
        if spec.identity
    )
    gaps = find_id_gaps(union_by_name(*id_dfs), "id", ["table_name"])
    return gaps.withColumn("missing_ids", col("gap_end") - col("gap_start") + 1)


def shop_contacts(
    spark: SparkSession, source: Source, suffix: str = EMAIL_SUFFIX
) -> DataFrame:
    """Return shop contacts, checking each stored email against the one derived from the shop id."""
    return read(spark, source, SHOPS).select(
        "shop_id",
        "shop_name",
        "shop_phone",
        "shop_email",
        shop_email(suffix).alias("derived_email"),
        (col("shop_email") == shop_email(suffix)).alias("email_matches"),
    )
