"""Entity resolution for customers and staff, since no constraint prevents duplicate records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nullif,
    struct,
    trim,
    when,
)

from tillhouse.functions.text import (
    ascii_lower,
    normalise_email,
    normalise_name,
    normalise_postcode,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import aggregate_by_key, union_by_name, tiled_join
from tillhouse.operators.similarity import find_similar_text_pairs
from tillhouse.retail import CUSTOMERS, MONEY_TYPE, STAFF
from tillhouse.session import materialize
from tillhouse.sources import Source, read

_BLOCKING_KEYS = ["birth_date", "postcode"]


def similar_customers(
    spark: SparkSession, source: Source, max_edits: int = 2
) -> DataFrame:
    """Find account pairs with the same birth date and postcode, and names within `max_edits`."""
    accounts = _get_candidate_accounts(read(spark, source, CUSTOMERS))
    block_keys = _BLOCKING_KEYS

    # Deduplicate names so each pair is compared once, however many accounts share them.
    names = accounts.drop("customer_id").distinct()
    exact_matches = names.selectExpr(
        *block_keys, "name AS text_a", "name AS text_b", "0 AS distance"
    )
    matches = union_by_name(
        exact_matches, find_similar_text_pairs(names, block_keys, "name", max_edits)
    )
    left_df = accounts.selectExpr(*block_keys, "name AS text_a", "customer_id AS one")
    right_df = accounts.selectExpr(
        *block_keys, "name AS text_b", "customer_id AS other"
    )
    return (
        tiled_join(
            materialize(left_df.join(matches, [*block_keys, "text_a"])),
            right_df,
            [*block_keys, "text_b"],
        )
        .filter("distance > 0 OR one < other")
        .select(
            least("one", "other").alias("customer_id_a"),
            greatest("one", "other").alias("customer_id_b"),
            col("distance").alias("name_distance"),
        )
    )


def find_duplicate_clusters(customers: DataFrame, max_edits: int) -> DataFrame:
    """Return transitively matched accounts with their cluster's lowest id and `set_size`.

    Accounts in a block with the same name share one graph node, so exact duplicates are never paired.
    """
    accounts = _get_candidate_accounts(customers)
    name_keys = [*_BLOCKING_KEYS, "name"]
    names = materialize(
        aggregate_by_key(accounts, name_keys, F.min("customer_id").alias("node"))
    )
    edges = find_similar_text_pairs(
        names.drop("node"), _BLOCKING_KEYS, "name", max_edits
    )
    for side in "ab":
        edges = edges.join(
            names.toDF(*_BLOCKING_KEYS, f"text_{side}", side),
            [*_BLOCKING_KEYS, f"text_{side}"],
        )
    components = names.join(
        connected_components(edges.select("a", "b")), "node", "left"
    )
    members = materialize(
        accounts.join(components, name_keys).select(
            "customer_id", coalesce("component", "node").alias("component")
        )
    )
    survivor_id = F.min("customer_id").alias("survivor_id")
    cluster_size = count("*").alias("set_size")
    clusters = aggregate_by_key(members, "component", survivor_id, cluster_size)
    return members.join(clusters.filter("set_size > 1"), "component").drop("component")


def customer_households(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts into households, linked transitively by shared phone numbers and emails.

    Phone 0 and an empty email mean "unknown" and never match. Each phone and email maps to its
    lowest customer id, so each account adds one edge regardless of how many share its contacts.
    """
    accounts = read(spark, source, CUSTOMERS).select(
        "customer_id",
        nullif("customer_phone", lit(0)).alias("phone"),
        normalise_email("customer_email").alias("email"),
    )
    edges = accounts
    for contact_col, side in (("phone", "a"), ("email", "b")):
        min_id = F.min("customer_id").alias(side)
        contact_groups = aggregate_by_key(
            accounts, contact_col, min_id, count("*").alias("n")
        )
        edges = edges.join(
            contact_groups.filter("n > 1").drop("n"), contact_col, "left"
        )
    edges = materialize(
        edges.select(
            "customer_id", *(coalesce(side, "customer_id").alias(side) for side in "ab")
        )
    )

    components = connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    members = materialize(
        edges.join(components, "a", "left").select(
            "customer_id", coalesce("component", "a").alias("component")
        )
    )
    households = aggregate_by_key(
        members,
        "component",
        F.min("customer_id").alias("household_id"),
        count("*").alias("household_size"),
    )
    return members.join(households, "component").drop("component")


def repeated_staff(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate staff records and their double-counted salaries.

    Records match on birth date, name and email, ignoring case and surrounding spaces. All but the
    first are flagged `surplus`; `surplus_salary` counts active records after the first active one.
    """
    normalised_cols = (
        ascii_lower(trim(column)).alias(column)
        for column in ("staff_name", "email_address")
    )
    staff = read(spark, source, STAFF).withColumn(
        "person", struct("date_of_birth", *normalised_cols)
    )
    staff_id = col("staff_id")
    is_active = col("status") == "Active"
    person_groups = aggregate_by_key(
        staff,
        "person",
        F.min(staff_id).alias("first_staff_id"),
        count("*").alias("entries"),
        F.min(when(is_active, staff_id)).alias("first_active_id"),
    )
    surplus_salary = when(
        is_active & (staff_id > col("first_active_id")), col("salary")
    ).otherwise(0)
    return staff.join(person_groups.filter("entries > 1"), "person").select(
        "staff_id",
        "first_staff_id",
        "entries",
        "staff_name",
        "shop_id",
        "status",
        "salary",
        (staff_id > col("first_staff_id")).alias("surplus"),
        surplus_salary.cast(MONEY_TYPE).alias("surplus_salary"),
    )


def _get_candidate_accounts(customers: DataFrame) -> DataFrame:
    """Normalise `postcode` and `name`, and keep accounts that share blocking keys with another."""
    accounts = customers.select(
        "customer_id",
        "birth_date",
        normalise_postcode("customer_postal").alias("postcode"),
        normalise_name("customer_name").alias("name"),
    )
    candidate_blocks = aggregate_by_key(
        accounts, _BLOCKING_KEYS, count("*").alias("accounts")
    ).filter("accounts > 1")
    return materialize(accounts.join(candidate_blocks, _BLOCKING_KEYS, "left_semi"))
