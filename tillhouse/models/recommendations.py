"""Product recommendations based on each customer's category affinity.

A customer's next purchase is modelled in two steps: a category is chosen from their purchase
history, smoothed with the global distribution, and then a product is chosen by its share of the
category's buyers. A `shelf` is a ranking of products by buyer count, either within one category or
across all products. Under this model, a customer's top products are always near the top of the
global ranking or the ranking of a category they have bought from. This gives the exact top N
without scoring every customer-product pair.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bit_count,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    when,
)

from tillhouse.functions.dates import Period
from tillhouse.operators.joins import (
    hint_hash_join,
    aggregate_by_key,
    repartition_for_sort,
    union_by_name,
)
from tillhouse.operators.ranking import top_n
from tillhouse.operators.running import with_sequence
from tillhouse.reports.revenue import filter_to_known_customers, get_product_categories
from tillhouse.retail import CUSTOMERS, PRODUCTS
from tillhouse.session import materialize
from tillhouse.sources import Source, read, read_sales

# Weight of the global prior, expressed as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 5.0

_ALL_PRODUCTS = "all"
_CUSTOMER_SHELF_KEYS = ["customer_id", "shelf"]

# Number of top ranking positions that fit in a bitmask.
_TOP_POSITIONS = 63


def product_recommendations(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 12, 1),
    places: int = 5,
) -> DataFrame:
    """Recommend the top `places` unpurchased products to each customer who bought before `cutoff`.

    `score` is the modelled probability that the product is the customer's next purchase.
    """
    purchases = materialize(_read_distinct_purchases(spark, source, cutoff))
    rankings = materialize(_rank_products_by_popularity(purchases))
    positions = hint_hash_join(rankings.select("product_code", "shelf", "position"))
    purchased = purchases.join(positions, "product_code").select(
        *_CUSTOMER_SHELF_KEYS, "position"
    )
    profiles = materialize(_build_customer_profiles(purchased))

    category_affinity = when(
        col("shelf") != _ALL_PRODUCTS, col("bought") / col("shelf_buyers")
    )
    global_prior = PRIOR_PURCHASES / max(purchases.count(), 1)
    weight = col("buyers") * (coalesce(category_affinity, lit(0)) + global_prior)
    # A product can appear in two rankings, so keep twice as many candidates until deduplication.
    sort_order = [desc("weight"), asc("product_code")]
    candidates = (
        _find_unpurchased_positions(purchased, profiles, places)
        .join(hint_hash_join(rankings), ["shelf", "position"])
        .select("customer_id", "product_code", weight.alias("weight"))
    )
    candidates = repartition_for_sort(
        candidates, ["customer_id"], places * profiles.count()
    )
    deduplicated = (
        top_n(candidates, ["customer_id"], sort_order, 2 * places)
        .groupBy("customer_id", "product_code")
        .agg(F.max("weight").alias("weight"))
    )
    totals = aggregate_by_key(
        purchases, "customer_id", (count("*") + PRIOR_PURCHASES).alias("total")
    )
    return (
        top_n(deduplicated, ["customer_id"], sort_order, places)
        .join(hint_hash_join(totals), "customer_id")
        .selectExpr("customer_id", "place", "product_code", "weight / total AS score")
    )


def _read_distinct_purchases(
    spark: SparkSession, source: Source, cutoff: date
) -> DataFrame:
    """Read distinct purchases of known products by known customers before `cutoff`, with categories."""
    purchases = (
        read_sales(spark, source, Period(before=cutoff))
        .filter(col("quantity") > 0)
        .select("customer_id", "product_code")
        .distinct()
    )
    matched = filter_to_known_customers(purchases, read(spark, source, CUSTOMERS))
    return matched.join(
        hint_hash_join(get_product_categories(read(spark, source, PRODUCTS))),
        "product_code",
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Assign each product a `position` by number of `buyers`, within its category and globally."""
    buyer_counts = materialize(
        purchases.groupBy("product_code", "product_category")
        .agg(count("*").alias("buyers"))
        .select("product_code", "buyers", _explode_shelves())
    )
    ranked = with_sequence(
        buyer_counts, "position", [-col("buyers"), "product_code"], ["shelf"]
    )
    return ranked.join(
        aggregate_by_key(buyer_counts, "shelf", F.sum("buyers").alias("shelf_buyers")),
        "shelf",
    )


def _build_customer_profiles(purchased: DataFrame) -> DataFrame:
    """Return the purchase count and a bitmask of purchased top positions per customer and ranking."""
    return purchased.groupBy(_CUSTOMER_SHELF_KEYS).agg(
        count("*").alias("bought"),
        expr(
            f"bit_or(if(position <= {_TOP_POSITIONS}, shiftleft(1L, int(position)), 0)) AS top_owned"
        ),
    )


def _find_unpurchased_positions(
    purchased: DataFrame, profiles: DataFrame, places: int
) -> DataFrame:
    """Return at least the first `places` unpurchased positions per customer and ranking."""
    position = col("position")
    # Fast path: the bitmask of top positions almost always has enough unpurchased ones.
    search_depth = bit_count("top_owned") + places
    bitmask_candidates = (
        profiles.filter(search_depth <= _TOP_POSITIONS)
        .withColumn("position", explode(sequence(lit(1), search_depth)))
        .filter(getbit("top_owned", position) == 0)
    )
    # Fallback: check the positions at the start of the ranking and after each purchased product.
    fallback_profiles = materialize(profiles.filter(search_depth > _TOP_POSITIONS))
    anchors = union_by_name(
        fallback_profiles.withColumn("position", lit(0)),
        purchased.join(fallback_profiles, _CUSTOMER_SHELF_KEYS),
    )
    fallback_candidates = (
        anchors.filter(position < col("bought") + places)
        .withColumn("position", explode(sequence(position + 1, position + places)))
        .join(
            anchors.select(*_CUSTOMER_SHELF_KEYS, position),
            [*_CUSTOMER_SHELF_KEYS, "position"],
            "left_anti",
        )
        .distinct()
    )
    return union_by_name(
        bitmask_candidates,
        top_n(fallback_candidates, _CUSTOMER_SHELF_KEYS, [position], places).drop(
            "place"
        ),
    )


def _explode_shelves() -> Column:
    category_key = concat(lit("category "), "product_category")
    return explode(array(category_key, lit(_ALL_PRODUCTS))).alias("shelf")
