"""Market basket analysis.

The sales fact table has no receipt number, so a basket is the set of distinct products that one
customer bought in one shop at the same timestamp, excluding refunds.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, lit, size, struct

from tillhouse.functions.numbers import as_double, safe_divide
from tillhouse.operators.cooccurrence import Baskets, find_frequent_itemsets
from tillhouse.operators.graph import basket_pagerank
from tillhouse.operators.joins import aggregate_by_key, union_by_name
from tillhouse.reports.revenue import filter_not_null
from tillhouse.retail import SALES
from tillhouse.sources import Source, read

_BASKET_KEYS = ("customer_id", "shop_id", "sales_date")


def build_basket_items(sales_df: DataFrame) -> DataFrame:
    """Return a (`basket`, `item`) row for each sale that belongs to a basket."""
    return (
        filter_not_null(sales_df, *_BASKET_KEYS, "product_code")
        .filter(col("quantity") > 0)
        .select(
            struct(*_BASKET_KEYS).alias("basket"), col("product_code").alias("item")
        )
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_baskets: int = 5
) -> DataFrame:
    """Return product pairs found in at least `min_baskets` baskets, with confidence and lift."""
    baskets = Baskets.pack(build_basket_items(read(spark, source, SALES)))
    item_counts_df = aggregate_by_key(baskets.members(), "item", count("*"))
    observed = as_double("baskets") * baskets.count()
    expected = as_double("baskets_a") * col("baskets_b")
    return (
        baskets.pairs(min_baskets)
        .at_least(min_baskets)
        .join(item_counts_df.toDF("a", "baskets_a"), "a")
        .join(item_counts_df.toDF("b", "baskets_b"), "b")
        .select(
            col("a").alias("product_a"),
            col("b").alias("product_b"),
            "baskets",
            "baskets_a",
            "baskets_b",
            safe_divide("baskets", "baskets_a").alias("confidence"),
            (observed / expected).alias("lift"),
        )
    )


def frequent_product_sets(
    spark: SparkSession, source: Source, min_baskets: int = 5, one_in: int = 1_000_000
) -> DataFrame:
    """Return frequent itemsets of three or four products.

    An itemset must appear in at least `min_baskets` baskets and have support >= 1 / `one_in`.
    """
    items_df = build_basket_items(read(spark, source, SALES))
    total_baskets = items_df.select("basket.*").distinct().count()
    min_support_count = max(min_baskets, (total_baskets + one_in - 1) // one_in)
    itemset_dfs = islice(
        find_frequent_itemsets(items_df, min_support_count, max_size=4), 1, None
    )
    return union_by_name(*itemset_dfs).select(
        array_join("items", "|").alias("product_codes"),
        size("items").alias("set_size"),
        "baskets",
        safe_divide("baskets", lit(total_baskets)).alias("support"),
    )


def product_centrality(
    spark: SparkSession, source: Source, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score products by weighted PageRank on the co-purchase graph to identify core products."""
    baskets = Baskets.pack(build_basket_items(read(spark, source, SALES)))
    return basket_pagerank(baskets, iterations, damping).withColumnRenamed(
        "item", "product_code"
    )
