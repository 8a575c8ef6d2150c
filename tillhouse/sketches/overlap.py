"""Customer overlap (Jaccard similarity) between shops, estimated by coordinated sampling.

Each customer is assigned a depth from a hash of their ID: half of all customers have depth 1 or
more, a quarter depth 2 or more, and so on. Each shop samples the customers at or above its own
sampling depth, chosen so that a few thousand remain. Two shops are compared at the greater of their
depths, where both sample from exactly the same subset of customers. Shops with few customers are
not downsampled, so their overlap is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    count,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import aggregate_by_key
from tillhouse.reports.revenue import filter_not_null
from tillhouse.retail import SALES
from tillhouse.session import materialize
from tillhouse.sources import Source, read

_DEPTHS = 48


def approx_shop_overlap(
    spark: SparkSession,
    source: Source,
    min_overlap: float = 0.08,
    sample_size: int = 4096,
) -> DataFrame:
    """Return the shop pairs whose estimated customer overlap is at least `min_overlap`.

    A shop's sample has between one and two times `sample_size` customers, which by default keeps
    the standard error under 0.008.
    """
    visits_df = filter_not_null(
        read(spark, source, SALES), "shop_id", "customer_id"
    ).select(col("customer_id").alias("basket"), col("shop_id").alias("item"))
    raw_depth = floor(
        log2(hll_sketch_estimate(hll_sketch_agg("basket", 10)) / sample_size)
    )
    depths_df = materialize(
        visits_df.groupBy("item").agg(greatest(raw_depth, lit(0)).alias("depth"))
    )
    sampled_visits_df = visits_df.join(depths_df, "item").filter(
        _hash_trailing_zeros("basket") >= col("depth")
    )
    sample_df = materialize(
        aggregate_by_key(sampled_visits_df, sampled_visits_df.columns)
    )

    shops_df = materialize(
        sample_df.groupBy(
            "item", "depth", _hash_trailing_zeros("basket").alias("reached")
        )
        .agg(count("*").alias("customers"))
        .groupBy("item", "depth")
        .agg(collect_list(struct("reached", "customers")).alias("reach"))
    )
    # Require a minimum number of shared customers so a walk-in account cannot pair up all shops.
    min_shared = min_overlap * least(
        _count_customers_at_depth("reach", lit(0)), lit(sample_size / 2)
    )
    pairs_df = (
        Baskets.pack(sample_df)
        .pairs(shops_df.select("item", min_shared.alias("min_baskets")))
        .counts
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            shops_df.toDF(side, f"depth_{side}", f"reach_{side}"), side
        )
    depth = greatest("depth_a", "depth_b")
    union_size = (
        _count_customers_at_depth("reach_a", depth)
        + _count_customers_at_depth("reach_b", depth)
        - col("baskets")
    )
    return pairs_df.select(
        col("a").alias("shop_a"),
        col("b").alias("shop_b"),
        safe_divide("baskets", union_size).alias("overlap_estimate"),
    ).filter(col("overlap_estimate") >= min_overlap)


def _hash_trailing_zeros(customer_col: str) -> Column:
    """Count the trailing zero bits in the hash of the customer ID."""
    hashed = pmod(xxhash64(customer_col), 2**_DEPTHS) + 2**_DEPTHS
    return bit_count(hashed.bitwiseXOR(hashed - 1)) - 1


def _count_customers_at_depth(histogram_col: str, min_depth: Column) -> Column:
    return aggregate(
        F.filter(histogram_col, lambda entry: entry["reached"] >= min_depth),
        lit(0).cast("bigint"),
        lambda acc, entry: acc + entry["customers"],
    )
