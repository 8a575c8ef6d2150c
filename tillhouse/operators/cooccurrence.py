"""Exact item co-occurrence counts for baskets of any size.

Narrow baskets (at most `NARROW_BASKET` items) are packed into arrays, which bounds the per-row cost
of generating pairs. Wide baskets keep one row per item and are not expanded into all their pairs.
They are mainly used to complete the counts of candidate pairs found elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from tillhouse.operators.joins import aggregate_by_key, union_by_name, tiled_join
from tillhouse.operators.running import with_sequence
from tillhouse.session import materialize

NARROW_BASKET = 64


@dataclass(frozen=True, eq=False)
class ItemPairs:
    """Item pairs (`a` < `b`) with their basket counts and one occurrence row per pair and basket."""

    counts: DataFrame
    occurrences: DataFrame

    def at_least(self, min_baskets: int) -> DataFrame:
        """Return the counts of pairs that occur in at least `min_baskets` baskets."""
        return self.counts.filter(col("baskets") >= min_baskets)


@dataclass(frozen=True, eq=False)
class Baskets:
    """Sets of items with numeric basket ids, counted separately within each `scope`."""

    narrow: DataFrame
    wide: DataFrame | None
    scope: tuple[str, ...] = ()

    @classmethod
    def pack(
        cls,
        members: DataFrame,
        scope: tuple[str, ...] = (),
        assume_narrow: bool = False,
    ) -> Baskets:
        """Deduplicate (`basket`, `item`) rows and group them into materialized baskets."""
        keys, wide = [*scope, "basket"], None
        # The digest is only an optimisation: at worst, a hash collision makes baskets count as wide.
        members = members.select(xxhash64(*keys).alias("digest"), *keys, "item")
        row_id = monotonically_increasing_id()
        if not assume_narrow:
            sizes = members.groupBy("digest").count()
            oversized = materialize(sizes.filter(col("count") > NARROW_BASKET))
            if not oversized.isEmpty():
                wide = materialize(
                    members.join(oversized, "digest", "left_semi").distinct()
                )
                basket_ids = materialize(
                    aggregate_by_key(wide, keys).withColumn("number", -1 - row_id)
                )
                wide = wide.join(basket_ids, keys).selectExpr(
                    *scope, "number AS basket", "item"
                )
                wide = materialize(wide)
                members = members.join(oversized, "digest", "left_anti")
        narrow = members.groupBy("digest", *keys).agg(
            collect_set("item").alias("items")
        )
        narrow = narrow.select(
            *scope, row_id.alias("basket"), sort_array("items").alias("items")
        )
        return cls(materialize(narrow), wide, scope)

    def count(self) -> int:
        """Return the number of baskets."""
        wide_count = (
            0 if self.wide is None else self.wide.drop("item").distinct().count()
        )
        return self.narrow.count() + wide_count

    def members(self) -> DataFrame:
        """Return one row per basket and `item`."""
        narrow = self.narrow.select(
            *self.scope, "basket", explode("items").alias("item")
        )
        return narrow if self.wide is None else union_by_name(narrow, self.wide)

    def narrow_pairs(self) -> DataFrame:
        """Return one row per narrow basket and item pair, with `a` < `b`."""
        later_items = F.slice("items", col("index") + 2, size("items"))
        return self.narrow.select("*", posexplode("items").alias("index", "a")).select(
            *self.scope, "basket", "a", explode(later_items).alias("b")
        )

    def pairs(self, min_baskets: int | DataFrame) -> ItemPairs:
        """Return exact counts for all pairs in at least `min_baskets` baskets, plus some rarer pairs.

        If `min_baskets` is a DataFrame of per-item thresholds (`item`, `min_baskets`), a pair is
        guaranteed to appear only if it meets the thresholds of both items.
        """
        scope = list(self.scope)
        basket_keys = [*self.scope, "basket"]
        pair_keys = [*self.scope, "a", "b"]
        occurrences = self.narrow_pairs()
        basket_count = F.count("*").alias("baskets")
        if self.wide is None:
            return ItemPairs(
                occurrences.groupBy(pair_keys).agg(basket_count), occurrences
            )

        # Skip each item's `min_baskets - 1` largest wide baskets when generating candidates. If a
        # frequent pair occurs only in wide baskets, the smallest of them is skipped for neither item.
        sizes = aggregate_by_key(self.wide, basket_keys, F.count("*").alias("size"))
        with_sizes = materialize(self.wide.join(sizes, basket_keys))
        ranked = with_sequence(
            with_sizes, "rank", [-col("size"), "basket"], [*scope, "item"]
        )
        if isinstance(min_baskets, DataFrame):
            ranked = ranked.join(min_baskets, "item")
        else:
            ranked = ranked.withColumn("min_baskets", lit(min_baskets))
        flagged = materialize(
            ranked.selectExpr(*basket_keys, "item", "rank < min_baskets AS spared")
        )
        skipped, eligible = (
            flagged.filter(condition).drop("spared")
            for condition in ("spared", "NOT spared")
        )
        if not eligible.isEmpty():
            wide_pairs = tiled_join(
                _rename_item_column(eligible, "a"),
                _rename_item_column(eligible, "b"),
                basket_keys,
            )
            occurrences = union_by_name(occurrences, wide_pairs.filter("a < b"))
        counts = materialize(occurrences.groupBy(pair_keys).agg(basket_count))

        # Complete the counts by looking up each item's candidate pairs in its few skipped baskets.
        lookups = (
            counts.drop("baskets")
            .join(_rename_item_column(skipped, side), [*scope, side])
            .join(
                _rename_item_column(other_items, other_side),
                [*basket_keys, other_side],
                "left_semi",
            )
            for side, other_side, other_items in (
                ("a", "b", self.wide),
                ("b", "a", eligible),
            )
        )
        extra_occurrences = materialize(union_by_name(*lookups))
        counts = counts.join(
            aggregate_by_key(extra_occurrences, pair_keys, F.count("*").alias("more")),
            pair_keys,
            "left",
        )
        totals = counts.selectExpr(*pair_keys, "baskets + coalesce(more, 0) AS baskets")
        return ItemPairs(totals, union_by_name(occurrences, extra_occurrences))


def find_frequent_itemsets(
    members: DataFrame, min_baskets: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield the itemsets found in at least `min_baskets` baskets, for each size from 2 to `max_size`.

    Each DataFrame contains the sorted `items` and their support count, `baskets`.

    The itemsets with a given prefix are the frequent pairs among the later items of the baskets
    containing that prefix, so each iteration counts pairs in the previous iteration's output.
    Unlike Spark's FP-growth, this stops at `max_size` instead of enumerating every subset of a
    large recurring basket.
    """
    candidate_items = materialize(
        members.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    empty_prefix = F.slice(array("item"), 1, 0)
    members = members.join(candidate_items, "item", "left_semi").withColumn(
        "prefix", empty_prefix
    )
    assume_narrow = False
    for _ in range(2, max_size + 1):
        baskets = Baskets.pack(members, ("prefix",), assume_narrow)
        assume_narrow = baskets.wide is None
        pairs = baskets.pairs(min_baskets)
        frequent_pairs = materialize(pairs.at_least(min_baskets))
        yield frequent_pairs.select(
            concat("prefix", array("a", "b")).alias("items"), "baskets"
        )
        members = pairs.occurrences.join(
            frequent_pairs, ["prefix", "a", "b"], "left_semi"
        ).select(
            array_append("prefix", col("a")).alias("prefix"),
            "basket",
            col("b").alias("item"),
        )


def _rename_item_column(members: DataFrame, name: str) -> DataFrame:
    return members.withColumnRenamed("item", name)
