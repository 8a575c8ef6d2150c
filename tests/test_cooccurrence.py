"""Check basket mining and graph algorithms against brute force, using skewed basket sizes."""

import random
from collections import Counter
from itertools import combinations, permutations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from tests.support import assert_rows, collect_rows
from tillhouse.operators import cooccurrence, graph, joins
from tillhouse.operators.cooccurrence import Baskets, find_frequent_itemsets
from tillhouse.operators.graph import basket_pagerank, connected_components


@pytest.fixture
def baskets(monkeypatch):
    """Return random baskets, lowering thresholds so many count as wide and span multiple tiles."""
    monkeypatch.setattr(cooccurrence, "NARROW_BASKET", 5)
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    monkeypatch.setattr(graph, "GIANT_BASKET", 20)
    rng = random.Random(2)
    weights = [1 / (1 + item) for item in range(60)]
    sizes = [1] * 10 + [4] * 150 + [12] * 12 + [90] * 2
    return [rng.choices(range(60), weights, k=size) for size in sizes] + [[77] * 9]


def make_basket_items_df(spark, baskets):
    rows = [
        {"basket": n, "item": item}
        for n, basket in enumerate(baskets)
        for item in basket
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_frequent_itemsets_match_brute_force(spark, baskets):
    for size, itemsets_df in enumerate(
        find_frequent_itemsets(make_basket_items_df(spark, baskets), 3, max_size=4), 2
    ):
        counts = Counter(
            s for basket in baskets for s in combinations(sorted(set(basket)), size)
        )
        assert_rows(
            itemsets_df, [(list(items), n) for items, n in counts.items() if n >= 3]
        )


def test_hub_based_pagerank_matches_pairwise_pagerank(spark, baskets):
    weights = Counter(
        pair for basket in baskets for pair in permutations(set(basket), 2)
    )
    degrees = Counter(src for src, _ in weights)
    weighted_degrees = Counter(src for src, _ in weights.elements())
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(3):
        prev_scores, scores = scores, dict.fromkeys(degrees, 0.15 / len(degrees))
        for (src, dst), weight in weights.items():
            scores[dst] += 0.85 * prev_scores[src] * weight / weighted_degrees[src]

    ranks_df = basket_pagerank(
        Baskets.pack(make_basket_items_df(spark, baskets)), 3, 0.85
    )
    assert_rows(
        ranks_df, [(item, degrees[item], score) for item, score in scores.items()]
    )


def test_oversized_basket_skips_pair_expansion(spark):
    """Expanding this basket would produce five billion pairs."""
    size = 100_000
    oversized_df = spark.range(size).selectExpr("-1L AS basket", "id AS item")
    packed = Baskets.pack(
        oversized_df.union(make_basket_items_df(spark, [[1, 2]] * 4 + [[2, 3]] * 3))
    )
    assert_rows(packed.pairs(5).at_least(5), [(1, 2, 5)])
    ranks_df = basket_pagerank(packed, 1, 0.85)
    assert_rows(ranks_df.groupBy("neighbours").agg(F.sum("score")), [(size - 1, 1.0)])


def test_oversized_basket_skips_pair_expansion_when_overlapping_wide_baskets(
    spark, monkeypatch
):
    """Each item is also in four smaller baskets, and no two items share more than one of those."""
    monkeypatch.setattr(cooccurrence, "NARROW_BASKET", 4)
    baskets_per_split, basket_size = 10_007, 5
    basket_items_df = spark.range(baskets_per_split * basket_size).selectExpr(
        "id AS item",
        "explode(sequence(0, 4)) AS cut",
        f"if(cut = 4, -1, cut * {baskets_per_split} + (id + cut * (id DIV {baskets_per_split})) % {baskets_per_split}) AS basket",
    )
    packed = Baskets.pack(basket_items_df)
    # Each item generates candidate pairs only in the last of its four equal-sized baskets.
    [(basket_count, candidate_count)] = collect_rows(
        packed.pairs(5).counts.groupBy("baskets").count()
    )
    assert (
        basket_count == 2
        and candidate_count <= baskets_per_split * basket_size * (basket_size - 1) // 2
    )
    ranks_df = basket_pagerank(packed, 0, 0.85)
    assert_rows(
        ranks_df.groupBy("neighbours").count(),
        [(baskets_per_split * basket_size - 1, baskets_per_split * basket_size)],
    )


def test_tiled_join_matches_inner_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    left_df = spark.range(90).selectExpr("least(id % 9, 3) AS key", "id % 50 AS x")
    right_df = spark.range(70).selectExpr(
        "nullif(greatest(id % 6, 3), 5) AS key", "id AS y"
    )
    assert_rows(
        joins.tiled_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = range(600)
    star = range(1000, 3000)
    ring = range(-5, 0)
    edges = [
        *zip(chain, chain[1:]),
        *((star[700], node) for node in star),
        *zip(ring, [*ring[1:], ring[0]]),
        (9000, 9000),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    )
    components = collect_rows(
        components_df.groupBy("component").agg(sort_array(collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components) == [
        list(ring),
        list(chain),
        list(star),
    ]
