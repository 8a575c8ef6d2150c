"""Iterative join-based graph algorithms that truncate lineage by materializing to shared storage."""

from __future__ import annotations

import math
from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.joins import aggregate_by_key, union_by_name, tiled_join
from tillhouse.operators.running import with_sequence
from tillhouse.session import materialize

GIANT_BASKET = 1024

# Approximate maximum number of node scores that a single task looks up.
NODES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` id to each `node` connected to another node by an edge (`a`, `b`).

    Uses randomised contraction: each iteration merges every node into the node with the lowest
    hash among itself and its neighbours. Rehashing on each iteration shrinks any graph, even a long
    chain, by a roughly constant factor, and the graph never grows (Bögeholz, Brand and Todor,
    "In-database connected component analysis").
    """
    mappings = []
    for iteration in count():
        ordered_edges = edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(ordered_edges.filter("a != b").distinct())
        if edges.isEmpty():
            break
        priorities = (
            expr(f"struct(xxhash64({iteration}, {endpoint}) AS lot, {endpoint} AS id)")
            for endpoint in "ab"
        )
        mapping = materialize(
            edges.select(
                explode(array("a", "b")).alias("node"),
                least(*priorities).alias("lowest"),
            )
            .groupBy("node")
            .agg(min_by("lowest.id", "lowest.lot").alias("component"))
        )
        mappings.append(mapping)
        for endpoint in "ab":
            edges = _remap_merged_nodes(edges, endpoint, mapping)

    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _remap_merged_nodes(mapping, "component", components)
    return components


def basket_pagerank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return each connected `item` with its number of `neighbours` and weighted PageRank `score`.

    The edge weight between two items is the number of baskets they share. Narrow baskets are
    expanded into weighted edges. A wide basket acts as a hub: each member receives the sum of all
    members' contributions minus its own, which is equivalent to expanding every pair.

    Edges are partitioned by source node once and persisted. Each iteration shuffles only the
    scores and each task's partial sums per destination node, so fewer partitions perform better.
    """
    edges = materialize(
        baskets.narrow_pairs().groupBy("a", "b").agg(F.count("*").alias("weight"))
    )
    nodes = _compute_degrees(_symmetrize_edges(edges), baskets.wide)
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    node_count = max(nodes.count(), 1)
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(node_count / NODES_PER_TASK))
    hub_edges = (
        None if baskets.wide is None else materialize(baskets.wide.join(nodes, "item"))
    )

    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    transitions = _build_transition_weights(edges, nodes, num_partitions).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        # Populate the cache first: Spark only uses its partitioning once it is materialized.
        transitions.count()
        for _ in range(iterations):
            scored_edges = transitions.join(
                scores.repartition(num_partitions, "node").hint("shuffle_hash"), "node"
            )
            contributions = scored_edges.selectExpr(
                "receiver AS node", "score * part AS amount"
            )
            if hub_edges is not None:
                contributions = union_by_name(
                    contributions, _propagate_through_hubs(hub_edges, scores)
                )
            score = (1 - damping) / node_count + damping * F.sum("amount")
            scores = materialize(
                contributions.groupBy("node").agg(score.alias("score"))
            )
    finally:
        transitions.unpersist()
    return nodes.join(scores, "node").select("item", "neighbours", "score")


def _build_transition_weights(
    edges: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each `node`-to-`receiver` transition probability (`part`), partitioned by node."""
    for endpoint in "ab":
        node_ids = nodes.selectExpr(f"item AS {endpoint}", "node")
        edges = (
            edges.join(node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("node", endpoint)
        )
    strengths = nodes.select("node", "strength").repartition(num_partitions, "node")
    # Rename after repartitioning: a join directly on two shuffles uses the session's partition count.
    return (
        _symmetrize_edges(edges)
        .repartition(num_partitions, "a")
        .selectExpr("a AS node", "b AS receiver", "weight")
        .join(strengths.hint("shuffle_hash"), "node")
        .selectExpr("node", "receiver", "weight / strength AS part")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    return edges.select(
        inline(directions), *(c for c in edges.columns if c not in ("a", "b"))
    )


def _remap_merged_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with the node it was merged into, if any."""
    return (
        rows.join(mapping.toDF(column, "_moved"), column, "left")
        .withColumn(column, coalesce("_moved", column))
        .select(rows.columns)
    )


def _propagate_through_hubs(hub_edges: DataFrame, scores: DataFrame) -> DataFrame:
    contributions = hub_edges.join(scores, "node").selectExpr(
        "basket", "node", "score / strength AS sent"
    )
    basket_totals = aggregate_by_key(
        contributions, "basket", F.sum("sent").alias("pooled")
    )
    return contributions.join(basket_totals, "basket").selectExpr(
        "node", "pooled - sent AS amount"
    )


def _compute_degrees(edges: DataFrame, wide: DataFrame | None) -> DataFrame:
    """Return each connected item's degree (`neighbours`) and weighted degree (`strength`)."""
    links = edges.select(col("a").alias("item"), "b", col("weight").alias("strength"))
    partial_degrees = (
        links.withColumn("neighbours", lit(1))
        if wide is None
        else _compute_hub_degrees(links, wide)
    )
    totals = (F.sum(c).alias(c) for c in ("neighbours", "strength"))
    return partial_degrees.groupBy("item").agg(*totals).filter("neighbours > 0")


def _compute_hub_degrees(links: DataFrame, wide: DataFrame) -> DataFrame:
    """Return partial degrees for `_compute_degrees` when some baskets are wide.

    An item's neighbours are the union of its baskets, stored as bitmaps in chunks of 64 items.
    Items with the same set of baskets larger than `GIANT_BASKET` form a group (`circle`), and the
    union of those baskets is computed once per group. An item's other baskets and its direct edges
    then contribute only the bits that are not already set.
    """
    with_sizes = materialize(
        wide.join(
            aggregate_by_key(wide, "basket", F.count("*").alias("size")), "basket"
        )
    )
    is_giant = col("size") > GIANT_BASKET
    fingerprints = (
        bit_xor(when(is_giant, xxhash64(lit(seed), "basket"))) for seed in (1, 2)
    )
    all_edges = union_by_name(with_sizes.withColumn("strength", col("size") - 1), links)
    item_stats = all_edges.groupBy("item").agg(
        array(*fingerprints).alias("circle"),
        max_by("basket", "size").alias("largest"),
        F.sum("strength").alias("strength"),
    )
    # Index items by their largest basket so that its bitmap spans few chunks.
    indexed = with_sequence(materialize(item_stats), "n", ["largest", "item"])
    items = materialize(
        indexed.selectExpr("*", "n >> 6 AS chunk", "shiftleft(1L, int(n & 63)) AS bits")
    )
    item_bits = items.select("item", "chunk", "bits")
    bitmap_union = bit_or("bits").alias("bits")
    basket_bitmaps = materialize(
        aggregate_by_key(
            wide.join(item_bits, "item"), ["basket", "chunk"], bitmap_union
        )
    )

    representatives = aggregate_by_key(items, "circle", F.min("item").alias("item"))
    group_baskets = materialize(
        with_sizes.filter(is_giant)
        .join(representatives, "item")
        .select("circle", "basket")
    )
    group_bitmaps = materialize(
        tiled_join(group_baskets, basket_bitmaps, ["basket"])
        .groupBy("circle", "chunk")
        .agg(bitmap_union)
    )
    item_bitmaps = union_by_name(
        item_bits,
        links.join(item_bits.withColumnRenamed("item", "b"), "b"),
        tiled_join(
            with_sizes.filter(~is_giant).select("item", "basket"),
            basket_bitmaps,
            ["basket"],
        ),
    )
    extra_degrees = (
        aggregate_by_key(item_bitmaps, ["item", "chunk"], bitmap_union)
        .join(items.select("item", "circle"), "item")
        .join(
            group_bitmaps.withColumnRenamed("bits", "known"),
            ["circle", "chunk"],
            "left",
        )
        .selectExpr("item", "bit_count(bits & ~coalesce(known, 0)) AS neighbours")
    )
    union_sizes = aggregate_by_key(
        group_bitmaps, "circle", F.sum(bit_count("bits")).alias("members")
    )
    # Subtract 1 because each item appears in its own union but is not its own neighbour.
    base_degrees = items.join(union_sizes, "circle", "left").selectExpr(
        "item", "strength", "coalesce(members, 0) - 1 AS neighbours"
    )
    return union_by_name(base_degrees, extra_degrees)
