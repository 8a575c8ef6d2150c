"""Compute exact similarity links within neighbourhoods of candidate shingle sets.

Large neighbourhoods are distributed across tasks as tiles (block pairs), each of which returns link
counts and a spanning forest instead of all pairs. Core sets, which are close enough to the centre
to be provably connected, are not compared with each other. In neighbourhoods with many non-core
sets, such as long revision chains, prefix filtering limits each set to the tiles where it could
have a link (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search"). Neither
optimisation changes the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_set,
    count,
    every,
    explode,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.llm.batches import (
    Batches,
    get_parent_indices,
    get_run_offsets,
    rebatch_by_key,
)
from tillhouse.llm.components import find_local_roots
from tillhouse.llm.corpus import apply_arrow_udf, store
from tillhouse.llm.shingles import iter_shingle_sets
from tillhouse.operators.joins import aggregate_by_key, union_by_name

# Up to this many non-core blocks, replicating to all tiles is cheaper than prefix filtering.
SMALL_NEIGHBOURHOOD_BLOCKS = 16
# Index the blocks of shingles found in at most this many prefixes. Assume others are in any block.
FEW_HOLDERS = 1_024

_SHINGLES_PER_BLOCK = 500_000
_COLUMN_BATCH_SIZE = 2_048
_CENTRE_SAMPLES = 7
_EPSILON = 1e-9


@dataclass(frozen=True)
class JaccardComparison:
    """Links texts whose n-grams of `words` words have a Jaccard similarity >= `threshold`."""

    words: int
    threshold: float

    def centres(self, samples: pa.Array) -> pa.Array:
        """Compute a representative shingle set (the centre) for each list of sampled texts."""
        sampled_sets = (
            list(iter_shingle_sets(texts.values, self.words)) for texts in samples
        )
        return pa.array(
            [self._centre(sets).tobytes() for sets in sampled_sets], pa.binary()
        )

    def in_core(self, texts: pa.Array, centres: pa.Array) -> pa.Array:
        """Return whether each text is close enough to its centre to be in the core."""
        core_mask = []
        for shingles, centre_bytes in zip(
            iter_shingle_sets(texts, self.words), centres
        ):
            centre = np.frombuffer(centre_bytes.as_py(), np.uint64)
            overlap = len(np.intersect1d(shingles, centre, assume_unique=True))
            core_mask.append(self._is_core(overlap, len(shingles), len(centre)))
        return pa.array(core_mask, pa.bool_())

    def prefixes(self, texts: pa.Array) -> pa.Array:
        """Return each text's smallest shingle hashes. Linked texts always share at least one."""
        prefix_hashes = [
            shingles[: int((1 - self.threshold) * len(shingles)) + 2].view(np.int64)
            for shingles in iter_shingle_sets(texts, self.words)
        ]
        return pa.array(prefix_hashes, pa.list_(pa.int64()))

    def compare_tiles(self, batches: Batches) -> Batches:
        """Yield each linked set's `links` count and smallest connected node (`parent`) per tile."""
        for batch in rebatch_by_key(batches, ["hood", "low", "high"]):
            neighbourhoods, low, high, blocks, nodes, copies = (
                c.to_numpy() for c in batch.columns[:-1]
            )
            set_iter = iter_shingle_sets(batch["text"], self.words)
            link_counts = np.empty_like(copies)
            parents = np.empty_like(nodes)
            for start, end in pairwise(get_run_offsets(neighbourhoods, low, high)):
                tile, sets = slice(start, end), [
                    next(set_iter) for _ in range(start, end)
                ]
                sizes = np.array([len(shingles) for shingles in sets])
                group_ids = nodes[tile] if low[start] == high[start] else blocks[tile]
                adjacency = self._is_linked(
                    _compute_intersection_sizes(sets, sizes), sizes[:, None], sizes
                )
                adjacency &= group_ids[:, None] != group_ids
                link_counts[tile] = adjacency @ copies[tile]
                parents[tile] = nodes[tile][
                    find_local_roots(len(sets), *np.nonzero(adjacency))
                ]
            result = pa.record_batch(
                {"node": nodes, "links": link_counts, "parent": parents}
            )
            yield result.filter(link_counts > 0)

    def _is_linked(
        self, overlap: np.ndarray, size: np.ndarray, other: np.ndarray
    ) -> np.ndarray:
        return overlap >= self.threshold * (size + other - overlap) - _EPSILON

    def _centre(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        return shingles[2 * counts > len(sets)]

    def _is_core(self, overlap: int, size: int, centre_size: int) -> bool:
        """Return whether a set's distance from the centre is under half that allowed for a pair.

        The intersection of two sets contains the centre minus the shingles either lacks, and their
        union is at most the centre plus the shingles either adds. Any two core sets are therefore
        linked.
        """
        distance = centre_size - overlap + self.threshold * (size - overlap)
        return 2 * distance < (1 - self.threshold) * centre_size


class ConnectivityComparison(JaccardComparison):
    """Finds the same clusters without exact link counts, which allows twice the core radius.

    The centre is one of the input sets, and the core consists of all sets linked to it.
    """

    def _centre(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        majority = super()._centre(sets)
        return min(
            sets, key=lambda s: len(np.setxor1d(s, majority, assume_unique=True))
        )

    def _is_core(self, overlap: int, size: int, centre_size: int) -> bool:
        return self._is_linked(overlap, size, centre_size)


def compute_exact_links(
    members: DataFrame, comparison: JaccardComparison, block_sets: int
) -> DataFrame:
    """Return rows with a `node`, a partial `links` count and a `parent` in the same component.

    `members` has one row per set, with its neighbourhood ID (`hood`), `node`, duplicate count
    (`copies`, used to weight links), `size` and a representative `text`. Each task compares two
    blocks of about `block_sets` sets.
    """
    assignments = assign_blocks(members, comparison, block_sets)
    core_links = assignments.filter("core").selectExpr(
        "node", "core_copies - copies AS links", "parent"
    )
    tile_links = (
        replicate_to_block_pairs(assignments, comparison)
        .repartition("hood", "low", "high")
        .sortWithinPartitions("hood", "low", "high", "node")
        .mapInArrow(
            comparison.compare_tiles, "node bigint, links bigint, parent bigint"
        )
    )
    return union_by_name(core_links, tile_links)


def assign_blocks(
    members: DataFrame, comparison: JaccardComparison, block_sets: int
) -> DataFrame:
    """Add `core`, `block` and neighbourhood statistics. Non-core blocks are numbered first."""

    def count_blocks(condition: Column) -> Column:
        load = greatest(lit(1 / block_sets), col("size") / _SHINGLES_PER_BLOCK)
        return ceil(F.sum(when(condition, least(load, lit(1.0))).otherwise(0))).cast(
            "int"
        )

    members = _with_core(members, comparison, block_sets)
    is_core = col("core")
    stats = aggregate_by_key(
        members,
        "hood",
        count_blocks(~is_core).alias("outer_blocks"),
        count_blocks(is_core).alias("core_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("node"))).alias("parent"),
    )
    block_expr = "if(core, outer_blocks + pmod(hash(node), core_blocks), pmod(hash(node), outer_blocks))"
    return members.join(store(stats), "hood").withColumn("block", expr(block_expr))


def replicate_to_block_pairs(
    assignments: DataFrame, comparison: JaccardComparison
) -> DataFrame:
    """Replicate each set to every block pair (`low`, `high`) in which it could have a link."""
    all_blocks_expr = "sequence(0, outer_blocks + if(core, 0, core_blocks) - 1)"
    large_neighbourhoods = assignments.filter(
        col("outer_blocks") > SMALL_NEIGHBOURHOOD_BLOCKS
    )
    return (
        assignments.filter("outer_blocks > 0")
        .join(_find_candidate_blocks(large_neighbourhoods, comparison), "node", "left")
        .selectExpr("*", f"explode(coalesce(partners, {all_blocks_expr})) AS other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .filter("low < outer_blocks")
        .select("hood", "low", "high", "block", "node", "copies", "text")
    )


def _find_candidate_blocks(
    assignments: DataFrame, comparison: JaccardComparison
) -> DataFrame:
    """Return the blocks that share a prefix shingle with each `node`, as `partners`.

    Only nodes whose prefix consists entirely of rare shingles are included.
    """
    prefix = apply_arrow_udf(comparison.prefixes, "array<bigint>", "text")
    postings = store(
        assignments.select(
            "hood", "node", "block", explode(prefix).alias("shingle")
        ).select("node", "block", xxhash64("hood", "shingle").alias("shingle"))
    )
    counts = aggregate_by_key(postings, "shingle", count("*").alias("holders"))
    rare_postings = postings.join(
        counts.filter(col("holders") <= FEW_HOLDERS), "shingle", "left_semi"
    )
    inverted_index = aggregate_by_key(
        rare_postings, "shingle", collect_set("block").alias("blocks")
    )
    return store(
        postings.join(inverted_index, "shingle", "left")
        .select("node", explode_outer("blocks").alias("other"))
        .groupBy("node")
        .agg(
            collect_set("other").alias("partners"),
            every(isnotnull("other")).alias("known"),
        )
        .filter("known")
        .drop("known")
    )


def _with_core(
    members: DataFrame, comparison: JaccardComparison, block_sets: int
) -> DataFrame:
    """Add the `core` flag. Only neighbourhoods with more than `block_sets` sets have a core."""
    sizes = aggregate_by_key(members, "hood", count("*").alias("sets"))
    multi_block_members = members.join(
        sizes.filter(col("sets") > block_sets), "hood", "left_semi"
    )
    sample_keys = (xxhash64("node", lit(seed)) for seed in range(_CENTRE_SAMPLES))
    samples = array(*(min_by("text", key) for key in sample_keys)).alias("samples")
    centres = aggregate_by_key(multi_block_members, "hood", samples).select(
        "hood", apply_arrow_udf(comparison.centres, "binary", "samples").alias("centre")
    )
    in_core = apply_arrow_udf(comparison.in_core, "boolean", "text", "centre")
    core_flags = store(
        multi_block_members.join(centres, "hood").select("node", in_core.alias("core"))
    )
    return members.join(core_flags, "node", "left").fillna({"core": False})


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    frequencies = np.diff(get_run_offsets(shingles[order]))
    rows = get_parent_indices(sizes)[order][np.repeat(frequencies > 1, frequencies)]
    columns = get_parent_indices(frequencies[frequencies > 1])

    overlaps = np.zeros((len(sets), len(sets)))
    for start, end in pairwise(get_run_offsets(columns // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += incidence @ incidence.T
    return overlaps
