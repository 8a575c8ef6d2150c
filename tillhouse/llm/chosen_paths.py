"""Candidate generation for the chosen-path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join". Each run starts
with all sets in one bucket. A split samples an average of 1 / threshold signature positions and,
for each position, assigns sets with the same token to a new bucket, so a similar pair shares one
child bucket in expectation. Buckets are split recursively until they are small enough to search by
brute force. A dense bucket, whose sets are mostly similar, does not shrink when split and is
emitted whole. Runs are repeated until the target recall is met for the maximum depth reached.

Pairs are never materialized. Each bucket emits only a forest that connects its candidate pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, xxhash64

from tillhouse.llm.batches import (
    Batches,
    mix,
    get_parent_indices,
    concat_ranges,
    rebatch_by_key,
)
from tillhouse.llm.components import find_local_roots
from tillhouse.llm.corpus import apply_arrow_udf, store
from tillhouse.llm.shingles import NUM_PERMUTATIONS, build_signature_matrix
from tillhouse.operators.joins import aggregate_by_key, union_by_name

# Splits applied before bucket sizes are first counted. They put unrelated sets in singleton buckets.
_INITIAL_DEPTH = 3
_PLANNED_DEPTH = 5
_DENSITY_SAMPLES = 8


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search parameters for finding a pair of similarity `threshold` with probability `recall`."""

    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 256

    def __post_init__(self) -> None:
        if not (
            0.2 <= self.threshold <= 1 and 0 < self.recall < 1 and self.small_bucket > 1
        ):
            raise ValueError(
                "Need 0.2 <= threshold <= 1, 0 < recall < 1 and small_bucket > 1"
            )

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching signature tokens for a candidate pair.

        This filter is allotted a tenth of the false negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed to reach the target recall at split depth `depth`."""
        pmf = self._agreement_odds()
        agreement = np.arange(NUM_PERMUTATIONS + 1) / NUM_PERMUTATIONS
        p_extra_branch, num_branches = math.modf(1 / self.threshold)
        p_collision = np.ones_like(agreement)
        for _ in range(depth):
            p_miss = 1 - agreement * p_collision
            p_collision = 1 - p_miss**num_branches * (
                1 - p_extra_branch + p_extra_branch * p_miss
            )
        p_collision[: self.min_agreement] = 0
        if pmf[p_collision == 0].sum() >= 1 - self.recall:
            raise ValueError(
                f"The signatures are too short for a recall of {self.recall}"
            )
        return next(
            n for n in count(1) if pmf @ (1 - p_collision) ** n <= 1 - self.recall
        )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching tokens for a pair at the threshold."""
        n, p = NUM_PERMUTATIONS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_edges(sets: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Return edges (`node`, `parent`) linking candidate pairs in `sets` (`node`, `signature`)."""
    signatures = sets.select("node", "signature")
    small_buckets, dense_edges = [], []
    completed_runs, max_depth = 0, _PLANNED_DEPTH
    while completed_runs < (required_runs := search.runs_needed(max_depth)):
        root_paths = explode(
            array(*(xxhash64(lit(run)) for run in range(completed_runs, required_runs)))
        )
        buckets = _split_buckets(
            signatures.withColumn("path", root_paths), search, _INITIAL_DEPTH
        )
        for depth in count(_INITIAL_DEPTH):
            small_buckets.append(buckets.filter(col("size") <= search.small_bucket))
            large_buckets = buckets.filter(col("size") > search.small_bucket)
            if large_buckets.isEmpty():
                break
            large_buckets = store(
                _with_density(large_buckets.join(signatures, "node"), search)
            )
            dense_edges.append(large_buckets.filter("dense").select("node", "parent"))
            if large_buckets.filter("NOT dense").isEmpty():
                break
            buckets = _split_buckets(large_buckets.filter("NOT dense"), search, 1)
        completed_runs, max_depth = required_runs, max(max_depth, depth)

    small_bucket_edges = (
        union_by_name(*small_buckets)
        .join(signatures, "node")
        .select("path", "node", "signature")
        .repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(
            partial(_compare_bucket_pairs, search.min_agreement),
            "node bigint, parent bigint",
        )
    )
    return union_by_name(small_bucket_edges, *dense_edges)


def _split_buckets(
    members: DataFrame, search: ChosenPathSearch, times: int
) -> DataFrame:
    """Split buckets `times` times, drop singletons, and add `size` and the min node as `parent`."""
    assignments = store(
        members.select("node", "signature", "path").mapInArrow(
            partial(_extend_paths, search.threshold, times), "node bigint, path bigint"
        )
    )
    bucket_stats = aggregate_by_key(
        assignments, "path", F.count("*").alias("size"), F.min("node").alias("parent")
    )
    return store(assignments.join(bucket_stats.filter("size > 1"), "path"))


def _extend_paths(threshold: float, times: int, batches: Batches) -> Batches:
    """Extend each path by `times` splits.

    Sampling is seeded by the path hash, so all members of a bucket choose the same positions.
    """
    for batch in batches:
        tokens = build_signature_matrix(batch["signature"])
        row_indices = np.arange(len(batch))
        paths = batch["path"].to_numpy().view(np.uint64)
        for _ in range(times):
            num_branches = (1 / threshold + mix(paths, 0) / 2**64).astype(np.int64)
            parents = get_parent_indices(num_branches)
            branch_hashes = mix(
                paths[parents],
                concat_ranges(np.ones_like(num_branches), num_branches).view(np.uint64),
            )
            row_indices = row_indices[parents]
            paths = mix(
                branch_hashes, tokens[row_indices, branch_hashes % NUM_PERMUTATIONS]
            )
        yield pa.record_batch(
            {"node": batch["node"].take(row_indices), "path": paths.view(np.int64)}
        )


def _with_density(members: DataFrame, search: ChosenPathSearch) -> DataFrame:
    """Add a `dense` flag for buckets whose sampled pairs reach `min_agreement` on average."""
    min_agreement = search.min_agreement

    def is_dense(samples: pa.Array) -> pa.Array:
        tokens = build_signature_matrix(samples.flatten()).reshape(
            len(samples), _DENSITY_SAMPLES, -1
        )
        agreements = (tokens == np.roll(tokens, 1, axis=1)).sum(axis=2)
        return pa.array(agreements.mean(axis=1) >= min_agreement)

    sample_hashes = (
        xxhash64("path", "node", lit(seed)) for seed in range(_DENSITY_SAMPLES)
    )
    sampled_signatures = array(
        *(min_by("signature", sample_hash) for sample_hash in sample_hashes)
    ).alias("samples")
    density_flags = aggregate_by_key(members, "path", sampled_signatures).select(
        "path", apply_arrow_udf(is_dense, "boolean", "samples").alias("dense")
    )
    return members.join(density_flags, "path")


def _compare_bucket_pairs(min_agreement: int, batches: Batches) -> Batches:
    """Compare signatures pairwise within each bucket, skipping pairs that are already connected."""
    for batch in rebatch_by_key(batches, ["path"]):
        paths = batch["path"].to_numpy()
        tokens = build_signature_matrix(batch["signature"])
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(batch))
        for offset in count(1):
            left = left[left + offset < len(batch)]
            left = left[paths[left] == paths[left + offset]]
            if not len(left):
                break
            unconnected = left[
                roots[node_indices[left]] != roots[node_indices[left + offset]]
            ]
            matches = unconnected[
                (tokens[unconnected] == tokens[unconnected + offset]).sum(axis=1)
                >= min_agreement
            ]
            merged = find_local_roots(
                len(nodes),
                roots[node_indices[matches]],
                roots[node_indices[matches + offset]],
            )
            roots = merged[roots]
        has_parent = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
        )
