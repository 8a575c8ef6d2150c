"""Jaccard similarity self-join of a corpus on word n-grams, using the Chosen Path algorithm.

Documents with identical n-gram sets are deduplicated first. Chosen Path search then groups
candidate sets into neighbourhoods, and exact similarity is computed only within each one. There are
no false positives, and false negatives come only from the candidate search.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from tillhouse.llm.chosen_paths import ChosenPathSearch, find_candidate_edges
from tillhouse.llm.components import find_roots
from tillhouse.llm.corpus import (
    apply_arrow_udf,
    select_rows_by_key,
    row_key,
    store,
    text_or_empty,
)
from tillhouse.llm.neighbourhoods import (
    JaccardComparison,
    ConnectivityComparison,
    compute_exact_links,
)
from tillhouse.llm.shingles import iter_shingle_sets, compute_minhash
from tillhouse.operators.joins import aggregate_by_key

_PROFILE_SCHEMA = "content binary, size int, signature binary"


def jaccard_join(
    docs: DataFrame,
    words: int = 5,
    search: ChosenPathSearch = ChosenPathSearch(),
    block_sets: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `n_links`, `class_size`, `kept` and `key` for each input row.

    Two rows are linked if their shingle sets (n-grams of `words` words) have a Jaccard similarity
    of at least `search.threshold`. `n_links` is the number of other rows a row is linked to,
    including exact duplicates. Each connected component is a duplicate cluster. The row with the
    smallest ID is marked `kept`, and its ID becomes the `class_id`. Null IDs sort last, and ties
    are broken by a hash of the text. Duplicate rows get the same result.

    A text shorter than `words` words is a single shingle, and a text without words has no links.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output.

    Each task compares two blocks of about `block_sets` sets; this only affects performance. If
    `count_links` is false, `n_links` is omitted and large clusters need far fewer comparisons.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    profile = apply_arrow_udf(
        partial(_compute_profiles, words), _PROFILE_SCHEMA, "text"
    )
    profiles = store(
        texts.select("key", profile.alias("profile")).select("key", "profile.*")
    )
    canonical_order = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_sets = store(
        profiles.filter("size > 0")
        .groupBy("content", "size", "signature")
        .agg(count("*").alias("copies"), F.min(canonical_order).alias("first"))
        .withColumn("node", monotonically_increasing_id())
    )

    members = _assign_neighbourhoods(
        find_roots(find_candidate_edges(distinct_sets, search)), distinct_sets, texts
    )
    comparison = (JaccardComparison if count_links else ConnectivityComparison)(
        words, search.threshold
    )
    links = store(compute_exact_links(members, comparison, block_sets))
    assignments = profiles.select("key", "content").join(
        _build_duplicate_clusters(distinct_sets, links), "content", "left"
    )
    return assignments.selectExpr(
        "key.doc_id",
        "coalesce(keeper, key).doc_id AS class_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "coalesce(class_size, 1) AS class_size",
        "coalesce(keeper, key) = key AS kept",
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, search: ChosenPathSearch = ChosenPathSearch()
) -> DataFrame:
    """Return one unmodified row of `docs` for each duplicate cluster found by `jaccard_join`."""
    assignments = jaccard_join(docs, words, search, count_links=False)
    return select_rows_by_key(docs, store(assignments.filter("kept").select("key")))


def _build_duplicate_clusters(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return `n_links`, the canonical key (`keeper`) and cluster size for each `content` hash."""
    assignments = (
        distinct_sets.join(find_roots(links), "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .selectExpr(
            "content",
            "copies",
            "first",
            "coalesce(root, node) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    clusters = aggregate_by_key(
        assignments,
        "root",
        F.min("first")["key"].alias("keeper"),
        F.sum("copies").alias("class_size"),
    )
    return assignments.join(clusters, "root").select(
        "content", "n_links", "keeper", "class_size"
    )


def _compute_profiles(words: int, texts: pa.Array) -> pa.Array:
    rows = [
        (
            xxhash.xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            compute_minhash(shingles),
        )
        for shingles in iter_shingle_sets(texts, words)
    ]
    fields = [
        ("content", pa.binary()),
        ("size", pa.int32()),
        ("signature", pa.binary()),
    ]
    return pa.array(rows, pa.struct(fields))


def _assign_neighbourhoods(
    roots: DataFrame, distinct_sets: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each candidate set with its neighbourhood ID (`hood`) and a representative text."""
    nodes = roots.selectExpr("root AS hood", "explode(array(node, root)) AS node")
    candidates = nodes.distinct().join(
        distinct_sets.select("node", "copies", "size", "first.key"), "node"
    )
    return store(texts.join(candidates, "key").dropDuplicates(["key"]).drop("key"))
