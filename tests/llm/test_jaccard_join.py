"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.samples import (
    make_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_prose,
    words_in,
)
from tests.support import assert_rows, collect_rows, settings
from tillhouse.llm import neighbourhoods
from tillhouse.llm.chosen_paths import ChosenPathSearch, find_candidate_edges
from tillhouse.llm.components import find_roots
from tillhouse.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tillhouse.llm.neighbourhoods import (
    JaccardComparison,
    compute_exact_links,
    replicate_to_block_pairs,
    assign_blocks,
)
from tillhouse.llm.shingles import iter_shingle_sets, compute_minhash


def brute_force_jaccard_join(rows):
    word_lists = [words_in(text) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1)) if w}
        for w in word_lists
    ]
    link_counts = Counter()
    clusters = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts.update((a, b))
            for idx in (merged := clusters[a] | clusters[b]):
                clusters[idx] = merged
    member_ids = [
        [rows[idx][0] for idx in cluster if rows[idx][0] is not None]
        for cluster in clusters
    ]
    return [
        (
            doc_id,
            min(member_ids[idx], default=None),
            link_counts[idx],
            len(clusters[idx]),
        )
        for idx, (doc_id, _) in enumerate(rows)
    ]


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}-{n}" for n in range(count))


def make_signatures_df(spark, texts):
    signatures = [
        compute_minhash(shingles) for shingles in iter_shingle_sets(pa.array(texts), 5)
    ]
    return spark.createDataFrame(
        pa.table({"node": range(len(texts)), "signature": signatures})
    )


@pytest.mark.parametrize(
    ("small_bucket", "block_sets", "count_links"),
    [(256, 512, True), (6, 16, True), (256, 16, False)],
)
def test_clusters_and_links_match_brute_force(
    spark, small_bucket, block_sets, count_links
):
    hot_text = generate_prose(1, 200)
    chain = [generate_prose(2, 200)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], step, 3))
    texts = [
        *[hot_text] * 40,
        *(apply_random_edits(hot_text, n, 1 + n % 5) for n in range(60)),
        *chain,
        *(generate_prose(n, 60) for n in range(100, 140)),
        *(make_numbered_words("exactly four fifths", count) for count in (32, 40)),
        *(make_numbered_words("border", count) for count in (83, 84, 104)),
        "two words",
        "two\nwords",
        "two words more",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        search = ChosenPathSearch(small_bucket=small_bucket)
        joined_df = jaccard_join(
            make_corpus_df(spark, rows), 5, search, block_sets, count_links
        )
        assert_rows(
            joined_df.drop("kept", "key"),
            (
                row if count_links else (*row[:2], row[3])
                for row in brute_force_jaccard_join(rows)
            ),
        )


def generate_revisions(count):
    """Generate sliding-window texts with a two-word stride; five steps apart gives Jaccard exactly 0.8."""
    words = make_numbered_words("revised", 2 * count + 94).split()
    return [" ".join(words[2 * step : 2 * step + 94]) for step in range(count)]


def make_neighbourhood_df(spark, texts):
    sizes = [len(shingles) for shingles in iter_shingle_sets(pa.array(texts), 5)]
    nodes = pa.table({"node": range(len(texts)), "size": sizes, "text": texts})
    return spark.createDataFrame(nodes).selectExpr("*", "0L AS hood", "1L AS copies")


@pytest.mark.parametrize("few_holders", [45, 1_024])
def test_block_pair_pruning_preserves_all_links(spark, monkeypatch, few_holders):
    monkeypatch.setattr(neighbourhoods, "FEW_HOLDERS", few_holders)
    texts = generate_revisions(200)
    texts += [apply_random_edits(texts[0], n, 1 + n % 2) for n in range(300)]
    links_df = compute_exact_links(
        make_neighbourhood_df(spark, texts), JaccardComparison(5, 0.8), block_sets=8
    )
    expected = brute_force_jaccard_join(list(enumerate(texts)))
    assert_rows(
        links_df.groupBy("node").sum("links"),
        [(node, n_links) for node, _, n_links, _ in expected if n_links],
    )


def test_replication_factor_does_not_grow_with_chain_length(spark):
    """The chain has 500 blocks, but each text shares shingles with only 44 others on either side."""
    comparison = JaccardComparison(5, 0.8)
    blocks_df = assign_blocks(
        make_neighbourhood_df(spark, generate_revisions(4_000)),
        comparison,
        block_sets=8,
    )
    replica_counts_df = (
        replicate_to_block_pairs(blocks_df, comparison).groupBy("node").count()
    )
    assert max(count for _, count in collect_rows(replica_counts_df)) <= 89


@pytest.mark.parametrize("recall", [0.9, 0.99])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    texts = [
        make_numbered_words(pair, count) for pair in range(600) for count in (84, 104)
    ]
    edges = set(
        collect_rows(
            find_candidate_edges(
                make_signatures_df(spark, texts), ChosenPathSearch(recall=recall)
            )
        )
    )
    assert edges <= {(2 * pair + 1, 2 * pair) for pair in range(600)}
    assert len(edges) >= recall * 600


def test_shared_boilerplate_produces_no_candidate_edges(spark):
    texts = [
        f"{generate_prose(0, 100)} {generate_prose(n, 100)}" for n in range(1, 400)
    ]
    assert find_candidate_edges(
        make_signatures_df(spark, texts), ChosenPathSearch(small_bucket=100)
    ).isEmpty()


def test_runs_needed_increases_with_depth_and_recall():
    assert ChosenPathSearch().runs_needed(20) > ChosenPathSearch().runs_needed(5)
    assert ChosenPathSearch().runs_needed(5) > ChosenPathSearch(recall=0.9).runs_needed(
        5
    )
    assert ChosenPathSearch(threshold=1).runs_needed(5) == 1


def test_finds_roots_of_shuffled_chain_and_star_graphs(spark):
    chain = [n * 37 % 101 for n in range(101)]
    pairs = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(500, 1_000))]
    edges = pa.table(
        [list(map(endpoint_fn, pairs)) for endpoint_fn in (max, min)],
        ["node", "parent"],
    )
    expected = [(n, 0) for n in range(1, 101)] + [(n, 500) for n in range(501, 1_000)]
    assert_rows(find_roots(spark.createDataFrame(edges)), expected)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = generate_prose(1, 200)
    expected = [
        (1, text),
        (1, generate_prose(2, 200)),
        (5, None),
        (6, ""),
        (None, generate_prose(3, 200)),
    ]
    docs_df = make_corpus_df(
        spark, [*expected, (1, text), (2, apply_random_edits(text, 1, 1)), (None, text)]
    )
    assert_rows(drop_near_duplicates(docs_df), make_corpus_df(spark, expected))


def test_empty_input(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()
