"""Tests that a single shuffle produces balanced, ordered and contiguously numbered shards."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.samples import make_corpus_df, make_edge_case_rows
from tests.support import assert_rows, collect_rows
from tillhouse.llm.sharding import assign_shards, write_shards

# IDs are skewed towards low values, and a third of the texts are identical.
ROWS = [
    (n**5 - 99, "popular" if n % 3 == 0 else f"é{n} " * (n % 9)) for n in range(3_000)
]


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("task_bytes", [2**26, 3_000])
def test_shard_sizes_are_within_tolerance_despite_skew(spark, task_bytes):
    sharded_df = assign_shards(
        make_corpus_df(spark, ROWS), 7, tolerance=0.01, task_bytes=task_bytes
    )
    assert_rows(
        sharded_df.select("doc_id", "size"),
        [(doc_id, len(text.encode()) + 8) for doc_id, text in ROWS],
    )
    assert_contiguous_slots(sharded_df)
    sizes = dict(collect_rows(sharded_df.groupBy("shard").sum("size")))
    assert sorted(sizes) == list(range(7))
    assert list(sizes.values()) == pytest.approx(
        [sum(sizes.values()) / 7] * 7, rel=0.02
    )


def test_rows_are_sorted_by_key_with_optimal_shard_boundaries(spark):
    sharded_df = assign_shards(
        make_corpus_df(spark, ROWS[::-1]), 5, [col("doc_id")], tolerance=0
    )
    sorted_rows = sorted(
        collect_rows(sharded_df.select("shard", "slot", "doc_id", "size"))
    )
    assert [row[2] for row in sorted_rows] == [doc_id for doc_id, _ in ROWS]
    total_size, max_size = (
        agg_fn(row[3] for row in sorted_rows) for agg_fn in (sum, max)
    )
    for boundary in range(1, 5):
        cumulative_size = sum(
            size for shard, _, _, size in sorted_rows if shard < boundary
        )
        assert abs(cumulative_size - total_size * boundary / 5) <= max_size / 2


def test_shuffles_once_and_is_independent_of_input_partitioning(spark, capsys):
    sharded_df = assign_shards(make_corpus_df(spark, ROWS), 4)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows(
        sharded_df, assign_shards(make_corpus_df(spark, ROWS).repartition(11), 4)
    )


def test_handles_edge_case_rows_and_more_shards_than_rows(spark):
    sharded_df = assign_shards(make_corpus_df(spark, make_edge_case_rows()), 24)
    expected = [(*row, "extra", "extra") for row in make_edge_case_rows()]
    assert_rows(sharded_df.select("doc_id", "text", "key", "part"), expected)
    assert_contiguous_slots(sharded_df)
    assert sharded_df.filter("shard NOT BETWEEN 0 AND 23").isEmpty()


def test_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(make_corpus_df(spark, ROWS), str(tmp_path / "shards"), 3)
    row_counts = Counter()
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(len(slots)))
        row_counts[file.parent.name] += len(slots)
    assert len(row_counts) == 3 and row_counts.total() == len(ROWS)


def test_empty_input(spark):
    assert assign_shards(make_corpus_df(spark, []), 24).isEmpty()
