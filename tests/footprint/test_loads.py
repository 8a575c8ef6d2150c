"""Test that loads avoid redundant scans of their feed lines."""

import pytest

from tests.footprint.steps import BROADCAST_THRESHOLD, shuffled_rows, collect_plan_nodes
from tests.rows import make_pos_line
from tests.support import assert_rows, make_df, settings, write_tables
from tillhouse.loading.batches import get_rejects_table, split_batches
from tillhouse.loading.feeds import load_sales
from tillhouse.retail import SALES_FEED
from tillhouse.session import materialize
from tillhouse.sources import read

# Twenty batches of synthetic POS lines; one line has an unparseable quantity.
LINES = [
    make_pos_line(n, n // 100, units="many" if n == 150 else "1") for n in range(2000)
]


def test_invalid_batches_are_detected_in_one_scan(spark, tmp_path):
    data_dir = write_tables(tmp_path, sales_feed=LINES)

    def consume_both_outputs():
        accepted_df, rejected_df = split_batches(
            read(spark, data_dir, SALES_FEED), SALES_FEED
        )
        materialize(accepted_df)
        return rejected_df

    with settings(spark, {BROADCAST_THRESHOLD: "800"}):
        nodes = collect_plan_nodes(consume_both_outputs)
    scans = [node.columns for node in nodes if node.name.startswith("Scan")]
    assert scans.count({"batch_id", "faulty"}) == 1
    assert shuffled_rows(nodes, "line_id") == 0


@pytest.mark.parametrize("threshold", ["-1", "200", "10m"])
def test_edge_case_validation_is_independent_of_broadcast_threshold(spark, threshold):
    # Synthetic lines: duplicates, null batch ids, and a previously rejected batch.
    accepted_lines = [
        make_pos_line(1, 1),
        make_pos_line(1, 1),
        make_pos_line(2, None),
        make_pos_line(3, None, units="?"),
    ]
    invalid_batch = [
        make_pos_line(4, 2, units="?"),
        make_pos_line(4, 2, units="?"),
        make_pos_line(5, 2),
    ]
    lines_df = make_df(
        spark, SALES_FEED.lines, [*accepted_lines, *invalid_batch, make_pos_line(6, 3)]
    )
    prior_rejects_df = spark.createDataFrame([(3,), (3,), (None,)], "batch_id bigint")
    with settings(spark, {BROADCAST_THRESHOLD: threshold}):
        accepted_df, rejected_df = split_batches(lines_df, SALES_FEED, prior_rejects_df)
        assert_rows(accepted_df.select("line_id"), [(1,), (1,), (2,), (3,)])
        assert_rows(rejected_df.select("line_id"), [(4,), (4,), (5,), (6,)])
        assert all(df.isEmpty() for df in split_batches(lines_df.limit(0), SALES_FEED))


def test_accepted_and_rejected_lines_are_scanned_separately(spark, tmp_path):
    data_dir = write_tables(tmp_path, sales_feed=LINES)
    nodes = collect_plan_nodes(lambda: load_sales(spark, data_dir))
    for column, expected_count in (("accepted", 1900), ("refused", 100)):
        assert (
            sum(node.scanned_rows for node in nodes if node.columns == {column})
            == expected_count
        )


def test_all_null_lines_are_loaded_or_rejected(spark, warehouse, tmp_path):
    nulls = (None,) * 6
    # Synthetic lines: a duplicated all-null line, and another that is rejected with its batch.
    lines = [
        (1, 1, *nulls),
        (1, 1, *nulls),
        (2, 2, *nulls),
        make_pos_line(3, 2, units="?"),
    ]
    fact_df = load_sales(spark, write_tables(tmp_path, sales_feed=lines), warehouse)
    assert_rows(fact_df, [(1, *nulls), (2, *nulls)])
    assert_rows(
        get_rejects_table(warehouse, SALES_FEED).read().select("line_id"), [(2,), (3,)]
    )
