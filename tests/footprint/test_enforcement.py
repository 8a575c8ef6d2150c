"""Test that key enforcement does not shuffle the fact table's full rows."""

import pytest

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    shuffled_rows,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.support import assert_rows, select, settings
from tillhouse.maintenance.enforcement import enforce_star_keys
from tillhouse.operators.id_sets import semi_join_ids, anti_join_ids
from tillhouse.retail import SALES


def test_fact_table_is_copied_without_shuffle(spark, warehouse, tmp_path):
    data_dir = write_sales_tables(tmp_path)
    with settings(spark, {BROADCAST_THRESHOLD: "200"}):
        nodes = collect_plan_nodes(
            lambda: enforce_star_keys(spark, data_dir, warehouse)
        )
    assert shuffled_rows(nodes, "sales_id") == 0
    valid_sales = select(data_dir, "SELECT * FROM shop_sales WHERE customer_id >= 0")
    assert_rows(warehouse.table(SALES).read(), valid_sales)


@pytest.mark.parametrize("threshold", ["-1", "1", "200", "10m"])
def test_id_filters_match_semi_and_anti_joins(spark, threshold):
    edge_case_ids = [None, -(2**63), 2**63 - 1]
    ids = [*range(-600, 600), *edge_case_ids, 2**40, 3]
    df = spark.createDataFrame(list(enumerate(ids)), "n int, id bigint")
    lookup_df = spark.createDataFrame(
        [(n,) for n in [*range(-513, 520, 3), *edge_case_ids] * 2], "id long"
    )
    with settings(spark, {BROADCAST_THRESHOLD: threshold}):
        assert_rows(
            semi_join_ids(df, lookup_df, "id"), df.join(lookup_df, "id", "semi")
        )
        assert_rows(
            anti_join_ids(df, lookup_df, "id"), df.join(lookup_df, "id", "anti")
        )
