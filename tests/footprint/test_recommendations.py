"""Test that recommendation ranking scales task count, not task size, with the customer count."""

from tests.footprint.steps import (
    BROADCAST_THRESHOLD,
    collect_plan_nodes,
    write_sales_tables,
)
from tests.rows import customer, make_input_dfs, product, sale
from tests.support import assert_rows, settings
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators import joins


def test_candidates_are_sorted_only_in_bounded_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 400)
    with settings(spark, {BROADCAST_THRESHOLD: "-1"}):
        nodes = collect_plan_nodes(
            lambda: product_recommendations(spark, write_sales_tables(tmp_path))
        )
    assert (
        min(
            node.partitions
            for node in nodes
            if node.partitions and "weight" in node.columns
        )
        >= 30
    )
    assert not any(
        node.name == "SortMergeJoin" and {"bought", "buyers"} <= node.columns
        for node in nodes
    )


def test_customer_who_bought_all_best_sellers_gets_five_recommendations(spark):
    codes = [f"{n:02d}" for n in range(80)]
    purchases = [(1, code) for code in codes[:70]] + [(2, code) for code in codes]
    source = make_input_dfs(
        spark,
        shop_sales=[
            sale(n, code=code, buyer=customer_id)
            for n, (customer_id, code) in enumerate(purchases)
        ],
        products=[product(code) for code in codes],
        customers=[customer(1), customer(2)],
    )
    expected = [(1, rank, code) for rank, code in enumerate(codes[70:75], 1)]
    assert_rows(product_recommendations(spark, source).drop("score"), expected)
