"""Test that a PageRank iteration shuffles scores but not edges."""

from tests.footprint.steps import BROADCAST_THRESHOLD, shuffled_rows, collect_plan_nodes
from tests.support import settings
from tillhouse.operators.cooccurrence import Baskets
from tillhouse.operators.graph import basket_pagerank


def test_iteration_shuffles_at_most_one_partial_sum_per_vertex_per_task(spark):
    num_vertices = 640
    baskets = Baskets.pack(
        spark.range(num_vertices).selectExpr("id div 64 AS basket", "id AS item")
    )

    def measure_shuffle(iterations):
        return shuffled_rows(
            collect_plan_nodes(lambda: basket_pagerank(baskets, iterations, 0.85))
        )

    with settings(
        spark, {BROADCAST_THRESHOLD: "-1", "spark.sql.shuffle.partitions": "64"}
    ):
        assert measure_shuffle(2) - measure_shuffle(1) <= num_vertices * (
            spark.sparkContext.defaultParallelism + 1
        )
