"""Tests for basket reports on one huge basket whose products all appear in other large baskets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import assert_rows, job

LINES, WIDTH = 1_543, 65
PRODUCT_COUNT = LINES * WIDTH


@pytest.fixture(scope="module")
def source(spark):
    """Sales in which each product appears in one all-product basket and four 65-item baskets.

    No two products share more than one 65-item basket. The all-product basket alone contains
    five billion product pairs.
    """
    sales_df = spark.range(5 * PRODUCT_COUNT).selectExpr(
        "id AS sales_id",
        f"id DIV {PRODUCT_COUNT} AS cut",
        f"id % {PRODUCT_COUNT} AS item",
        "TIMESTAMP_NTZ '2025-05-05 12:00:00' AS sales_date",
        "string(item) AS product_code",
        "1 AS quantity",
        f"if(cut = 4, 0, (item + cut * (item DIV {LINES})) % {LINES}) AS customer_id",
        "1L AS staff_id",
        "string(cut) AS shop_id",
    )
    return {"shop_sales": sales_df.drop("cut", "item")}


@pytest.mark.parametrize("name", ["products_bought_together", "frequent_product_sets"])
def test_finds_no_frequent_itemsets(spark, source, name):
    assert_rows(job(name)(spark, source), [])


def test_all_products_have_equal_centrality(spark, source):
    grouped_scores = job("product_centrality")(spark, source).groupBy("neighbours")
    assert_rows(
        grouped_scores.agg(count("*"), F.min("score"), F.max("score")),
        [(PRODUCT_COUNT - 1, PRODUCT_COUNT, 1 / PRODUCT_COUNT, 1 / PRODUCT_COUNT)],
    )
