"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import collect_rows, select
from tillhouse.operators.joins import union_by_name
from tillhouse.retail import SALES
from tillhouse.sketches.distinct import approx_active_customers, approx_key_profile
from tillhouse.sketches.distribution import approx_amount_quantiles, approx_best_sellers
from tillhouse.sketches.overlap import approx_shop_overlap


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_active_customers(spark, tables):
    exact = select(
        tables,
        """
        SELECT ['shop_month', 'shop', 'month', 'total'][grouping(shop_id, sale_month) + 1],
               shop_id, sale_month, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, strftime(sales_date, '%Y-%m') AS sale_month FROM shop_sales)
        WHERE sales_date IS NOT NULL AND shop_id IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY CUBE (shop_id, sale_month) HAVING count(*) > 0
        """,
    )
    estimates = {
        row[:4]: row[4] for row in collect_rows(approx_active_customers(spark, tables))
    }
    assert len(estimates) == len(exact)
    assert all(close(estimates[row[:4]], row[4]) for row in exact)


def test_key_profile(spark, tables):
    profile = collect_rows(approx_key_profile(spark, tables))
    assert sorted(row[0] for row in profile) == sorted(SALES.columns)
    for column, row_count, null_count, estimate in profile:
        [(total, non_null_count, distinct_count)] = select(
            tables,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM shop_sales",
        )
        assert (row_count, null_count) == (total, total - non_null_count)
        assert close(estimate, distinct_count) and (estimate == 0) == (
            distinct_count == 0
        )


def test_amount_quantiles(spark, tables):
    amounts = dict(
        select(
            tables,
            """
            SELECT product_category,
                   list_sort(list((quantity * product_price::DECIMAL(24, 2))::DOUBLE))
            FROM shop_sales JOIN products USING (product_code)
            WHERE quantity IS NOT NULL GROUP BY ALL
            """,
        )
    )
    actual = collect_rows(approx_amount_quantiles(spark, tables))
    assert {row[0]: row[1] for row in actual} == {
        name: len(values) for name, values in amounts.items()
    }
    for category, n, *estimates in actual:
        assert estimates == sorted(estimates)
        for q, value in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(amounts[category], value)
            upper_rank = bisect_right(amounts[category], value)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (q + 0.002) * n + 1 and upper_rank >= (q - 0.002) * n - 1
            )


def assert_best_sellers(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {code for code, n in exact_counts.items() if n >= 0.002 * total} <= {
        r[0] for r in actual
    }
    for code, estimate, row_count in actual:
        assert row_count == total and exact_counts[code] >= 0.001 * total
        assert abs(estimate - exact_counts[code]) <= 0.001 * total


def test_best_sellers(spark, tables):
    sql = "SELECT product_code, count(*) FROM shop_sales WHERE product_code NOTNULL GROUP BY ALL"
    assert_best_sellers(
        collect_rows(approx_best_sellers(spark, tables)), dict(select(tables, sql))
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    code_expr = "string(if(id % 499 < 3, -1 - id % 499, id % 90001)) AS product_code"
    sales_df = spark.range(400_000).selectExpr(code_expr)
    actual = collect_rows(approx_best_sellers(spark, {"shop_sales": sales_df}))
    assert_best_sellers(
        actual, dict(collect_rows(sales_df.groupBy("product_code").count()))
    )
    assert len(actual) == 3


def assert_overlaps(actual, visits):
    shop_customers = {}
    for shop, customer in visits:
        if shop is not None and customer is not None:
            shop_customers.setdefault(shop, set()).add(customer)
    estimates = {(a, b): estimate for a, b, estimate in actual}
    assert len(estimates) == len(actual)
    for a, b in combinations(sorted(shop_customers), 2):
        jaccard = len(shop_customers[a] & shop_customers[b]) / len(
            shop_customers[a] | shop_customers[b]
        )
        if (a, b) in estimates:
            assert jaccard >= 0.04 and abs(estimates.pop((a, b)) - jaccard) <= 0.04
        else:
            assert jaccard < 0.12
    assert not estimates


def test_shop_overlap(spark, tables):
    visits = select(tables, "SELECT shop_id, customer_id FROM shop_sales")
    assert_overlaps(collect_rows(approx_shop_overlap(spark, tables)), visits)


def test_shop_overlap_between_sampled_shops_of_unequal_size(spark):
    id_ranges = {
        "A": (0, 120_000),
        "B": (60_000, 150_000),
        "C": (0, 20_000),
        "D": (15_000, 21_000),
    }
    shop_dfs = [
        spark.range(*bounds).withColumn("shop", lit(shop))
        for shop, bounds in id_ranges.items()
    ]
    sales_df = union_by_name(*shop_dfs).toDF("customer_id", "shop_id")
    actual = collect_rows(approx_shop_overlap(spark, {"shop_sales": sales_df}))
    assert_overlaps(actual, collect_rows(sales_df.select("shop_id", "customer_id")))
    assert len(actual) == 3
