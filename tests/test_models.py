"""Test that models outperform their baselines on holdout data, without data leakage."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.rows import make_input_dfs, product, make_staff
from tests.support import INPUT_SPECS, assert_rows, collect_rows, select, write_tables
from tillhouse.models.anomalies import unusual_sales
from tillhouse.models.categories import product_category_model
from tillhouse.models.customers import customer_lapse_model, customer_segments
from tillhouse.models.demand import shop_demand_forecast
from tillhouse.models.elasticity import price_elasticity_model
from tillhouse.models.recommendations import product_recommendations
from tillhouse.reports.customers import customer_rfm
from tillhouse.sources import read
from tillhouse.statements import build_sql_statement


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (shop_demand_forecast, "2026-02-01", ["actual"]),
        (customer_lapse_model, "2025-09-01", ["lapsed"]),
        (product_recommendations, "2025-12-01", []),
    ],
)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, small, model, cutoff, outcome
):
    train_source = {
        name: read(spark, small, spec) for name, spec in INPUT_SPECS.items()
    }
    train_source["shop_sales"] = train_source["shop_sales"].filter(
        col("sales_date") < cutoff
    )
    assert_rows(
        model(spark, train_source).drop(*outcome), model(spark, small).drop(*outcome)
    )


def test_forecast_beats_seasonal_naive_baseline(spark, tables):
    sql = """SELECT shop_id, sales_date::DATE, count(*) FROM shop_sales
             WHERE shop_id NOTNULL AND sales_date NOTNULL GROUP BY ALL"""
    counts = Counter({(shop, day): n for shop, day, n in select(tables, sql)})
    shops = {shop for shop, day in counts if day < date(2026, 2, 1)}
    days = [date(2026, 2, day) for day in range(1, 29)]

    rows = collect_rows(shop_demand_forecast(spark, tables))
    assert sorted(r[:3] for r in rows) == sorted(
        (s, d, counts[s, d]) for s in shops for d in days
    )
    actual, forecast = (np.array([row[i] for row in rows], float) for i in (2, 3))
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    if actual.sum() >= 1000:
        baseline = [
            counts[shop, date(2026, 1, 25 + (day.day - 1) % 7)]
            for shop, day, *_ in rows
        ]
        assert abs(forecast.sum() / actual.sum() - 1) <= 0.2
        assert np.sum((forecast - actual) ** 2) <= 0.8 * np.sum(
            (baseline - actual) ** 2
        )


def test_customer_segments_form_compact_clusters(spark, tables):
    segmented = customer_segments(spark, tables).toArrow()
    expected_rfm = [
        row[:4] for row in select(tables, build_sql_statement(customer_rfm))
    ]
    assert_rows(segmented.drop(["segment"]), expected_rfm)
    rows = collect_rows(segmented)
    segments = np.array([row[4] for row in rows])
    assert set(segments) <= set(range(5))
    if len({row[1:4] for row in rows}) >= 200:
        log_features = np.log1p(np.maximum([row[1:4] for row in rows], 0))
        scaled_features = (log_features - log_features.mean(0)) / log_features.std(0)
        centroids = np.array(
            [scaled_features[segments == segment].mean(0) for segment in range(5)]
        )
        nearest_segments = (
            ((scaled_features[:, None] - centroids) ** 2).sum(2).argmin(1)
        )
        assert np.mean(nearest_segments == segments) >= 0.9
        assert np.sum((scaled_features - centroids[segments]) ** 2) <= 0.4 * np.sum(
            scaled_features**2
        )


def test_lapse_model_meets_auc_and_calibration_thresholds(spark, tables):
    predictions = customer_lapse_model(spark, tables).toArrow()
    labels_sql = """
        SELECT customer_id, NOT bool_or(sales_date >= '2025-09-01' AND sales_date < '2026-03-01')
        FROM shop_sales JOIN customers USING (customer_id)
        GROUP BY ALL HAVING min(sales_date) < '2025-09-01'
    """
    assert_rows(predictions.drop(["lapse_probability"]), select(tables, labels_sql))
    lapsed, probabilities = (
        predictions[name].to_numpy() for name in ("lapsed", "lapse_probability")
    )
    assert np.all((probabilities >= 0) & (probabilities <= 1))
    if min(lapsed.sum(), (~lapsed).sum()) >= 200:
        assert (
            np.mean(
                np.sign(probabilities[lapsed][:, None] - probabilities[~lapsed]) + 1
            )
            / 2
            >= 0.8
        )
        assert abs(probabilities.mean() - lapsed.mean()) <= 0.15


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, tables
):
    purchases = select(
        tables,
        """
        SELECT DISTINCT customer_id, product_code, sales_date >= '2025-12-01'
        FROM shop_sales JOIN customers USING (customer_id) JOIN products USING (product_code)
        WHERE quantity > 0 AND sales_date IS NOT NULL
        """,
    )
    train_pairs, holdout_pairs = (
        {p[:2] for p in purchases if p[2] == is_holdout} for is_holdout in (False, True)
    )
    buyer_counts = Counter(code for _, code in train_pairs)
    popular_codes = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    baseline = {
        customer: list(
            islice(
                (code for code in popular_codes if (customer, code) not in train_pairs),
                5,
            )
        )
        for customer, _ in train_pairs
    }

    recommendations = {customer: [] for customer in baseline}
    for customer, rank, code, score in sorted(
        collect_rows(product_recommendations(spark, tables))
    ):
        assert (
            code in buyer_counts
            and (customer, code) not in train_pairs
            and math.isfinite(score)
        )
        assert all(
            code != prev_code and score <= prev_score
            for prev_code, prev_score in recommendations[customer]
        )
        recommendations[customer].append((code, score))
        assert rank == len(recommendations[customer])
    assert all(
        len(recommendations[customer]) == len(codes)
        for customer, codes in baseline.items()
    )
    if len({customer for customer, _ in holdout_pairs} & baseline.keys()) >= 500:
        hits = sum(
            (c, code) in holdout_pairs
            for c in recommendations
            for code, _ in recommendations[c]
        )
        assert hits > sum(
            (c, code) in holdout_pairs for c in baseline for code in baseline[c]
        )


def test_recommendation_scores_match_brute_force_top_k(spark, medium):
    brute_force_sql = """
        WITH bought AS (
            SELECT customer_id, product_code, min(product_category) AS category
            FROM shop_sales JOIN customers USING (customer_id) JOIN products USING (product_code)
            WHERE quantity > 0 AND sales_date < '2025-12-01' GROUP BY ALL
        ),
        items AS (SELECT product_code, category, count(*) AS buyers FROM bought GROUP BY ALL),
        shelves AS (SELECT category, count(*) AS sold FROM bought GROUP BY ALL),
        people AS (SELECT customer_id, count(*) AS total FROM bought GROUP BY ALL),
        tastes AS (SELECT customer_id, category, count(*) AS own FROM bought GROUP BY ALL),
        scored AS (
            SELECT customer_id, (coalesce(own, 0) + 5 * sold / (SELECT count(*) FROM bought))
                                / (total + 5) * buyers / sold AS score
            FROM (FROM people, items) ANTI JOIN bought USING (customer_id, product_code)
            JOIN shelves USING (category) LEFT JOIN tastes USING (customer_id, category)
        )
        SELECT customer_id, unnest(max(score, 5)) FROM scored GROUP BY customer_id
    """
    recommendations_df = product_recommendations(spark, medium).select(
        "customer_id", "score"
    )
    assert_rows(recommendations_df, select(medium, brute_force_sql))


def test_category_model_meets_accuracy_threshold(spark, tables):
    categories = [
        row[0] for row in select(tables, "SELECT product_category FROM products")
    ]
    sql = """SELECT line_id, product_category, coalesce(product_name, ''),
                    coalesce(product_description, '') FROM product_feed ORDER BY line_id"""
    lines = select(tables, sql)
    predictions = sorted(collect_rows(product_category_model(spark, tables)))
    assert [row[:2] for row in predictions] == [line[:2] for line in lines]
    assert all(row[2] in categories and 0 <= row[3] <= 1 for row in predictions)
    distinct_texts = {line[2:] for line in lines}
    assert len({line[2:] + row[2:] for line, row in zip(lines, predictions)}) == len(
        distinct_texts
    )
    if len(categories) >= 1000:
        assert (
            np.mean([row[1] == row[2] for row in predictions if row[1] is not None])
            >= 0.7
        )


def test_each_sale_has_one_finite_anomaly_score(spark, tables):
    scored_sales = unusual_sales(spark, tables).toArrow()
    assert_rows(
        scored_sales.select(range(7)), select(tables, "SELECT * FROM shop_sales")
    )
    scores = scored_sales["score"].to_numpy()
    assert np.all(np.isfinite(scores) & (scores >= 0))


def test_injected_anomalies_are_flagged_with_expected_reason(spark, tmp_path):
    # Synthetic staff data.
    staff = [
        (
            n,
            "BRN001",
            "Kit Orr",
            "",
            "",
            date(1990, 1, 1),
            date(2020, 1, 1),
            "",
            Decimal(1),
            "",
        )
        for n in range(100)
    ]
    noon = datetime(2025, 5, 5, 12)
    normal_sales = [
        (n, noon, "A", 1 if n % 101 else -1, 1, n % 100, "BRN001")
        for n in range(30_000)
    ]
    anomalies = {
        (-1, noon, "A", 400, 1, 1, "BRN001"): "quantity",
        (-2, noon.replace(hour=3), "A", 1, 1, 1, "BRN001"): "time",
        (-3, noon, "A", 1, 1, 1, "BRN002"): "seller",
        **{(-n, noon, "A", -1, 1, 7, "BRN001"): "refund" for n in range(10, 40)},
    }
    product_row = ("A", "Mug", "", "Home", Decimal(4), "", 1)
    input_dir = write_tables(
        tmp_path,
        shop_sales=[*normal_sales, *anomalies],
        staff=staff,
        products=[product_row],
    )

    flagged_df = unusual_sales(spark, input_dir).filter(
        "needs_review AND (sales_id < 0 OR staff_id != 7)"
    )
    assert_rows(
        flagged_df.select("sales_id", "main_reason"),
        [(s[0], r) for s, r in anomalies.items()],
    )


def test_elasticity_model_returns_one_row_per_category(spark, tables):
    rows = collect_rows(price_elasticity_model(spark, tables))
    sql = "SELECT min(product_category) FROM products GROUP BY product_code"
    product_counts = Counter(category for (category,) in select(tables, sql))
    assert sorted(row[:2] for row in rows) == sorted(product_counts.items())
    assert all(
        value is None or math.isfinite(value) for row in rows for value in row[4:]
    )


def test_recovers_true_elasticities_despite_seasonality(spark, tmp_path):
    """Prices tend to rise with seasonal demand, which would confound a naive fit."""
    rng = random.Random(5)
    demand_rng = np.random.default_rng(5)
    true_elasticities = {"Toys": -1.5, "Bread": 0.0}
    start_ts = datetime(2025, 4, 1, 6)
    products = [("steady", "", "", "Stamps", Decimal(1), "", 1)]
    deliveries = []
    sales = []
    for category, elasticity in true_elasticities.items():
        for product_idx in range(40):
            code = f"{category} {product_idx}"
            base_demand = rng.uniform(0.5, 3)
            products.append((code, "", "", category, Decimal(10), "", 1))
            for day in range(240):
                ts = start_ts + timedelta(days=day)
                seasonality = 1 + day / 120
                if day == 0 or day % 60 == product_idx:
                    price = round(
                        Decimal(10 * rng.uniform(0.7, 1.3) * seasonality**0.5), 2
                    )
                    deliveries.append(
                        (len(deliveries), 1, ts, code, "", "", "", price, "", 1)
                    )
                units = int(
                    demand_rng.poisson(
                        base_demand * seasonality * (float(price) / 10) ** elasticity
                    )
                )
                sales.append(
                    (len(sales), ts + timedelta(hours=5), code, units, 1, 1, "BRN001")
                )
    input_dir = write_tables(
        tmp_path, products=products, new_products=deliveries, shop_sales=sales
    )

    estimates = {
        row[0]: row[4:]
        for row in collect_rows(price_elasticity_model(spark, input_dir))
    }
    assert estimates.pop("Stamps") == (None, None)
    for category, (elasticity, std_error) in estimates.items():
        assert (
            std_error < 0.1
            and abs(elasticity - true_elasticities[category]) < 3 * std_error
        )


def test_category_model_handles_high_cardinality_labels(spark):
    def make_labelled_product(n):
        return product(
            str(n), name=f"kind{n % 2_000} item{n}", category=f"shelf {n % 2_000}"
        )

    lines = [
        (n, 1, *map(str, make_labelled_product(n))) for n in range(20_000, 22_000, 10)
    ]
    source = make_input_dfs(
        spark, products=map(make_labelled_product, range(20_000)), product_feed=lines
    )
    predictions_df = product_category_model(spark, source)
    assert predictions_df.filter("given_category = suggested_category").count() == len(
        lines
    )


def test_lapse_model_ranks_customers_with_six_months_of_history(spark, medium):
    source = {name: read(spark, medium, spec) for name, spec in INPUT_SPECS.items()}
    source["shop_sales"] = source["shop_sales"].filter("sales_date >= '2025-03-01'")
    predictions = customer_lapse_model(spark, source).toArrow()
    lapsed, probabilities = (
        predictions[name].to_numpy() for name in ("lapsed", "lapse_probability")
    )
    assert (
        np.mean(np.sign(probabilities[lapsed][:, None] - probabilities[~lapsed]) + 1)
        / 2
        >= 0.7
    )
    assert abs(probabilities.mean() - lapsed.mean()) <= 0.15


@pytest.mark.parametrize("rows", [20_000, 1_000_000])
def test_anomaly_flags_do_not_depend_on_row_count(spark, rows):
    """Two sellers have slightly different refund rates, and a few sales have zero quantity."""
    sales_df = spark.range(rows).selectExpr(
        "id AS sales_id",
        "TIMESTAMP_NTZ '2025-05-05 12:00:00' AS sales_date",
        "'A' AS product_code",
        "if(id % 1000 < 40 OR id % 1000 = 41, -1, if(id % 1000 = 999, 0, 1)) AS quantity",
        "1L AS customer_id",
        "id % 2 AS staff_id",
        "'BRN001' AS shop_id",
    )
    source = make_input_dfs(
        spark, staff=[make_staff(0), make_staff(1)], products=[product()]
    )
    scored_df = unusual_sales(spark, source | {"shop_sales": sales_df})
    max_score_by_quantity = dict(
        collect_rows(scored_df.groupBy("quantity").agg(F.max("score")))
    )
    assert (
        max_score_by_quantity[1] + 5 < max_score_by_quantity[0]
        and max_score_by_quantity[-1] < 7
    )
