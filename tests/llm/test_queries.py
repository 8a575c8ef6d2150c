"""Tests for queries on realistic tables, checked against reference SQL or by held-out accuracy."""

import duckdb
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from tests.support import assert_rows
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.statements import build_sql_statement


def fraction_matching(df, condition):
    return df.agg(avg(expr(condition).cast("int"))).first()[0]


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_owners, queries.repeat_free_digests]
)
def test_query_matches_reference_sql(spark, small, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small}/documents.parquet").create_view("documents")
        assert_rows(
            query(spark, small),
            connection.sql(build_sql_statement(query)).to_arrow_table(),
        )


@pytest.mark.parametrize(
    ("query", "truth", "judged", "right", "accuracy"),
    [
        (
            queries.quality_verdicts,
            "labels",
            "NOT base_failed",
            "kept = (quality = 1)",
            0.98,
        ),
        (queries.quality_scores, "labels", "held_out", "predicted = quality", 0.95),
        (
            queries.predicted_languages,
            "documents",
            "held_out",
            "lang_pred = lang",
            0.98,
        ),
    ],
)
def test_accuracy_on_unseen_labels(
    spark, medium, query, truth, judged, right, accuracy
):
    results_df = (
        query(spark, medium)
        .filter(judged)
        .join(read_table(spark, medium, truth), "doc_id")
    )
    assert fraction_matching(results_df, right) >= accuracy


def test_held_out_labels_do_not_leak_into_predictions(spark, small, tmp_path):
    label_overrides = {
        "labels": ("quality", queries.assign_fold(4) == 2, 1 - col("quality")),
        "documents": ("lang", queries.assign_fold(5) == 0, lit("xx")),
    }
    for table_name, (column, is_held_out, value) in label_overrides.items():
        corrupted_label = when(is_held_out, value).otherwise(col(column))
        corrupted_df = read_table(spark, small, table_name).withColumn(
            column, corrupted_label
        )
        corrupted_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    for query in (queries.quality_scores, queries.predicted_languages):
        assert_rows(query(spark, str(tmp_path)), query(spark, small))
