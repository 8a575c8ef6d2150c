"""Test the quality classifier on unseen texts."""

import pytest

from tests.llm.samples import (
    make_corpus_df,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm.compression_classifier import (
    drop_low_quality,
    train_classifier,
    with_quality_score,
)

EXAMPLES = [
    (n, generate_prose(n, 300) if n % 4 else generate_junk(n, 300)) for n in range(200)
]
LABELS = [(n, int(n % 4 > 0)) for n, _ in EXAMPLES]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_labels = [
        (None, 0),
        (-1, 1),
        (-2, 0),
        (-4, None),
        (-13, 1),
        (-13, 1),
        (999, 0),
    ]
    docs = make_corpus_df(spark, EXAMPLES + make_edge_case_rows())
    return train_classifier(docs, make_labels_df(spark, LABELS + edge_case_labels))


def test_classifies_unseen_texts_of_varying_length(spark, classifier):
    lengths = list(enumerate([80, 300, 5_000] * 6, 1_000))
    prose_rows = [(n, generate_prose(n, length)) for n, length in lengths]
    docs = make_corpus_df(
        spark,
        prose_rows + [(-n, generate_junk(n // 3, length)) for n, length in lengths],
    )
    assert_rows(drop_low_quality(docs, classifier), make_corpus_df(spark, prose_rows))


def test_end_of_long_text_affects_prediction(spark, classifier):
    docs = make_corpus_df(
        spark, [(1, generate_prose(1_000, 1_000) + generate_junk(1_001, 9_000))]
    )
    assert with_quality_score(docs, classifier).first().predicted == 0


def test_edge_case_rows_get_valid_probabilities(spark, classifier):
    scored_df = with_quality_score(
        make_corpus_df(spark, make_edge_case_rows()), classifier
    )
    assert_rows(scored_df.select("doc_id", "text"), make_edge_case_rows())
    predictions = collect_rows(scored_df.select("score", "predicted"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for score, predicted in predictions
    )


def test_bounded_training_sample_is_independent_of_partitioning(spark):
    docs = make_corpus_df(spark, EXAMPLES)
    labels = make_labels_df(spark, LABELS)
    model = train_classifier(docs, labels, max_rows=40)
    assert model == train_classifier(
        docs.repartition(7), labels.repartition(2), max_rows=40
    )
    assert model.slope > 0


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.8), ([(-4, 0)], 0.4), ([(-1, 0), (-2, 0), (-3, 1), (-4, 1)], 0.5)],
)
def test_uninformative_training_data_gives_constant_score(spark, labels, score):
    docs = make_corpus_df(spark, make_edge_case_rows()[:5])
    scored_df = with_quality_score(
        docs, train_classifier(docs, make_labels_df(spark, labels))
    )
    assert_rows(scored_df.select("score"), [(score,)] * 5)


def test_empty_input(spark):
    docs = make_corpus_df(spark, [])
    assert with_quality_score(
        docs, train_classifier(docs, make_labels_df(spark, LABELS))
    ).isEmpty()
