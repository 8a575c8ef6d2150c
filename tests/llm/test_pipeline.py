"""Tests that each pipeline stage removes exactly the test data it targets."""

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.samples import (
    make_corpus_df,
    apply_random_edits,
    generate_junk,
    make_edge_case_rows,
    generate_prose,
)
from tests.support import assert_rows, collect_rows
from tillhouse.llm.corpus import read_table, store


def write_corpus_tables(spark, data_dir, rows, labels):
    docs_df = make_corpus_df(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    passage = generate_prose(999, 60)
    clean_docs = {n: generate_prose(n, 200) for n in range(60)}
    junk_docs = {n: generate_junk(n, 200) for n in range(100, 130)}
    exact_duplicates = {200: clean_docs[0]}
    near_duplicates = {201: apply_random_edits(clean_docs[1], 1, 2)}
    shared_passage_docs = {
        n: f"{passage}\n{generate_prose(n, 200)}" for n in (202, 203)
    }
    texts = (
        clean_docs
        | junk_docs
        | exact_duplicates
        | near_duplicates
        | shared_passage_docs
        | {204: passage}
    )
    labels = [(n, int(n in clean_docs)) for n in clean_docs | junk_docs]
    data_dir = write_corpus_tables(spark, tmp_path, texts.items(), labels)

    docs_df = original_df = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages,
        (junk_docs, exact_duplicates, near_duplicates, [204]),
        strict=True,
    ):
        texts = {n: text for n, text in texts.items() if n not in dropped_ids}
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        assert_rows(docs_df.select("doc_id"), [(n,) for n in texts])

    texts |= {n: generate_prose(n, 200) for n in shared_passage_docs}
    assert_rows(docs_df.drop("n_chars"), make_corpus_df(spark, texts.items()))
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert_rows(
        pack_stage(spark, docs_df, data_dir).select("doc_id").distinct(),
        [(n,) for n in texts],
    )


def test_handles_edge_case_rows(spark, tmp_path):
    chunks_df = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, make_edge_case_rows(), [])
    )
    packed_doc_ids = [
        doc_id
        for (doc_id,) in collect_rows(chunks_df.filter("start = 0").select("doc_id"))
    ]
    assert [packed_doc_ids.count(doc_id) for doc_id in (None, -13, -6, -8)] == [
        2,
        2,
        1,
        0,
    ]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [])
    ).isEmpty()
