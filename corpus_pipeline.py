"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last preserve the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tillhouse.llm.compression_classifier import drop_low_quality, train_classifier
from tillhouse.llm.corpus import read_table, store
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.queries import pack, with_piece_checksums, read_training_labels
from tillhouse.llm.substring_dedup import remove_repeated_spans


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in `sf_dir`."""
    training_docs = read_table(spark, sf_dir, "documents")
    return drop_low_quality(
        docs, train_classifier(training_docs, read_training_labels(spark, sf_dir))
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans, recompute `n_chars`, and drop documents emptied by the removal."""
    nested_df = docs.select(
        "doc_id", "text", struct(docs.drop("text")["*"]).alias("others")
    )
    deduped_df = remove_repeated_spans(nested_df).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    columns = {name: col("others")[name] for name in docs.columns} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        char_count = length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("n_removed") > 0, char_count).otherwise(
            columns["n_chars"]
        )
    return deduped_df.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the pieces with their ids."""
    return with_piece_checksums(pack(docs))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
