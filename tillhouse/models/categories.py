"""Predict a product's category from its name and description."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
)

from tillhouse.operators.joins import aggregate_by_key, tiled_join
from tillhouse.retail import PRODUCT_FEED, PRODUCTS
from tillhouse.session import materialize
from tillhouse.sources import Source, read

SMOOTHING = 0.01

# Weight names higher: they identify the product, whereas descriptions share most of their words.
NAME_WEIGHT = 3


def product_category_model(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a category for each product feed line, using the catalogue as training data.

    A merge never updates a category, so miscategorized products are best caught before loading.
    The model is naive Bayes on the distinct tokens of the full name and description, limited to
    categories that share a token with the line. It is a table of counts by token and category, so
    neither has a cardinality limit. A line with no known tokens falls back to the largest category.
    """
    token_arrays = [_words("product_name")] * NAME_WEIGHT + [
        _words("product_description")
    ]
    tokens = concat(*token_arrays).alias("words")
    training_df = read(spark, source, PRODUCTS).select("product_category", tokens)
    lines = read(spark, source, PRODUCT_FEED).select(
        "line_id", col("product_category").alias("given_category"), tokens
    )
    documents = (
        lines.select("words")
        .distinct()
        .withColumn("text", monotonically_increasing_id())
    )
    documents = materialize(documents)
    category_stats = materialize(
        training_df.groupBy("product_category").agg(
            count("*").alias("products"), F.sum(size("words")).alias("all_words")
        )
    )
    majority_class = F.max(struct("products", "product_category"))
    fallback = category_stats.agg(
        majority_class["product_category"],
        majority_class["products"] / F.sum("products"),
    )
    fallback_category, fallback_prior = fallback.first()

    predictions = documents.join(
        _predict_categories(documents, training_df, category_stats), "text"
    )
    return lines.join(predictions, "words", "left").select(
        "line_id",
        "given_category",
        coalesce("product_category", lit(fallback_category)).alias(
            "suggested_category"
        ),
        coalesce("confidence", lit(fallback_prior or 0.0)).alias("confidence"),
    )


def _predict_categories(
    documents: DataFrame, training_df: DataFrame, category_stats: DataFrame
) -> DataFrame:
    """Return the top category and its posterior probability per document with a known token."""

    def count_tokens(df: DataFrame, group_column: str, count_column: str) -> DataFrame:
        exploded = df.select(group_column, explode("words").alias("word"))
        return aggregate_by_key(
            exploded, [group_column, "word"], count("*").alias(count_column)
        )

    model = materialize(count_tokens(training_df, "product_category", "seen"))
    vocabulary = materialize(model.select("word").distinct())
    doc_tokens = count_tokens(documents, "text", "weight").join(
        vocabulary, "word", "left_semi"
    )
    doc_window = Window.partitionBy("text")
    doc_tokens = materialize(
        doc_tokens.withColumn("length", F.sum("weight").over(doc_window))
    )

    # Penalize every token as unseen, then add back a correction for those seen in the category.
    unseen_penalty = log(col("all_words") / SMOOTHING + vocabulary.count())
    seen_correction = F.sum(col("weight") * log1p(col("seen") / SMOOTHING)).alias(
        "earned"
    )
    log_score = log("products") + col("earned") - col("length") * unseen_penalty
    return (
        aggregate_by_key(
            tiled_join(doc_tokens, model, ["word"]),
            ["text", "length", "product_category"],
            seen_correction,
        )
        .join(category_stats, "product_category")
        .withColumn("score", F.round(log_score, 9))
        .withColumn("odds", exp(col("score") - F.max("score").over(doc_window)))
        .groupBy("text")
        .agg(
            F.max(struct("score", "product_category")).alias("best"),
            F.round(1 / F.sum("odds"), 9).alias("confidence"),
        )
        .select("text", "best.product_category", "confidence")
    )


def _words(column: str) -> Column:
    lowercased = lower(coalesce(column, lit("")))
    return array_distinct(regexp_extract_all(lowercased, lit(r"[\p{L}\p{N}]+"), 0))
