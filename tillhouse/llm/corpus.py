"""Shared DataFrame helpers for column expressions, row keys and materializing results."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tillhouse.session import new_scratch_path

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def extract_words(text: Column) -> Column:
    """Split text into an array of words without normalizing them."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> Column:
    """Build a document join key that works even if the id is null or shared with another text."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("digest"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs`, with all of its columns, for each `key` in `keys_df`."""
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, row_key())
    matched_df = keyed_df.join(
        keys_df.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    return matched_df.dropDuplicates([key_col]).drop(key_col)


def apply_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: str | Column
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF."""
    return arrow_udf(lambda *arrays: func(*arrays), return_type)(*columns)


def evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression so that a downstream filter does not re-evaluate it."""
    return explode(array(column))


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in the shared scratch directory and clean up its shuffle files.

    The result survives executor loss. Cleaning up immediately limits a pipeline's shuffle disk
    usage to that of its largest step.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
