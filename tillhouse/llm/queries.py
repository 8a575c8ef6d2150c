"""Queries that run each operator on a full table in a folder, reducing large outputs to digests."""

from __future__ import annotations

import hashlib
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, regexp_replace, sha2, trim

from tillhouse.llm.bpe import BroadcastVocabulary, encode_texts, iter_id_slices
from tillhouse.llm.compression_classifier import train_classifier, with_quality_score
from tillhouse.llm.corpus import (
    WHITESPACE_CHARS,
    apply_arrow_udf,
    read_table,
    text_or_empty,
)
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.jaccard_join import jaccard_join
from tillhouse.llm.language_id import train_language_filter, with_language
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_rules import evaluate_quality
from tillhouse.llm.sharding import assign_shards
from tillhouse.llm.substring_dedup import remove_repeated_spans
from tillhouse.llm.tokenization import get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def assign_fold(num_folds: int) -> Column:
    """Assign each document a fold for held-out evaluation by hashing its ID."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quality labels, excluding the 25% holdout set."""
    return read_table(spark, folder, "labels").filter(assign_fold(4) != 2)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the weighted quality rules."""
    return evaluate_quality(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_probability",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token sequences."""
    return with_piece_checksums(
        pack(read_table(spark, folder, "documents"), tokenizer_dir)
    ).drop("ids")


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` using the byte-level tokenizer in `tokenizer_dir`."""
    return pack_documents(
        docs, get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT
    )


def with_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC32 checksum of each piece's token IDs and make `ids` the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated quality score, holding out 25% of labels from training."""
    docs = read_table(spark, folder, "documents")
    scored = with_quality_score(
        docs, train_classifier(docs, read_training_labels(spark, folder))
    )
    return scored.select(
        "doc_id", assign_fold(4).eqNullSafe(2).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", assign_fold(5).eqNullSafe(0)
    )
    predictions = with_language(
        docs, train_language_filter(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    path = get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = encode_texts(read_table(spark, folder, "documents"), path)
    # Compute digests in the tokenization task so the token IDs avoid a round trip through the JVM.
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    digests = apply_arrow_udf(
        partial(_digest_tokens, BroadcastVocabulary(spark, path)), schema, "ids"
    )
    return encoded.select("doc_id", digests.alias("digests")).select(
        "doc_id", "digests.*"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class and links (5-word shingles, Jaccard >= 0.8)."""
    return jaccard_join(read_table(spark, folder, "documents")).drop("key")


def repeat_free_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word spans and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_spans(read_table(spark, folder, "documents"))
    normalized_text = regexp_replace(
        text_or_empty(), rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalized_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicate_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical copy, ignoring whitespace differences in the text."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop("key")


def shard_assignments(
    spark: SparkSession, folder: str, num_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by byte size."""
    checksum = crc32(text_or_empty().cast("binary"))
    docs = read_table(spark, folder, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, num_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _digest_tokens(pieces: BroadcastVocabulary, encoded: pa.Array) -> pa.Array:
    def sha256(texts: pa.Array) -> list[str]:
        return [hashlib.sha256(text.as_buffer()).hexdigest() for text in texts]

    id_digests, text_digests = [], []
    for ids in iter_id_slices(encoded):
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        id_strings = pa.ListArray.from_arrays(offsets, ids.flatten().cast(pa.string()))
        id_digests += sha256(pc.binary_join(id_strings, " "))
        text_digests += sha256(pieces.decode(ids))
    return pa.StructArray.from_arrays(
        [encoded.value_lengths().cast(pa.int64()), id_digests, text_digests],
        ["n_tokens", "ids_sha256", "decoded_sha256"],
    )
