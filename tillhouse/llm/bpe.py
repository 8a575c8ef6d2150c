"""BPE encoding and decoding implemented as joins.

Encoding splits the texts into words, encodes each distinct word in the corpus once, and joins that
lookup table back to the words. The most frequent words, a bounded set that includes every hot key,
use a broadcast join and are stored with their document as compressed frequency ranks. Only rare
words go through a shuffle join, and their token ids are merged back in by position. Decoding joins
the ids to the vocabulary, which is also bounded.

Both broadcast joins are vectorized lookups inside the tasks. Exploding to one Spark row per word
or id would make reassembling the documents take several times as long as all other steps combined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    log2,
    octet_length,
    posexplode,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    list_lengths,
    lengths_to_offsets,
    lookup_indices,
    get_run_offsets,
    slice_by_bytes,
    split_words,
)
from tillhouse.llm.corpus import (
    apply_arrow_udf,
    row_key,
    store,
    text_or_empty,
    extract_words,
)
from tillhouse.llm.tokenization import encode_batch, load_tokenizer

MAX_COMMON_WORD_BYTES = 32

_RARE_WORD_RANK = 0
_LEVELS_PER_DOUBLING = 8
_JOIN_BATCH_BYTES = 2**22
_JOIN_BATCH_IDS = 2**18


def encode_texts(
    docs: DataFrame, tokenizer_path: str, common_words: int = 1_000_000
) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each row of `docs`.

    The tokenizer must discard whitespace so that each word is encoded independently. No special
    tokens are added. At most `common_words` words of up to MAX_COMMON_WORD_BYTES are broadcast,
    which affects only performance. Null, empty or blank text produces no tokens. Duplicate rows and
    rows with a null `doc_id` are encoded normally, other columns are ignored, and empty input
    produces empty output.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    word_table = store(build_word_table(texts, tokenizer_path))
    is_common = _build_common_word_filter(word_table, common_words)
    common_table = (
        word_table.filter(is_common).toArrow().sort_by([("count", "descending")])
    )
    broadcast = docs.sparkSession.sparkContext.broadcast
    words_bc, ids_bc = (
        broadcast(common_table[column].combine_chunks()) for column in ("word", "ids")
    )

    rare_words = apply_arrow_udf(
        partial(_extract_rare_words, words_bc), "array<string>", "text"
    )
    rare_words_df = texts.select(
        "key", posexplode(rare_words).alias("position", "word")
    )
    rare_ids_df = store(
        rare_words_df.join(word_table.filter(~is_common), "word").select(
            "key", "position", "ids"
        )
    )
    sorted_by_position = sort_array(collect_set(struct("position", "ids")))
    doc_rare_ids_df = store(
        rare_ids_df.groupBy("key").agg(sorted_by_position["ids"].alias("rare"))
    )

    packed_ranks = apply_arrow_udf(partial(_pack_ranks, words_bc), "binary", "text")
    packed_df = texts.select("key", packed_ranks.alias("ranks")).join(
        doc_rare_ids_df, "key", "left"
    )
    token_ids = apply_arrow_udf(
        partial(_assemble_token_ids, ids_bc), "array<int>", "ranks", "rare"
    )
    return packed_df.select("key.doc_id", token_ids.alias("ids"))


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Replace the `ids` column with the decoded `text`.

    Special tokens are kept, and null or unknown ids are skipped. A null or empty array decodes to
    an empty string. An existing `text` column is overwritten, and all other columns are preserved.
    """
    vocabulary = BroadcastVocabulary(encoded_df.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(vocabulary.decode, iter_id_slices(ids)))

    text = apply_arrow_udf(decode, "string", col("ids").cast("array<int>"))
    return encoded_df.withColumn("text", text).drop("ids")


class BroadcastVocabulary:
    """A tokenizer's id-to-token lookup table, broadcast for decoding on executors."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        tokenizer = load_tokenizer(tokenizer_path)
        tokens, ids = zip(*tokenizer.get_vocab().items())
        self._table = spark.sparkContext.broadcast(
            (pa.array(ids, pa.int32()), pa.array(tokens))
        )
        self._decoder = tokenizer.decoder

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocab_ids, vocab_tokens = self._table.value
        matches = pc.index_in(id_lists.flatten(), value_set=vocab_ids)
        match_offsets = lengths_to_offsets(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = match_offsets[lengths_to_offsets(list_lengths(id_lists))]
        tokens = pa.ListArray.from_arrays(
            offsets, vocab_tokens.take(matches.drop_null())
        )
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(map(self._decoder.decode, tokens.to_pylist()), pa.string())


def iter_id_slices(id_lists: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of `id_lists` that are small enough to decode at once."""
    start_offsets = lengths_to_offsets(list_lengths(id_lists))[:-1]
    for start, end in pairwise(get_run_offsets(start_offsets // _JOIN_BATCH_IDS)):
        yield id_lists[start:end]


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct `word` in the corpus with its `count` and token `ids`."""
    tokenizer = load_tokenizer(tokenizer_path)
    if not _encodes_word_by_word(tokenizer):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so its words cannot be looked up"
        )
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ids = apply_arrow_udf(
        lambda words: encode_batch(tokenizer_bc.value, words), "array<int>", "word"
    )
    words_df = docs.select(explode(extract_words(col("text"))).alias("word"))
    return words_df.groupBy("word").count().withColumn("ids", ids)


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    sample_text = " One  two,\tthree\r\n4\v5.\fsix "
    return encode(sample_text) == [
        token for word in sample_text.split() for token in encode(word)
    ]


def _build_common_word_filter(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate that matches at most `limit` short words above a frequency cutoff."""
    is_short = octet_length("word") <= MAX_COMMON_WORD_BYTES
    frequency_level = floor(log2("count") * _LEVELS_PER_DOUBLING)
    for level, num_words in sorted(
        word_table.filter(is_short).groupBy(frequency_level).count().collect(),
        reverse=True,
    ):
        limit -= num_words
        if limit < 0:
            return is_short & (frequency_level > level)
    return is_short


def _join_common_words(
    common_words: Broadcast, texts: pa.Array
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the words, their 1-based ranks (0 if rare) and the text offsets for each slice."""
    for row_slice in slice_by_bytes(texts, _JOIN_BATCH_BYTES):
        words, counts = split_words(texts[row_slice])
        encoded = words.dictionary_encode()
        ranks = (lookup_indices(common_words.value, encoded.dictionary) + 1).astype(
            "<i4"
        )
        yield words, ranks[encoded.indices.to_numpy()], lengths_to_offsets(counts)


def _extract_rare_words(common_words: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        pa.ListArray.from_arrays(
            lengths_to_offsets(ranks == _RARE_WORD_RANK)[offsets],
            words.filter(ranks == _RARE_WORD_RANK),
        )
        for words, ranks, offsets in _join_common_words(common_words, texts)
    )


def _pack_ranks(common_words: Broadcast, texts: pa.Array) -> pa.Array:
    """Compress the word ranks of each text.

    Most ranks are small, so they compress well once their bytes are grouped by significance.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [
        compress(ranks[start:end].view(np.uint8).reshape(-1, 4).T.tobytes())
        for _, ranks, offsets in _join_common_words(common_words, texts)
        for start, end in pairwise(offsets)
    ]
    return pa.array(packed, pa.binary())


def _assemble_token_ids(
    common_ids: Broadcast, outlines: pa.Array, gaps: pa.Array
) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    common_word_ids = common_ids.value
    chunks = []
    for row_slice in slice_by_bytes(outlines):
        byte_planes = [
            np.frombuffer(decompress(packed.as_py()), np.uint8)
            for packed in outlines[row_slice]
        ]
        ranks = np.concatenate([plane.reshape(4, -1) for plane in byte_planes], axis=1)
        ranks = ranks.T.ravel().view("<i4")
        offsets = lengths_to_offsets([len(plane) // 4 for plane in byte_planes])

        rare_word_ids = gaps[row_slice].flatten().cast(common_word_ids.type)
        ranks[ranks == _RARE_WORD_RANK] = (
            len(common_word_ids) + 1 + np.arange(len(rare_word_ids))
        )
        ids_per_word = pa.concat_arrays([common_word_ids, rare_word_ids]).take(
            ranks - 1
        )
        chunks.append(
            pa.ListArray.from_arrays(
                ids_per_word.offsets.take(offsets), ids_per_word.values
            )
        )
    return pa.concat_arrays(chunks)
