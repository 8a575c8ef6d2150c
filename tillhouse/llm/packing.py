"""Pack documents into fixed-length training sequences, ordered by document ID.

Sequence boundaries are chosen by dynamic programming. Splitting at a document boundary is free,
splitting at a sentence boundary has a small penalty, splitting mid-sentence has a larger one, and
each padding token costs 1. A monotonic queue finds the best previous cut, so the runtime is linear
in the number of candidate cuts.

Documents are range-partitioned by ID into partitions of equal byte size, with a single shuffle of
the text. Each task streams its partition in independently packed blocks, so each block leaves at
most one partially filled sequence. Partitions and blocks depend only on the documents, which makes
the result deterministic.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    Batches,
    lengths_to_offsets,
    concat_ranges,
    get_run_offsets,
    rebatch_by_key,
)
from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.histogram_sort import (
    MAX_RANGES,
    ByteHistogram,
    sort_key,
    with_range_id,
)
from tillhouse.llm.tokenization import CachingEncoder, load_tokenizer

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
_SEQUENCE_BITS = 40
_BLOCKS_PER_RANGE = 12
_MIN_RANGES = 8


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalties for splitting a document, measured in padding tokens.

    A long sentence may be split every `truncation_step` tokens.
    """

    window: int = 2048
    sentence_penalty: int = 24
    truncation_penalty: int = 72
    truncation_step: int = 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    layout: PackingConfig = PackingConfig(),
    block_bytes: int = 2**22,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and return one row per document piece in a sequence.

    Each piece has a `doc_id`, a `start` and `length` within the document's `doc_tokens`, its token
    `ids` as little-endian 32-bit integers, and its `offset` in sequence `sequence_id`. Sequence IDs
    increase with document IDs but are not consecutive.

    Every token belongs to exactly one piece, regardless of text length. Null or empty text encodes
    to just `end_id`. Null document IDs sort first, and rows with duplicate IDs are all packed,
    ordered by text. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    tokenizer = load_tokenizer(tokenizer_path)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        text_or_empty().alias("text"),
        sort_key(col("doc_id")).alias("key"),
        (octet_length(text_or_empty()).cast("bigint") + 8).alias("size"),
    )
    histogram = ByteHistogram(texts, col("key"), col("size"))
    num_blocks = max(1, math.ceil(histogram.total / block_bytes))
    num_partitions = min(
        num_blocks,
        max(_MIN_RANGES, math.ceil(num_blocks / _BLOCKS_PER_RANGE)),
        MAX_RANGES,
    )
    boundaries = [
        splitter.key for splitter in histogram.splitters(num_partitions, tolerance=0.02)
    ]

    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, *_get_sentence_boundary_flags(tokenizer))
    )
    return (
        with_range_id(texts, "key", boundaries, "part")
        .drop("key")
        .repartitionById(num_partitions, "part")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_pack_range, tokenizer_broadcast, end_id, layout, block_bytes),
            _PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = PackingConfig.window
) -> DataFrame:
    """Return each sequence's `ids` padded to `window`, unpadded `length` and piece `offsets`."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("length"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(concatenated_ids, window * 4, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "length",
        col("pieces.offset").alias("offsets"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the cuts, from the first position to the last, that minimize padding plus penalties.

    `positions` must be ascending and at most `window` apart. Total padding is `window` times the
    sequence count minus the token count, so each sequence has a fixed cost of `window`, and the
    best previous cut is a sliding-window minimum.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for index in range(1, len(positions)):
        window_start = positions[index] - window
        while positions[queue[0]] < window_start:
            queue.popleft()
        predecessors[index] = best_index = queue[0]
        costs[index] = cost = costs[best_index] + window + penalties[index]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _get_sentence_boundary_flags(
    tokenizer: Tokenizer,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return three boolean masks indexed by token ID.

    They flag tokens that end in terminal punctuation, start with a space, and end in a newline or
    ideographic full stop, respectively.
    """
    tokens = [
        tokenizer.decode([token_id]) for token_id in range(tokenizer.get_vocab_size())
    ]
    unquoted = [token.rstrip("\"')]”’") for token in tokens]
    return (
        np.array([token.endswith((".", "!", "?", "…")) for token in unquoted]),
        np.array([token[:1] == " " for token in tokens]),
        np.array([token.endswith(("\n", "。")) for token in tokens]),
    )


def _iter_blocks(batches: Batches, block_bytes: int) -> Batches:
    def assign_block_ids() -> Batches:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + lengths_to_offsets(batch["size"].to_numpy())
            bytes_seen = offsets[-1]
            yield batch.append_column("block", pa.array(offsets[:-1] // block_bytes))

    for batch in rebatch_by_key(assign_block_ids(), ["block"]):
        for start, end in pairwise(get_run_offsets(batch["block"].to_numpy())):
            yield batch[start:end]


def _pack_range(
    shared: Broadcast,
    end_id: int,
    layout: PackingConfig,
    block_bytes: int,
    batches: Batches,
) -> Batches:
    tokenizer, ends_with_punct, starts_with_space, ends_with_break = shared.value
    encoder = CachingEncoder(tokenizer)
    num_sequences = 0
    for block in _iter_blocks(batches, block_bytes):
        ids, offsets = encoder.encode(block["text"])
        ends_sentence = ends_with_break[ids]
        ends_sentence[:-1] |= ends_with_punct[ids[:-1]] & starts_with_space[ids[1:]]

        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        sentence_ends = np.flatnonzero(np.insert(ends_sentence, offsets[1:], False)) + 1
        doc_offsets = offsets + np.arange(len(offsets))
        cuts = np.array(
            find_optimal_cuts(
                *_find_candidate_cuts(doc_offsets, sentence_ends, layout), layout.window
            )
        )

        first_sequence_id = (block["part"][0].as_py() << _SEQUENCE_BITS) + num_sequences
        yield _pieces(block["doc_id"], ids, doc_offsets, cuts, first_sequence_id)
        num_sequences += len(cuts) - 1


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_ends: np.ndarray, layout: PackingConfig
) -> tuple[list[int], list[int]]:
    penalties = np.full(doc_offsets[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = layout.sentence_penalty
    penalties[doc_offsets] = 0

    boundaries = np.flatnonzero(penalties >= 0)
    step = min(layout.truncation_step, layout.window)
    steps = (np.diff(boundaries) - 1) // step
    truncations = np.repeat(boundaries[:-1], steps) + step * concat_ranges(
        np.ones_like(steps), steps
    )
    penalties[truncations] = layout.truncation_penalty

    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_offsets = np.union1d(doc_offsets, cuts)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    buffers = [None, pa.py_buffer(piece_offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )
