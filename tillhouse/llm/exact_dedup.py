"""Exact deduplication using bytewise comparison in Patricia tries.

A text's trie key is its length, hash and full content after whitespace is removed. The length and
hash only determine the partition, so a hash collision cannot merge different texts. Each batch
first pre-aggregates the copies of a text into one `part`, and only parts are shuffled: a text with
millions of duplicates is sent to its partition once per batch, without its list of ids.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    posexplode,
    size,
    substring,
)

from tillhouse.llm.batches import Batches, slice_by_bytes
from tillhouse.llm.corpus import (
    KEY_TYPE,
    select_rows_by_key,
    row_key,
    store,
    text_or_empty,
)
from tillhouse.llm.radix_trie import RadixTrie

_WHITE_SPACE = b" \t\n\v\f\r"
_HEADER_FORMAT = ">IQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_BYTES_PER_TERMINAL = 800
_PREAGGREGATE_BATCH_BYTES = 2**24


@dataclass
class _DuplicateGroup:
    """Per-text state at a terminal trie node: the best `rank` so far, row count and part ids."""

    rank: tuple
    copies: int = 0
    parts: list[int] = field(default_factory=list)


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = 2**24) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `key` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps the row with the most code points, breaking ties
    by smallest id with nulls last. Exactly one row is kept even among identical rows. Other
    columns are ignored, and empty input produces empty output.

    A task's trie spills its completed subtrees when it exceeds `trie_bytes`; a single text may
    exceed that limit.
    """
    texts = docs.select(
        row_key().alias("key"),
        F.length(text_or_empty()).alias("chars"),
        text_or_empty().cast("binary").alias("text"),
    )
    preaggregated = texts.mapInArrow(
        _preaggregate_duplicates,
        f"content binary, text_sha256 string, chars int, best {KEY_TYPE}, "
        f"members array<{KEY_TYPE}>",
    )
    parts = store(preaggregated.withColumn("part", monotonically_increasing_id()))
    part_results = (
        parts.select(
            "part", "content", "chars", "best", size("members").alias("copies")
        )
        .withColumn("head", substring("content", 1, _HEADER_BYTES))
        .repartition("head")
        .sortWithinPartitions("head")
        .mapInArrow(
            partial(_select_canonical_rows, trie_bytes),
            "part bigint, keep_id bigint, group_size bigint, owns boolean",
        )
    )
    members = parts.select("part", "text_sha256", "members").join(part_results, "part")
    return members.select("*", posexplode("members").alias("place", "key")).select(
        "key.doc_id",
        "keep_id",
        "group_size",
        (col("owns") & (col("place") == 0)).alias("kept"),
        "text_sha256",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `find_exact_duplicates` marks as kept, unchanged."""
    return select_rows_by_key(
        docs, store(find_exact_duplicates(docs).filter("kept").select("key"))
    )


def _build_rank_keys(chars: pa.Array, keys: pa.Array) -> list[tuple]:
    """Build per-row sort keys that put the canonical row first; the third element is `doc_id`."""
    columns = (chars, keys.field("doc_id"), keys.field("digest"))
    rows = zip(*(column.to_pylist() for column in columns))
    return [
        (-length, doc_id is None, doc_id, digest) for length, doc_id, digest in rows
    ]


def _build_trie_key(text: bytes) -> bytes:
    content = text.translate(None, _WHITE_SPACE)
    return (
        struct.pack(_HEADER_FORMAT, len(content), xxhash.xxh3_64_intdigest(content))
        + content
    )


def _preaggregate_duplicates(batches: Batches) -> Batches:
    """Emit one row per distinct text in each slice, with its `members` sorted best first."""
    for input_batch in batches:
        for batch in (
            input_batch[row_slice]
            for row_slice in slice_by_bytes(
                input_batch["text"], _PREAGGREGATE_BATCH_BYTES
            )
        ):
            trie = RadixTrie()
            texts = batch["text"]
            ranks = _build_rank_keys(batch["chars"], batch["key"])
            for row_index in sorted(range(len(batch)), key=ranks.__getitem__):
                trie.setdefault(_build_trie_key(texts[row_index].as_py()), []).append(
                    row_index
                )
            contents, groups = zip(*trie.spill())
            best_indices = [group[0] for group in groups]
            members = pa.array(groups)
            yield pa.record_batch(
                {
                    "content": pa.array(contents, pa.binary()),
                    "text_sha256": [
                        hashlib.sha256(c[_HEADER_BYTES:]).hexdigest() for c in contents
                    ],
                    "chars": batch["chars"].take(best_indices),
                    "best": batch["key"].take(best_indices),
                    "members": pa.ListArray.from_arrays(
                        members.offsets, batch["key"].take(members.values)
                    ),
                }
            )


def _select_canonical_rows(trie_bytes: int, batches: Batches) -> Batches:
    """Merge the parts of each duplicate group and select its canonical row.

    Parts arrive sorted by header, so all subtrees except the current header's are safe to spill.
    """
    trie = RadixTrie()
    for batch in batches:
        ranks = _build_rank_keys(batch["chars"], batch["best"])
        rows = zip(
            batch["content"],
            ranks,
            batch["part"].to_pylist(),
            batch["copies"].to_pylist(),
        )
        for content, rank, part_id, num_copies in rows:
            key = content.as_py()
            group = trie.setdefault(key, _DuplicateGroup((*rank, part_id)))
            group.rank = min(group.rank, (*rank, part_id))
            group.copies += num_copies
            group.parts.append(part_id)
            if (
                trie.keys > 1
                and trie.key_bytes + trie.keys * _BYTES_PER_TERMINAL > trie_bytes
            ):
                yield _build_result_batch(trie.spill(keep=key[:_HEADER_BYTES]))
    yield _build_result_batch(trie.spill())


def _build_result_batch(
    terminals: Iterable[tuple[bytes, _DuplicateGroup]],
) -> pa.RecordBatch:
    rows = [
        (part_id, group.rank[2], group.copies, part_id == group.rank[-1])
        for _, group in terminals
        for part_id in group.parts
    ]
    int_fields = [(name, pa.int64()) for name in ("part", "keep_id", "group_size")]
    results = pa.array(rows, pa.struct([*int_fields, ("owns", pa.bool_())]))
    return pa.RecordBatch.from_struct_array(results)
