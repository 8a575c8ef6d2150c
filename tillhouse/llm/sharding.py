"""Size-balanced sharding with histogram sort: compute the range boundaries, then shuffle once."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, get, octet_length, row_number, xxhash64

from tillhouse.llm.corpus import unique_column_name, text_or_empty
from tillhouse.llm.histogram_sort import (
    MAX_RANGES,
    ByteHistogram,
    array_literal,
    sort_key,
    with_range_id,
)

ROW_OVERHEAD_BYTES = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column] | None = None,
    tolerance: float = 0.005,
    task_bytes: int = 2**26,
) -> DataFrame:
    """Add `size`, `shard` and `slot` (the consecutive row index within the shard) to `docs`.

    A row's size is the UTF-8 byte length of its text (0 if null) plus ROW_OVERHEAD_BYTES. Shards
    are contiguous ranges over the integer columns in `order_by`. The default order is text hash,
    then ID, which randomizes the corpus and colocates identical texts unless balancing requires
    splitting them.

    Each boundary is within `tolerance` (a fraction of the shard size) of its ideal position, unless
    a very long text or rows tied on `order_by` span it, in which case shards may be skewed or
    empty. Tied rows get consecutive slots, and nulls sort first. Shards larger than `task_bytes`
    are sorted by multiple tasks. Existing `size`, `shard` and `slot` columns are overwritten. Empty
    input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    keyed_docs = docs.withColumns(
        {
            key_col: sort_key(
                *(order_by or (xxhash64(text_or_empty()), col("doc_id")))
            ),
            "size": octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES,
        }
    )
    histogram = ByteHistogram(keyed_docs, col(key_col), col("size"))
    partitions_per_shard = max(
        1,
        min(
            math.ceil(histogram.total / num_shards / task_bytes),
            MAX_RANGES // num_shards,
        ),
    )
    splitters = histogram.splitters(num_shards * partitions_per_shard, tolerance)

    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - row_offsets[index - index % partitions_per_shard]
        for index, offset in enumerate(row_offsets)
    ]
    first_slot = get(array_literal(first_slots).cast("array<bigint>"), partition_col)
    row_index = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col)) - 1
    )
    return (
        with_range_id(
            keyed_docs, key_col, [splitter.key for splitter in splitters], partition_col
        )
        .repartitionById(num_shards * partitions_per_shard, partition_col)
        .withColumns(
            {
                "shard": (col(partition_col) / partitions_per_shard).cast("int"),
                "slot": first_slot + row_index,
            }
        )
        .drop(key_col, partition_col)
    )


def write_shards(
    docs: DataFrame, path: str, num_shards: int, **options: object
) -> None:
    """Shard `docs` and write Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded = assign_shards(docs, num_shards, **options).sortWithinPartitions(
        "shard", "slot"
    )
    sharded.write.partitionBy("shard").parquet(path)
