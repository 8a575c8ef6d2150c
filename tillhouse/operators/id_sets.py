"""Filter rows by a large set of integer ids, usually without shuffling the rows.

Generated ids are dense, so even hundreds of millions of them can be broadcast as bitmasks. Id sets
that are too large or too sparse fall back to a regular join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    shiftright,
    when,
)

from tillhouse.operators.joins import get_broadcast_budget_bytes, is_broadcastable
from tillhouse.session import materialize

# Hash table footprint of one block, which stores 512 ids in eight 64-bit words.
_BLOCK_BYTES = 112


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is in `ids`, equivalent to a left semi join."""
    return _filter_by_membership(df, ids.select(key), key, keep_listed=True)


def anti_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is null or not in `ids`, equivalent to a left anti join."""
    return _filter_by_membership(df, ids.select(key), key, keep_listed=False)


def build_id_bitmasks(ids: DataFrame, key: str) -> DataFrame | None:
    """Encode `ids` as bitmasks for `with_membership_flag`, or return None if too large to broadcast."""
    if (budget_bytes := get_broadcast_budget_bytes(ids)) <= 0:
        return None
    block, word, bit = _bit_position(key)
    words = array(*(bit_or(when(word == n, bit).otherwise(0)) for n in range(8)))
    masks = materialize(ids.groupBy(block).agg(words.alias("_words")))
    return masks if masks.count() * _BLOCK_BYTES <= budget_bytes else None


def with_membership_flag(
    df: DataFrame, masks: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add `flag_column`, indicating whether `key` is in `masks`. It is false for null keys."""
    block, word, bit = _bit_position(key)
    return (
        df.select("*", block)
        .join(broadcast(masks), "_block", "left")
        .withColumn(
            flag_column, coalesce(get("_words", word).bitwiseAND(bit) != 0, lit(False))
        )
        .drop("_block", "_words")
    )


def _filter_by_membership(
    df: DataFrame, ids: DataFrame, key: str, keep_listed: bool
) -> DataFrame:
    joined = df.join(ids, key, "left_semi" if keep_listed else "left_anti")
    if is_broadcastable(ids) or (masks := build_id_bitmasks(ids, key)) is None:
        return joined
    flagged = with_membership_flag(df, masks, key, "_listed")
    return flagged.filter(col("_listed") == keep_listed).select(joined.columns)


def _bit_position(key: str) -> tuple[Column, Column, Column]:
    """Return an id's block index, word index within the block and bitmask within the word."""
    word = expr(f"int((`{key}` >> 6) & 7)")
    bit = expr(f"shiftleft(1L, int(`{key}` & 63))")
    return shiftright(key, 9).alias("_block"), word, bit
