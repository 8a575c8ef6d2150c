"""Key constraint checks that report violations without blocking writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    getbit,
    isnotnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    transform,
    when,
)

from tillhouse.operators.id_sets import build_id_bitmasks, with_membership_flag
from tillhouse.operators.joins import (
    fits_broadcast,
    is_broadcastable,
    select_join_keys,
    aggregate_by_key,
)
from tillhouse.operators.running import max_preceding, with_running_aggregates
from tillhouse.schema import TableSpec
from tillhouse.session import materialize


def find_key_violations(
    df: DataFrame, key: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return null or duplicate values of `key` with their `row_count`."""
    counts = df.groupBy(*partition_by, key).agg(count("*").alias("row_count"))
    return counts.filter((col("row_count") > 1) | col(key).isNull())


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, parent_spec: TableSpec
) -> DataFrame:
    """Return child rows whose non-null foreign key has no match in `parent_df`."""
    key = parent_spec.primary_key
    parent_keys = (
        parent_df if parent_spec.identity else select_join_keys(parent_df, key)
    )
    return child_df.filter(col(key).isNotNull()).join(parent_keys, key, "left_anti")


def with_orphan_flags(
    child_df: DataFrame, parents: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Add a `lacks_<parent>` column per parent that flags orphan rows (see `find_orphans`).

    Parent keys that can be broadcast, directly or as bitmasks of generated ids, need no extra scan.
    Any other parent requires a scan of `child_df` for its distinct foreign keys. Child rows are
    then joined to the unmatched keys, which are usually few, avoiding a shuffle per parent.
    """
    flagged = child_df
    for parent_spec, parent_df in parents.items():
        key = parent_spec.primary_key
        flag_column = f"lacks_{parent_spec.name}"
        if is_broadcastable(parent_df.select(key)):
            parent_keys = (
                parent_df.select(key)
                if parent_spec.identity
                else aggregate_by_key(parent_df, key)
            )
            lookup = parent_keys.withColumn(flag_column, lit(False))
            default_flag = col(key).isNotNull()
        elif (
            parent_spec.identity
            and (masks := build_id_bitmasks(parent_df, key)) is not None
        ):
            flagged = with_membership_flag(flagged, masks, key, "_known")
            flagged = flagged.withColumn(
                flag_column, isnotnull(key) & ~col("_known")
            ).drop("_known")
            continue
        else:
            orphan_keys = materialize(
                find_orphans(child_df.select(key).distinct(), parent_df, parent_spec)
            )
            orphan_keys = (
                broadcast(orphan_keys) if fits_broadcast(orphan_keys) else orphan_keys
            )
            lookup = orphan_keys.withColumn(flag_column, lit(True))
            default_flag = lit(False)
        flagged = flagged.join(lookup, key, "left").withColumn(
            flag_column, coalesce(flag_column, default_flag)
        )
    return flagged


def find_id_gaps(
    df: DataFrame, id_column: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return the missing id ranges between the minimum and maximum id as `gap_start` and `gap_end`.

    Ids are packed into 64-bit masks before any shuffle, and only the masks are sorted.
    """
    blocks = materialize(
        df.groupBy(*partition_by, shiftright(id_column, 6).alias("block")).agg(
            bit_or(expr(f"shiftleft(1L, CAST(`{id_column}` & 63 AS int))")).alias(
                "mask"
            ),
            F.max(id_column).alias("last_id"),
        )
    )
    mask, base_id = col("mask"), col("block") * 64
    set_bits = F.filter(sequence(lit(0), lit(63)), lambda bit: getbit(mask, bit) == 1)
    # In a full block, only the first id can follow a gap.
    ids = when(mask == -1, array(base_id)).otherwise(
        transform(set_bits, lambda bit: base_id + bit)
    )
    previous_id = coalesce(get("ids", col("index") - 1), "id_before_block")
    return (
        with_running_aggregates(
            blocks, ["block"], partition_by, id_before_block=max_preceding("last_id")
        )
        .withColumn("ids", ids)
        .select("*", posexplode("ids").alias("index", "present"))
        .filter(previous_id + 1 < col("present"))
        .select(
            *partition_by,
            (previous_id + 1).alias("gap_start"),
            (col("present") - 1).alias("gap_end"),
        )
    )
