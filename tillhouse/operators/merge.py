"""MERGE and UPDATE as DataFrame transformations that return the table's new contents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tillhouse.operators.joins import (
    is_broadcastable,
    select_join_keys,
    aggregate_by_key,
    union_by_name,
)


def source_column(column: str) -> Column:
    """Reference `column` of the matching source row in a merge assignment."""
    return col("_incoming")[column]


def overwrite_assignments(*columns: str) -> dict[str, Column]:
    """Build assignments that overwrite target values with source values, including nulls."""
    return {column: source_column(column) for column in columns}


def increment_assignments(*columns: str) -> dict[str, Column]:
    """Build assignments that add source values to target values."""
    return {column: col(column) + source_column(column) for column in columns}


def update(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply `assignments` where `condition` is true, evaluating each on the pre-update values."""
    return df.withColumns(
        {c: when(condition, value).otherwise(df[c]) for c, value in assignments.items()}
    )


def update_matched(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Apply `assignments` to target rows that match a source row on `keys`. Null keys never match.

    As in SQL, the job fails if multiple source rows match one target row.
    """
    error_message = concat(lit("Several source rows match "), to_json(struct(*keys)))
    # Apply the check as a filter so that column pruning cannot remove it.
    cardinality_check = when(col("_matches") > 1, raise_error(error_message)).otherwise(
        True
    )
    return (
        _update_with_match_counts(target_df, source_df, keys, assignments)
        .filter(cardinality_check)
        .drop("_matches")
    )


def find_unmatched_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose keys are not in the target, including duplicates.

    A large target is first filtered to the source's keys, so a small source never shuffles it.
    """
    target_keys_df = target_df.select(*keys)
    if not is_broadcastable(target_keys_df):
        target_keys_df = aggregate_by_key(
            target_keys_df.join(
                select_join_keys(source_df, keys), list(keys), "left_semi"
            ),
            keys,
        )
    return source_df.join(target_keys_df, list(keys), "left_anti")


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Upsert: update matched target rows, keep the others, and insert all unmatched source rows.

    Uses a left join and an anti join instead of a full outer join, which Spark can neither
    broadcast for a small source nor split on a skewed key.
    """
    inserts_df = find_unmatched_rows(source_df, target_df, keys).select(
        target_df.columns
    )
    return update_matched(target_df, source_df, keys, assignments).unionByName(
        inserts_df
    )


def merge_with_match_counts(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Upsert like `merge`, but add the source match count as `_matches` for the caller to validate.

    The count is null for inserted rows. A count above 1 means the merge is ambiguous.
    """
    inserts_df = find_unmatched_rows(source_df, target_df, keys).select(
        target_df.columns
    )
    return union_by_name(
        _update_with_match_counts(target_df, source_df, keys, assignments), inserts_df
    )


def _update_with_match_counts(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
) -> DataFrame:
    changes_df = aggregate_by_key(
        source_df,
        keys,
        first(struct(*source_df.columns)).alias("_incoming"),
        count("*").alias("_matches"),
    )
    joined_df = target_df.join(changes_df, list(keys), "left").fillna(0, ["_matches"])
    return update(joined_df, col("_matches") > 0, assignments).select(
        *target_df.columns, "_matches"
    )
