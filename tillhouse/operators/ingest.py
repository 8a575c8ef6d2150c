"""Parse raw feed text into typed rows and enforce table constraints on writes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    when,
)

from tillhouse.functions.parsing import get_validation_error, parse_field
from tillhouse.schema import FeedSpec, Field, TableSpec


def validate_no_identity_column(columns: Iterable[str], table: TableSpec) -> None:
    """Raise if a caller tries to supply the table's identity column."""
    if table.identity and table.primary_key in (column.lower() for column in columns):
        raise ValueError(
            f"{table.name}.{table.primary_key} is generated and cannot be supplied"
        )


def validate_known_columns(columns: Iterable[str], table: TableSpec) -> None:
    """Raise if any column is not in the table's schema."""
    if unknown := sorted(
        column for column in columns if column.lower() not in table.columns
    ):
        raise ValueError(f"{table.name} has no column {', '.join(unknown)}")


def with_derived_columns(raw_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add the feed's derived columns."""
    return raw_df.select(
        "*", *(derive().alias(name) for name, derive in feed.derived.items())
    )


def try_cast_lines(raw_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Cast each raw row to the target schema without failing on invalid values.

    Keeps the raw columns and adds `typed`, a struct of the target columns with invalid values
    set to null; a `faulty` flag; and `faults`, an array of (column_name, fault, raw_value) in
    column order that is null for a valid row.
    """
    validate_no_identity_column(raw_df.columns, feed.target)
    # A derived value is null only if its input is null, which is already reported.
    fields = [
        replace(f, required=False) if f.name in feed.derived else f
        for f in feed.target.supplied_fields
    ]
    values = {
        f.name: col(f.name) if f.name in feed.typed else parse_field(col(f.name), f)
        for f in fields
    }
    errors = {
        f.name: get_validation_error(col(f.name), values[f.name], f) for f in fields
    }
    error_details = [
        when(
            error.isNotNull(),
            struct(
                lit(name).alias("column_name"),
                error.alias("fault"),
                col(name).cast("string").alias("raw_value"),
            ),
        )
        for name, error in errors.items()
    ]
    has_errors = coalesce(*errors.values()).isNotNull()
    return with_derived_columns(raw_df, feed).select(
        *raw_df.columns,
        struct(*(value.alias(name) for name, value in values.items())).alias("typed"),
        has_errors.alias("faulty"),
        when(has_errors, array_compact(array(*error_details))).alias("faults"),
    )


def cast_or_fail(value: Column, field: Field) -> Column:
    """Cast `value` to the field's type using feed parsing rules; invalid values fail the job."""
    text = value.cast("string")
    parsed = parse_field(text, field)
    error = get_validation_error(text, parsed, field)
    raise_expr = raise_error(concat(lit(f"Cannot store {field.name}: "), error))
    return when(error.isNull(), parsed).otherwise(raise_expr)


def build_checked_assignments(
    assignments: Mapping[str, Column], table: TableSpec
) -> dict[str, Column]:
    """Wrap each update assignment so it fails on a value that is invalid for its column."""
    validate_known_columns(assignments, table)
    validate_no_identity_column(assignments, table)
    fields = {field.name: field for field in table.fields}
    return {
        c: cast_or_fail(value, fields[c.lower()]) for c, value in assignments.items()
    }


def conform_to_schema(df: DataFrame, table: TableSpec) -> DataFrame:
    """Select and cast columns by name in schema order; a null required column fails the job."""
    select_exprs = []
    for field in table.fields:
        expr = f"CAST(`{field.name}` AS {field.data_type})"
        if field.required:
            expr = (
                f"coalesce({expr}, raise_error('Cannot store {field.name}: missing'))"
            )
        select_exprs.append(f"{expr} AS `{field.name}`")
    return df.selectExpr(*select_exprs)
