"""Numeric expressions for reports.

Monetary values are summed and rounded as decimals, so totals do not depend on how rows are
partitioned. They are cast to double only for division and output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide


def as_double(name: str) -> Column:
    """Cast a column to double for output, keeping its name."""
    return col(name).cast("double").alias(name)


def or_zero(name: str) -> Column:
    """Replace nulls in a column with 0, keeping its name."""
    return coalesce(name, lit(0)).alias(name)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide in double precision, returning null where the denominator is 0."""
    dividend, divisor = (
        col(x) if isinstance(x, str) else x for x in (numerator, denominator)
    )
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def growth_rate(current: Column, previous: Column) -> Column:
    """Divide the change, rounded to whole pounds (half away from zero), by the previous total."""
    return safe_divide(F.round(current - previous), previous)
