"""Date expressions independent of the session time zone. POS timestamps have no time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    floor,
    lit,
    month,
    months_between,
    to_date,
    trunc,
    year,
)

UNDATED = "undated"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal; a date is treated as midnight at the start of that day."""
    return lit(value.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class Period:
    """The half-open time interval [`since`, `before`). Either end may be unbounded."""

    since: date | datetime | None = None
    before: date | datetime | None = None

    @classmethod
    def through(cls, end_date: date) -> Period:
        """Return the period up to and including `end_date`, with no lower bound."""
        return cls(before=end_date + timedelta(days=1))

    def holds(self, timestamp_col: str) -> Column:
        """Return a filter for timestamps in the period that supports Parquet predicate pushdown."""
        predicate = col(timestamp_col).isNotNull()
        if self.since:
            predicate &= col(timestamp_col) >= timestamp_literal(self.since)
        if self.before:
            predicate &= col(timestamp_col) < timestamp_literal(self.before)
        return predicate

    def may_hold_month(self, partition_col: str) -> Column:
        """Return a filter for `month_label`-prefixed partitions that may overlap the period."""
        partition_value = col(partition_col)
        predicate = partition_value < UNDATED
        if self.since:
            predicate &= partition_value >= self.since.isoformat()[:7]
        if self.before:
            inclusive_end = datetime.fromisoformat(self.before.isoformat()) - timedelta(
                microseconds=1
            )
            predicate &= partition_value < f"{inclusive_end.isoformat()[:7]}~"
        # Never prune years outside 0000-9999: they start with a sign and do not sort chronologically.
        return predicate | (partition_value < "0")


def month_start(timestamp_col: str | Column) -> Column:
    """Truncate a timestamp to the first day of its month, for use as a cheap grouping key."""
    return trunc(to_date(timestamp_col), "month")


def month_label(timestamp_col: str | Column) -> Column:
    """Format a timestamp as 'yyyy-MM', or 'undated' if it is null."""
    return coalesce(date_format(to_date(timestamp_col), "yyyy-MM"), lit(UNDATED))


def year_and_month(date_col: str | Column) -> list[Column]:
    """Return the `year` and `month_of_sale` key columns used by monthly reports."""
    return [year(date_col).alias("year"), month(date_col).alias("month_of_sale")]


def age_in_years(birth_date: str | Column, as_of: str | Column) -> Column:
    """Return age in whole years; in non-leap years a 29 February birthday falls on 28 February."""
    return floor(months_between(as_of, birth_date) / 12)
