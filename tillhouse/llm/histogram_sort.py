"""Compute splitters that range-partition a table into equal byte sizes without shuffling its rows.

In each pass, every partition computes exact byte counts between candidate boundaries (probes), and
the counts are summed. If no boundary is within tolerance of a target, the bin containing it is
subdivided (Kalé and Krishnan, "A comparison based parallel sorting algorithm"). No sampling is
used, so the splitters depend only on the data and not on the input partitioning.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    lpad,
    split,
    when,
)

from tillhouse.llm.corpus import store

# Limit how much each pass collects to the driver. Beyond MAX_RANGES, callers use larger ranges.
MAX_RANGES = 2**15
_MAX_PROBES = 2**16
_PROBES_PER_TARGET = 256
_INT64_MIN = -(2**63)


class Splitter(NamedTuple):
    """A range boundary: the range starts at `key` and is preceded by `rows_below` rows."""

    key: str
    rows_below: int


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two probes, including their minimum and maximum key."""

    low: str
    high: str
    bytes_below: int
    rows_below: int
    size: int
    rows: int

    def edges(self) -> list[tuple[int, Splitter]]:
        """Return the bin's lower and upper boundaries as (cumulative bytes, splitter) pairs."""
        return [
            (self.bytes_below, Splitter(self.low, self.rows_below)),
            (
                self.bytes_below + self.size,
                Splitter(self.high + "0", self.rows_below + self.rows),
            ),
        ]

    def probes(self, num_bins: int) -> list[str]:
        low = int(self.low, 16)
        width = int(self.high, 16) + 1 - int(self.low, 16)
        inner_keys = (
            f"{low + width * i // num_bins:0{len(self.low)}X}"
            for i in range(1, num_bins)
        )
        return [*inner_keys, *(splitter.key for _, splitter in self.edges())]


def sort_key(*columns: Column) -> Column:
    """Encode integer columns as a single order-preserving hex string, with nulls first."""
    coalesced = (coalesce(column.cast("bigint"), lit(_INT64_MIN)) for column in columns)
    return concat(
        *(lpad(F.hex(value.bitwiseXOR(_INT64_MIN)), 16, "0") for value in coalesced)
    )


class ByteHistogram:
    """Distribution of a table's bytes over a `sort_key`. Every row must have a positive size."""

    def __init__(self, rows: DataFrame, key: Column, size: Column):
        self._entries = store(rows.select(key.alias("key"), size.alias("size")))
        self._whole = self._count([])
        self.total = sum(bin_.size for bin_ in self._whole)

    def splitters(self, num_ranges: int, tolerance: float) -> list[Splitter]:
        """Return the lower boundary of every range except the first.

        Each boundary is within `tolerance` of its target, as a fraction of the range size. Rows
        with the same key cannot be split, so if they span a target, the nearest edge is used.
        """
        if not 0 < num_ranges <= MAX_RANGES:
            raise ValueError(f"There must be between 1 and {MAX_RANGES} ranges")
        max_error = tolerance * self.total / num_ranges
        targets = (
            [self.total * i / num_ranges for i in range(1, num_ranges)]
            if self.total
            else []
        )
        bins, resolved = self._whole, []
        while True:
            pending_targets, pending_bins = [], Counter()
            for target in targets:
                bin_ = bins[bisect_right(bins, target, key=lambda b: b.bytes_below) - 1]
                error, nearest = min(
                    (abs(offset - target), edge) for offset, edge in bin_.edges()
                )
                if error <= max_error or bin_.low == bin_.high:
                    resolved.append(nearest)
                else:
                    pending_targets.append(target)
                    pending_bins[bin_] += 1
            if not pending_targets:
                return sorted(resolved)
            targets = pending_targets
            per_target = min(_PROBES_PER_TARGET, _MAX_PROBES // len(targets))
            probes = {
                key
                for bin_, n in pending_bins.items()
                for key in bin_.probes(n * per_target)
            }
            bins = self._count(sorted(probes))

    def _count(self, probes: list[str]) -> list[_HistogramBin]:
        bin_stats = (
            with_range_id(self._entries, "key", probes, "cell")
            .groupBy("cell")
            .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
        )
        bins, bytes_below, rows_below = [], 0, 0
        for _, low, high, size, rows in sorted(bin_stats.collect()):
            bins.append(_HistogramBin(low, high, bytes_below, rows_below, size, rows))
            bytes_below += size
            rows_below += rows
        return bins


def with_range_id(
    rows: DataFrame, key: str, boundaries: Sequence[str], output_col: str
) -> DataFrame:
    """Add a column with the number of ascending `boundaries` <= `key`, using binary search."""
    rows = rows.withColumn(output_col, lit(0))
    for level in reversed(range(len(boundaries).bit_length())):
        pivot = get(
            array_literal(boundaries[2**level - 1 :: 2 ** (level + 1)]), output_col
        )
        next_bit = when(pivot <= col(key), 1).otherwise(0)
        rows = rows.withColumn(output_col, col(output_col) * 2 + next_bit)
    return rows


def array_literal(values: Sequence[object]) -> Column:
    """Build a large string array from a single literal, which is much faster than one per value."""
    return split(lit(",".join(map(str, values))), ",")
