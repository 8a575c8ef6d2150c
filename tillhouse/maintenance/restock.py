"""Upsert deliveries into the catalogue through the staging table: stage, merge, truncate.

A matched line overwrites the product's name and price and increments its stock; description,
category and colour are preserved. An unmatched line is inserted as a new product. Merging a
delivery twice would double-count stock, so every step uses the staging label as an idempotency key.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.loading.values import create_literal_df
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import (
    increment_assignments,
    merge_with_match_counts,
    overwrite_assignments,
)
from tillhouse.retail import CATALOGUE, DELIVERIES, PRODUCTS
from tillhouse.schema import Field, TableSpec
from tillhouse.sources import Source, Warehouse, read, seeded

logger = logging.getLogger(__name__)

OVERWRITTEN_COLUMNS = ("product_name", "product_price")
PRESERVED_COLUMNS = ("product_description", "product_category", "product_colour")

_METRIC_COLUMNS = ("rows_updated", "rows_inserted", "table_rows", "total_stock")

# One row per delivery attempt, with a checksum of its lines in `digest`. The outcome is 'merged',
# 'refused', or 'changed' if it was previously merged with different lines. Deliveries merged as
# one backlog all report the metrics of that merge.
RESTOCK_LOG = TableSpec(
    "restock_log",
    (
        Field("batch_no", "int"),
        Field("outcome"),
        Field("staged_lines", "bigint"),
        *(Field(name, "bigint", required=False) for name in _METRIC_COLUMNS),
        Field("digest", "bigint"),
    ),
)

# Quarantined lines from unmerged attempts, with the log revision that records each attempt.
RESTOCK_REJECTS = TableSpec(
    "new_products_rejects",
    (*DELIVERIES.fields, Field("outcome"), Field("attempt", "bigint")),
)

_BACKLOG = "backlog"


class Delivery(NamedTuple):
    """The batch number, line count and checksum of a delivery as received."""

    batch_no: int
    staged_lines: int
    digest: int


def aggregate_lines_by_code(lines: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Aggregate to one line per product code, equivalent to merging its lines in order.

    `first_line` and `last_line` hold the `order_by` values of the code's first and last lines.
    """
    sort_key = struct(*order_by).alias("place")
    return (
        lines.groupBy("product_code")
        .agg(
            F.min(struct(sort_key, *PRESERVED_COLUMNS)).alias("first"),
            F.max(struct(sort_key, *OVERWRITTEN_COLUMNS)).alias("last"),
            F.sum("product_quantity").alias("product_quantity"),
        )
        .select(
            "product_code",
            *(f"first.{column}" for column in PRESERVED_COLUMNS),
            *(f"last.{column}" for column in OVERWRITTEN_COLUMNS),
            "product_quantity",
            col("first.place").alias("first_line"),
            col("last.place").alias("last_line"),
        )
    )


def reconcile_product_codes(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare source and target row counts and quantities per code; flag duplicates in a batch."""
    target_totals = products.groupBy("product_code").agg(
        count("*").alias("stored_rows"),
        F.sum("product_quantity").alias("stored_quantity"),
    )
    source_totals = lines.groupBy("product_code").agg(
        count("*").alias("staged_lines"),
        F.sum("product_quantity").alias("staged_quantity"),
        (count("*") > count_distinct("batch_no")).alias("repeated_in_batch"),
    )
    return target_totals.join(source_totals, "product_code", "full").select(
        "product_code",
        when(col("stored_rows").isNull(), "source_only")
        .when(col("staged_lines").isNull(), "target_only")
        .otherwise("matched")
        .alias("side"),
        *map(
            or_zero,
            ("stored_rows", "staged_lines", "stored_quantity", "staged_quantity"),
        ),
        coalesce("repeated_in_batch", lit(False)).alias("repeated_in_batch"),
    )


class Restock:
    """The restock job for one warehouse. Safe to rerun after an interruption at any point."""

    def __init__(self, warehouse: Warehouse):
        self.catalogue = warehouse.table(CATALOGUE)
        self.staging = warehouse.table(DELIVERIES)
        self.log = warehouse.table(RESTOCK_LOG)
        self.rejects = warehouse.table(RESTOCK_REJECTS)

    def run(self, deliveries: DataFrame) -> None:
        """Merge pending deliveries one at a time, in ascending batch order.

        A delivery with multiple lines for an existing product code is ambiguous. It is rejected
        and quarantined until it is resent with different lines or `catch_up` aggregates them.
        """
        self.finish()
        for delivery in self.waiting(deliveries):
            self.stage(deliveries, delivery.batch_no)
            self.finish([delivery])

    def catch_up(self, deliveries: DataFrame) -> None:
        """Merge all pending or previously rejected deliveries, aggregating their lines by code."""
        self.finish()
        if self.rejects.revision():
            rejected = self.rejects.read().filter("outcome = 'refused'")
            latest_attempts = rejected.groupBy("batch_no").agg(
                F.max("attempt").alias("attempt")
            )
            not_resent = latest_attempts.join(
                deliveries.select("batch_no").distinct(), "batch_no", "anti"
            )
            deliveries = union_by_name(
                deliveries, rejected.join(not_resent, not_resent.columns)
            )
        if pending := self.waiting(deliveries, with_refused=True):
            batch_numbers = [delivery.batch_no for delivery in pending]
            self._fill_staging(
                deliveries.filter(col("batch_no").isin(batch_numbers)), _BACKLOG
            )
            self.finish(pending)

    def waiting(
        self, deliveries: DataFrame, with_refused: bool = False
    ) -> list[Delivery]:
        """Return pending deliveries in batch order, quarantining any changed since their merge."""
        entries = self.log.read().collect() if self.log.revision() else []
        merged = {entry.batch_no for entry in entries if entry.outcome == "merged"}
        attempted = {
            Delivery(entry.batch_no, entry.staged_lines, entry.digest)
            for entry in entries
        }
        received = _summarize_deliveries(deliveries)
        if changed := [
            d for d in received if d.batch_no in merged and d not in attempted
        ]:
            label = f"changed-{self.log.revision()}"
            self._record(deliveries, changed, {"outcome": "changed"}, label)
        return [
            d
            for d in received
            if d.batch_no not in merged and (with_refused or d not in attempted)
        ]

    def stage(self, deliveries: DataFrame, batch_no: int) -> None:
        """Load one delivery into the staging table, which must be empty."""
        self._fill_staging(
            deliveries.filter(col("batch_no") == batch_no), f"delivery-{batch_no}"
        )

    def merge_staged(self) -> dict[str, object]:
        """Upsert staged lines unless already merged or ambiguous; return outcome and metrics."""
        label = self._staged_label()
        staged = self.staging.read()
        if label.startswith(_BACKLOG):
            staged = aggregate_lines_by_code(staged, ["batch_no", "line_id"])
        assignments = overwrite_assignments(
            *OVERWRITTEN_COLUMNS
        ) | increment_assignments("product_quantity")
        merged = merge_with_match_counts(
            self.catalogue.before(label).withColumn("held", col("product_quantity")),
            staged.withColumn("held", lit(0)),
            ["product_code"],
            assignments,
        )
        totals = self._replace_unless_ambiguous(merged, label)
        if totals["ambiguous"]:
            outcome = "refused"
            metrics = (0, 0, totals["stored"], totals["held"])
        else:
            row_count = totals["stored"] + totals["new"]
            outcome = "merged"
            metrics = (totals["matched"], totals["new"], row_count, totals["stock"])
        return {"outcome": outcome, **dict(zip(_METRIC_COLUMNS, metrics))}

    def finish(self, staged: Sequence[Delivery] | None = None) -> None:
        """Merge and log any staged lines, including manually staged ones, then truncate staging."""
        if label := self._staged_label():
            lines = self.staging.read()
            self._record(
                lines,
                staged or _summarize_deliveries(lines),
                self.merge_staged(),
                label,
            )
            self.staging.truncate()
            if not self.staging.is_empty():
                raise RuntimeError(f"{self.staging.name} is not empty after the merge")

    def _fill_staging(self, lines: DataFrame, label_prefix: str) -> None:
        if self._staged_label():
            raise RuntimeError(f"{self.staging.name} holds lines that are not finished")
        self.staging.append(lines, f"{label_prefix}-{self.staging.revision()}")

    def _staged_label(self) -> str | None:
        """Return a stable label for the staged data, or None if staging is empty."""
        if label := self.staging.latest_label():
            return label
        return None if self.staging.is_empty() else f"by-hand-{self.staging.revision()}"

    def _replace_unless_ambiguous(
        self, merged: DataFrame, label: str
    ) -> dict[str, int]:
        """Write `merged` unless ambiguous and return its totals, in a single pass if possible."""
        aggregations = [
            expr("any(_matches > 1) AS ambiguous"),
            expr("count_if(_matches > 0) AS matched"),
            expr("count_if(_matches IS NULL) AS new"),
            expr("count(_matches) AS stored"),
            expr("sum(held) AS held"),
            expr("sum(product_quantity) AS stock"),
        ]
        # Buckets are written after a shuffle, and retried upstream tasks would double-count
        # observed metrics.
        if self.catalogue.spec.split or label in self.catalogue.labels():
            totals = merged.agg(*aggregations).first().asDict()
            if not totals["ambiguous"]:
                self.catalogue.replace(merged, label)
            return totals
        observation = Observation()
        self.catalogue.replace(
            merged.observe(observation, *aggregations),
            label,
            lambda: observation.get["ambiguous"],
        )
        return observation.get

    def _record(
        self, lines: DataFrame, deliveries: Sequence[Delivery], result: dict, label: str
    ) -> None:
        """Log an attempt, first quarantining its lines if they were not merged."""
        if (outcome := result["outcome"]) != "merged":
            batch_numbers = [delivery.batch_no for delivery in deliveries]
            logger.warning(
                "Set aside %s deliveries %s in %s",
                outcome,
                batch_numbers,
                self.rejects.name,
            )
            audit_columns = {
                "outcome": lit(outcome),
                "attempt": lit(self.log.revision() + 1),
            }
            rejected = lines.filter(col("batch_no").isin(batch_numbers))
            self.rejects.append(rejected.withColumns(audit_columns), label)
        entries = [delivery._asdict() | result for delivery in deliveries]
        self.log.append(
            create_literal_df(lines.sparkSession, RESTOCK_LOG.columns, entries), label
        )


def merge_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run a restock, classifying each code as matched, source only or target only."""
    return reconcile_product_codes(
        read(spark, source, PRODUCTS), read(spark, source, DELIVERIES)
    )


def restock_cycle(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Stage and merge each pending delivery in order, and return the catalogue."""
    restock = Restock(seeded(spark, source, warehouse, CATALOGUE))
    restock.run(read(spark, source, DELIVERIES))
    return restock.catalogue.read()


def restock_backlog_merge(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge all pending deliveries in a single rewrite, and return the catalogue."""
    restock = Restock(seeded(spark, source, warehouse, CATALOGUE))
    restock.catch_up(read(spark, source, DELIVERIES))
    return restock.catalogue.read()


def _summarize_deliveries(lines: DataFrame) -> list[Delivery]:
    checksum = bit_xor(xxhash64(*DELIVERIES.columns))
    deliveries = lines.groupBy("batch_no").agg(count("*"), checksum)
    return sorted(map(Delivery._make, deliveries.collect()))
