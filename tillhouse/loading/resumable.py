"""Exactly-once feed loading that can resume after an interruption at any point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tillhouse.functions.numbers import or_zero
from tillhouse.loading.batches import get_rejects_table, split_batches, with_identity
from tillhouse.operators.joins import union_by_name
from tillhouse.operators.merge import find_unmatched_rows
from tillhouse.operators.temporal import compute_range_sums
from tillhouse.retail import SALES, SALES_FEED
from tillhouse.schema import FeedSpec, Field, PartitionSpec, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, Table, Warehouse, read, seeded


def get_seen_lines_table(warehouse: Warehouse, feed: FeedSpec) -> Table:
    """Return the table of lines processed by any load or stream, with ids (null if rejected)."""
    id_field = Field(feed.target.primary_key, "bigint", required=False)
    fields = (Field("line_id", "bigint"), id_field)
    partition_spec = PartitionSpec.by_range("lines", "line_id")
    return warehouse.table(TableSpec(f"{feed.name}_seen", fields, split=partition_spec))


class ResumableLoad:
    """Loads a feed into a table with generated ids, keeping a log of completed batches.

    New lines are validated, assigned ids and staged as one increment. They are then written to the
    target, rejects and log tables under the increment's label, so a restart can replay these writes
    and skip those already committed. If a batch arrives in parts, each part is all-or-nothing, and
    once a part is rejected, so are all later parts.
    """

    def __init__(self, warehouse: Warehouse, feed: FeedSpec):
        self.feed = feed
        self.target = warehouse.table(feed.target)
        self.rejects = get_rejects_table(warehouse, feed)
        self.seen = get_seen_lines_table(warehouse, feed)
        self._key = feed.target.primary_key
        self._first, self._last = f"first_{self._key}", f"last_{self._key}"
        staging_fields = (
            Field("batch_id", "bigint"),
            Field("line_id", "bigint"),
            Field(
                "accepted",
                f"struct<{_format_struct_fields(self.target.spec)}>",
                required=False,
            ),
            Field(
                "refused",
                f"struct<{_format_struct_fields(self.rejects.spec)}>",
                required=False,
            ),
        )
        log_fields = (
            Field("batch_id", "bigint"),
            Field("outcome"),
            Field("feed_rows", "bigint"),
            Field(self._first, "bigint", required=False),
            Field(self._last, "bigint", required=False),
        )
        self.staging = warehouse.table(
            TableSpec(f"{feed.name}_staging", staging_fields)
        )
        self.log = warehouse.table(TableSpec(f"{feed.name}_log", log_fields))

    def run(self, lines_df: DataFrame) -> None:
        """Commit any increment left staged by an earlier run, then load all unprocessed lines."""
        self.finish()
        self.stage(lines_df)
        self.finish()

    def insert(self, accepted_df: DataFrame, rejected_df: DataFrame) -> None:
        """Load and log the output of `split_batches` in feed order, even if already processed."""
        self.finish()
        self._stage(accepted_df, rejected_df, ["line_id"])
        self.finish()

    def stage(self, lines_df: DataFrame) -> None:
        """Stage the lines with an unseen `line_id`, assigning ids in batch order."""
        new_lines_df = find_unmatched_rows(
            lines_df, self.seen.before(None, near=lines_df), ["line_id"]
        )
        if not new_lines_df.isEmpty():
            rejected_df = self.log.read().filter("outcome = 'refused'")
            self._stage(
                *split_batches(new_lines_df, self.feed, rejected_df),
                ["batch_id", "line_id"],
            )

    def store(self) -> None:
        """Append the accepted rows of the staged increment, if any, to the target table."""
        if (label := self.staging.latest_label()) == self._next_label():
            self.target.append(self._staged("accepted", self._key), label)

    def finish(self) -> None:
        """Commit and log the staged increment, if any, then truncate the staging table.

        If another job modified the target before the commit, the staged ids may already be in use.
        In that case the increment is not logged, so that its lines are staged again.
        """
        if label := self.staging.latest_label():
            self.store()
            if label in self.target.labels():
                seen_df = self.staging.read().select("line_id", f"accepted.{self._key}")
                run_concurrently(
                    self.target.spark,
                    lambda: self.rejects.append(
                        self._staged("refused", "reason"), label
                    ),
                    lambda: self.log.append(self._log_entries(), label),
                    lambda: self.seen.append(seen_df, label),
                )
            self.staging.truncate()

    def reconciled_log(self) -> DataFrame:
        """Return the batch log with the target table's actual row count for each id range."""
        log_df = self.log.read()
        first_id = col(self._first)
        last_id = col(self._last)
        min_id = log_df.agg(F.min(first_id)).first()[0]
        target_df = self.target.read().filter(col(self._key) >= lit(min_id))
        counts_df = compute_range_sums(
            log_df.filter(first_id.isNotNull()),
            target_df.withColumn("stored_rows", lit(1)),
            keys=[],
            range_id=self._first,
            start=first_id,
            end=last_id + 1,
            at=self._key,
            measures=["stored_rows"],
        )
        return log_df.join(counts_df, self._first, "left").select(
            "batch_id",
            "outcome",
            "feed_rows",
            or_zero("stored_rows"),
            first_id,
            last_id,
        )

    def _stage(
        self, accepted_df: DataFrame, rejected_df: DataFrame, order_by: Sequence[str]
    ) -> None:
        if self.staging.latest_label():
            raise RuntimeError(
                f"{self.staging.name} holds an instalment that is not finished"
            )
        keyed_df = with_identity(accepted_df, self.target, [*order_by, "copy"])
        line_keys = ("batch_id", "line_id")
        increment_df = union_by_name(
            keyed_df.select(
                *line_keys, struct(*self.target.spec.columns).alias("accepted")
            ),
            rejected_df.select(
                *line_keys, struct(*self.rejects.spec.columns).alias("refused")
            ),
        )
        self.staging.replace(increment_df, self._next_label())

    def _next_label(self) -> str:
        """Return the label for an increment staged against the target's current revision."""
        return f"{self.feed.name}-after-{self.target.revision()}"

    def _log_entries(self) -> DataFrame:
        assigned_id = col("accepted")[self._key]
        batches = self.staging.read().groupBy("batch_id")
        return batches.agg(
            when(count(assigned_id) > 0, "loaded")
            .otherwise("refused")
            .alias("outcome"),
            count("*").alias("feed_rows"),
            F.min(assigned_id).alias(self._first),
            F.max(assigned_id).alias(self._last),
        )

    def _staged(self, struct_col: str, required_field: str) -> DataFrame:
        # Filter on a nested field: Parquet can skip files by a struct field, but not by the struct.
        return (
            self.staging.read()
            .filter(col(struct_col)[required_field].isNotNull())
            .select(f"{struct_col}.*")
        )


def load_new_sales(
    spark: SparkSession, source: Source, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the sales lines not yet processed by any load or stream, and return the batch log.

    Use this for scheduled sales loads: it is idempotent and safe to run on a growing feed. A batch
    that arrived in parts has one log entry per part.
    """
    loader = ResumableLoad(seeded(spark, source, warehouse, SALES), SALES_FEED)
    loader.run(read(spark, source, SALES_FEED))
    return loader.log.read()


def _format_struct_fields(spec: TableSpec) -> str:
    return ",".join(f"{field.name}:{field.data_type}" for field in spec.fields)
