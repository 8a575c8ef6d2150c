"""Versioned Parquet tables in the session catalog, updated through staged commits.

Spark cannot overwrite a Parquet table that it is reading, and a failed overwrite leaves the table
empty. Every change is therefore staged in a new directory, which is renamed into place once
complete. The catalog is then updated to point to it:

    products/_pending/...                    uncommitted writes, invisible to readers
    products/v00000001/00000001/change-/     a version: a full snapshot of the table ...
    products/v00000001/00000002/change-/     ... and an append to it
    products/v00000003/00000003/change-d7/   the next version, from the commit labelled 'd7'

A label is an idempotency key: a labelled change is committed at most once, so a restarted job can
safely repeat its steps. The commit history is listed once, when the table is opened; after that,
only the two possible paths of the next revision are checked. Each table supports one writer at a
time.
"""

from __future__ import annotations

import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, when

from tillhouse.filesystem import FileSystem
from tillhouse.functions.dates import Period
from tillhouse.operators import ingest, merge
from tillhouse.operators.joins import is_broadcastable, union_by_name
from tillhouse.schema import TableSpec

logger = logging.getLogger(__name__)

Change = Callable[[DataFrame], DataFrame]


def quoted(text: str) -> str:
    """Quote and escape `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class _Write(NamedTuple):
    folder: str
    version: str
    number: int
    label: str

    @classmethod
    def at(cls, path: str) -> _Write:
        version, revision, name = path.rsplit("/", 2)
        return cls(path, version, int(revision), name.removeprefix("change-"))


class Table:
    """A table with a declared schema and atomic writes, created on open if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.name = f"`{database}`.`{spec.name}`"
        self.folder = f"{location}/{spec.name}"
        self._files = FileSystem(spark, location)
        self._lock = threading.RLock()
        self._history = [
            _Write.at(f) for f in self._files.glob(f"{self.folder}/v*/*/change-*")
        ]
        self._own_revisions: set[int] = set()
        self._pointed_at = 0
        self._largest_key: tuple[set[str], int | None] = set(), None
        self._files.make_folder(self._version(self._history))
        self._create(", ".join(field.definition for field in spec.fields))
        self.refresh()

    def read(self) -> DataFrame:
        """Read the current rows, including changes committed by other applications."""
        self.refresh()
        return self.spark.table(self.name)

    def refresh(self) -> None:
        """Point the catalog at the latest revision."""
        with self._lock:
            if (revision := self.revision()) != self._pointed_at:
                self._point_catalog(self._history)
                self._pointed_at = revision

    def is_empty(self) -> bool:
        """Return whether the table is empty, without running a Spark job if it has no files."""
        df = self.read()
        return not df.inputFiles() or df.isEmpty()

    def revision(self) -> int:
        """Return the number of commits so far, or 0 if the table has never been written."""
        commits = self._writes()
        return commits[-1].number if commits else 0

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first."""
        return [commit.label for commit in self._writes() if commit.label]

    def latest_label(self) -> str | None:
        """Return the label of the latest commit, if any. A truncate is never labelled."""
        commits = self._writes()
        return (commits[-1].label or None) if commits else None

    def before(self, label: str | None, near: DataFrame | None = None) -> DataFrame:
        """Read the snapshot before commit `label`, or the latest if it is not yet committed.

        Unlike `read`, the result is unaffected by later commits. If `near` is given, a partitioned
        table reads only the partitions that those rows map to.
        """
        return self._scan(self._live_folders(self._writes_before(label)))

    def written(self, label: str) -> DataFrame:
        """Read the rows written by commit `label`."""
        return self._scan(
            [commit.folder for commit in self._writes() if commit.label == label]
        )

    def next_id(self, label: str | None = None) -> int:
        """Return the maximum stored or reserved key plus one, or 1 if there is none.

        If `label` is given, use the state before that commit. The maximum is cached so that only
        new directories are scanned after an append.
        """
        commits = self._writes_before(label)
        live_paths = set(self._live_folders(commits))
        scanned_paths, max_id = self._largest_key
        if not scanned_paths <= live_paths:
            scanned_paths, max_id = set(), None
        key = col(self.spec.primary_key)
        new_paths = sorted(live_paths - scanned_paths)
        # Scan the newest directory first so that Parquet statistics can skip most older rows.
        for paths in filter(None, (new_paths[-1:], new_paths[:-1])):
            df = (
                self._scan(paths)
                if max_id is None
                else self._scan(paths).filter(key > max_id)
            )
            max_row = df.select(key).orderBy(key.desc()).first()
            max_id = max_row[0] if max_row else max_id
        self._largest_key = live_paths, max_id
        markers = (
            f.split("/")[-1].split("_")
            for f in self._files.glob(f"{self.folder}/_ids/*")
        )
        reserved_ids = [
            int(reserved_id)
            for revision, reserved_id in markers
            if int(revision) <= len(commits)
        ]
        return (
            max(reserved_ids if max_id is None else [*reserved_ids, max_id], default=0)
            + 1
        )

    def reserve_ids(self, max_id: int) -> None:
        """Reserve keys up to `max_id` so they are never reused, even if their rows are deleted."""
        self._files.make_folder(f"{self.folder}/_ids/{self.revision()}_{max_id}")

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append `df`, matching columns by name."""
        self._publish(lambda path: self._write(df, path, replacing=[]), label)

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        should_abort: Callable[[], bool] | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from this table.

        `should_abort` is called after the data is staged and cancels the commit if it returns True.
        """
        self._publish(lambda path: self._write(df, path), label, True, should_abort)

    def rewrite(
        self, affected_df: DataFrame, transform: Change, label: str | None = None
    ) -> None:
        """Apply `transform` to a portion of the table that covers every row in `affected_df`."""
        self.replace(transform(self.read()), label)

    def truncate(self) -> None:
        """Remove all rows and keep the schema."""
        self._publish(self._files.make_folder, None, new_version=True)

    def update(
        self,
        condition: Column,
        assignments: Mapping[str, Column],
        period: Period | None = None,
    ) -> None:
        """Update the rows matching `condition`. Any invalid value fails the entire update.

        For a time-partitioned table, `period` restricts both the update and the scan.
        """
        checked_assignments = ingest.build_checked_assignments(assignments, self.spec)
        if period:
            condition &= period.holds(self.spec.split.timestamp)
        affected_df = (self.read(period) if period else self.read()).filter(condition)
        self.rewrite(
            affected_df, lambda df: merge.update(df, condition, checked_assignments)
        )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        label: str | None = None,
    ) -> None:
        """Upsert `df`, matching on partition and `keys`, and delete the rows in `removed`."""
        affected_df = df if removed is None else union_by_name(df, removed)
        self.rewrite(
            affected_df,
            lambda target_df: union_by_name(
                target_df.join(affected_df, list(keys), "anti"), df
            ),
            label,
        )

    def delete(self, df: DataFrame, label: str | None = None) -> None:
        """Delete the rows whose primary key appears in `df`."""
        self.rewrite(
            df,
            lambda target_df: target_df.join(df, self.spec.primary_key, "anti"),
            label,
        )

    def superseded_folders(self) -> list[str]:
        """List the directories containing superseded data, for a retention policy to empty.

        The directories themselves must be kept because they form the commit history.
        """
        commits = self._writes()
        superseded_paths = {*self._folders_of(commits)} - {*self._live_folders(commits)}
        return sorted(
            path for path in superseded_paths if self._files.glob(f"{path}/*.parquet")
        )

    def discard_own_superseded(self, after: int) -> None:
        """Empty the superseded directories that this instance wrote after the given revision."""
        own_commits = [
            commit for commit in self._writes() if commit.number in self._own_revisions
        ]
        written_paths = self._folders_of(
            [commit for commit in own_commits if commit.number > after]
        )
        for path in {*written_paths} & {*self.superseded_folders()}:
            self._files.empty_folder(path)

    def _publish(
        self,
        write_fn: Callable[[str], None],
        label: str | None,
        new_version: bool = False,
        should_abort: Callable[[], bool] | None = None,
    ) -> None:
        """Run `write_fn` on a staging directory and, on success, rename it into place."""
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label has only letters, digits, '_' and '-', unlike {label!r}"
            )
        if label is not None and label in self.labels():
            return
        revision = self.revision() + 1
        if new_version:
            target_path = f"{self.folder}/v{revision:08d}"
            subpath = f"{revision:08d}/change-{label or ''}"
        else:
            target_path = f"{self._version(self._history)}/{revision:08d}"
            subpath = f"change-{label or ''}"
        with self._files.new_folder(
            f"{self.folder}/_pending/{uuid.uuid4().hex}"
        ) as staging_path:
            write_fn(f"{staging_path}/{subpath}")
            if should_abort and should_abort():
                return
            if self.revision() != revision - 1:
                raise RuntimeError(f"{self.name} was changed by another writer")
            self._files.rename(staging_path, target_path)
        self._own_revisions.add(revision)
        logger.info("Stored revision %d of %s in %s", revision, self.name, target_path)
        self.refresh()

    def _writes(self) -> list[_Write]:
        with self._lock:
            while True:
                next_revision = (
                    f"{self._history[-1].number + 1 if self._history else 1:08d}"
                )
                versions = (
                    self._version(self._history),
                    f"{self.folder}/v{next_revision}",
                )
                commit_paths = [
                    f
                    for v in versions
                    for f in self._files.glob(f"{v}/{next_revision}/change-*")
                ]
                if not commit_paths:
                    return self._history
                self._history.append(_Write.at(commit_paths[0]))

    def _writes_before(self, label: str | None) -> list[_Write]:
        commits = self._writes()
        return commits[
            : next(
                (i for i, commit in enumerate(commits) if commit.label == label), None
            )
        ]

    def _version(self, commits: list[_Write]) -> str:
        return commits[-1].version if commits else f"{self.folder}/v{0:08d}"

    def _in_last_version(self, commits: list[_Write]) -> list[_Write]:
        return [commit for commit in commits if commit.version == commits[-1].version]

    def _folders_of(self, commits: list[_Write]) -> list[str]:
        return [commit.folder for commit in commits]

    def _live_folders(self, commits: list[_Write]) -> list[str]:
        return self._folders_of(self._in_last_version(commits))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths) if paths else self.read().limit(0)

    def _create(self, columns_ddl: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION {quoted(self._version(self._history))}"
        )

    def _point_catalog(self, commits: list[_Write]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {quoted(self._version(commits))}"
        )

    def _write(
        self, df: DataFrame, path: str, replacing: Sequence[str] | None = None
    ) -> None:
        ingest.conform_to_schema(df, self.spec).write.parquet(path)


class PartitionedTable(Table):
    """A large table whose changes rewrite only the partitions that contain affected rows.

    Rows appended to a partition such as `2025-02` are stored in a separate segment (or "piece"),
    e.g. `2025-02.17` for revision 17, until the partition is next rewritten. Once a change is fully
    written, the catalog is updated one partition at a time.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str, spec: TableSpec
    ):
        self._column = spec.split.column
        self._listings: dict[str, dict[str, str]] = {}
        super().__init__(spark, database, location, spec)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `period` with partition pruning."""
        df = self.read_with_partition()
        if period:
            in_period = period.holds(self.spec.split.timestamp)
            df = df.filter(period.may_hold_month(self._column) & in_period)
        return df.drop(self._column)

    def read_with_partition(self) -> DataFrame:
        """Read the current rows, including the column with their partition or segment name."""
        return super().read()

    def before(self, label: str | None, near: DataFrame | None = None) -> DataFrame:
        """See `Table.before`."""
        live_segments = self._live_pieces(self._writes_before(label))
        if near is not None and live_segments:
            partitions = set(self._partitions_of(near))
            live_segments = {
                segment: path
                for segment, path in live_segments.items()
                if _parse_partition_name(segment) in partitions
            }
        return self._scan(list(live_segments.values()))

    def rewrite(
        self, affected_df: DataFrame, transform: Change, label: str | None = None
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to, applying `transform` to their rows."""
        if label is None or label not in self.labels():
            partitions = set(self._partitions_of(affected_df))
            live_segments = self._live_pieces(self._writes())
            target_df = self._scan(
                [
                    f
                    for segment, f in live_segments.items()
                    if _parse_partition_name(segment) in partitions
                ]
            )
            self.replace_partitions(sorted(partitions), transform(target_df), label)

    def replace_partitions(
        self, partitions: Sequence[str], df: DataFrame, label: str | None = None
    ) -> None:
        """Overwrite `partitions` with `df`. Rows that map to other partitions are appended."""

        def write_partitions(path: str) -> None:
            self._write(df, path, partitions)
            for empty_partition in set(partitions) - set(self._list_pieces(path)):
                self._files.make_folder(f"{path}/{self._column}={empty_partition}")

        if partitions:
            self._publish(write_partitions, label)

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            row[0] for row in df.select(self.spec.split.name()).distinct().collect()
        ]

    def _list_pieces(self, path: str) -> dict[str, str]:
        return {
            p.rpartition("=")[2]: p
            for p in self._files.glob(f"{path}/{self._column}=*")
        }

    def _pieces_of(self, commit: _Write) -> dict[str, str]:
        if commit.folder not in self._listings:
            self._listings[commit.folder] = self._list_pieces(commit.folder)
        return self._listings[commit.folder]

    def _live_pieces(self, commits: list[_Write]) -> dict[str, str]:
        live_segments: dict[str, str] = {}
        for commit in reversed(self._in_last_version(commits)):
            segments = self._pieces_of(commit).items()
            live_segments |= {
                segment: path
                for segment, path in segments
                if _parse_partition_name(segment) not in live_segments
            }
        return live_segments

    def _folders_of(self, commits: list[_Write]) -> list[str]:
        return [path for commit in commits for path in self._pieces_of(commit).values()]

    def _live_folders(self, commits: list[_Write]) -> list[str]:
        return list(self._live_pieces(commits).values())

    def _create(self, columns_ddl: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, {self._column} string) "
            f"USING parquet PARTITIONED BY ({self._column}) LOCATION {quoted(self.folder)} "
            "TBLPROPERTIES (revision = 0)"
        )

    def _point_catalog(self, commits: list[_Write]) -> None:
        """Sync the catalog with the changes since its recorded revision. This is idempotent."""
        catalog_revision = int(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name} ('revision')").collect()[0][
                1
            ]
        )
        catalog_segments = self._live_pieces(
            [commit for commit in commits if commit.number <= catalog_revision]
        )
        live_segments = self._live_pieces(commits)

        def alter_table(
            action: str, clauses: Iterable[str], separator: str = " "
        ) -> None:
            if clauses_sql := separator.join(clauses):
                self.spark.sql(f"ALTER TABLE {self.name} {action} {clauses_sql}")

        def format_partition(segment: str) -> str:
            return f"PARTITION ({self._column} = {quoted(segment)})"

        locations = {
            p: f"LOCATION {quoted(live_segments[p])}"
            for p in live_segments
            if live_segments[p] != catalog_segments.get(p)
        }
        alter_table(
            "ADD IF NOT EXISTS",
            (
                f"{format_partition(p)} {locations[p]}"
                for p in locations
                if p not in catalog_segments
            ),
        )
        for segment in locations.keys() & catalog_segments.keys():
            alter_table(f"{format_partition(segment)} SET", [locations[segment]])
        alter_table(
            "DROP IF EXISTS",
            map(format_partition, catalog_segments.keys() - live_segments.keys()),
            ", ",
        )
        alter_table("SET TBLPROPERTIES", [f"(revision = {commits[-1].number})"])

    def _write(
        self, df: DataFrame, path: str, replacing: Sequence[str] | None = None
    ) -> None:
        """Write the partitions in `replacing` (default: all) in full, and the rest as segments."""
        output_df = ingest.conform_to_schema(df, self.spec).withColumn(
            self._column, self.spec.split.name()
        )
        if replacing is not None:
            is_overwrite = expr(
                f"{self._column} IN ({', '.join(map(quoted, replacing)) or 'NULL'})"
            )
            suffix = when(is_overwrite, "").otherwise(f".{self.revision() + 1}")
            output_df = output_df.withColumn(self._column, concat(self._column, suffix))
        if not self.spec.split.in_order:
            output_df = self._gathered(output_df)
        output_df.write.partitionBy(self._column).parquet(path)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Shuffle by partition column. File writes are slow, so even small inputs stay parallel."""
        if is_broadcastable(df):
            return df.repartition(
                self.spark.sparkContext.defaultParallelism, self._column
            )
        return df.hint("rebalance", self._column)


def _parse_partition_name(segment: str) -> str:
    return segment.partition(".")[0]
