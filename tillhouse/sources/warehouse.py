"""A database of tables stored under a single directory."""

from __future__ import annotations

import uuid
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import FileSystem
from tillhouse.retail import CATALOGUE, DELIVERIES, STAR_SCHEMA
from tillhouse.schema import PartitionSpec, TableSpec
from tillhouse.session import new_scratch_path
from tillhouse.sources.tables import PartitionedTable, Table, quoted

_STORED_SPECS = {spec.name: spec for spec in STAR_SCHEMA}


class Warehouse:
    """A database stored under `location`, created on open if it does not exist.

    The file system is the source of truth for table contents and view definitions, so a warehouse
    can be reopened by a session whose catalog has no record of it.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self._files = FileSystem(spark, location)
        self.location = self._files.qualify(location)
        self._tables: dict[str, Table] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quoted(self.location)}"
        )
        catalog_location = spark.catalog.getDatabase(f"`{database}`").locationUri
        if unquote(catalog_location) != unquote(self.location):
            raise ValueError(
                f"Database {database} already exists in {catalog_location}"
            )
        for name, query in self._views().items():
            if not spark.catalog.tableExists(f"`{database}`.{name}"):
                self._register_view(name, query)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """A new, empty warehouse that lasts as long as the application."""
        return cls(
            spark,
            f"scratch_{uuid.uuid4().hex[:12]}",
            new_scratch_path(spark, "warehouse"),
        )

    def table(self, spec: TableSpec) -> Table:
        """Open the table, creating it if it does not exist."""
        spec = _STORED_SPECS.get(spec.name, spec)
        if spec.name not in self._tables:
            if spec is CATALOGUE:
                spec = replace(spec, split=self.code_buckets())
            table_cls = PartitionedTable if spec.split else Table
            self._tables[spec.name] = table_cls(
                self.spark, self.database, self.location, spec
            )
        return self._tables[spec.name]

    def has(self, name: str) -> bool:
        """Return whether the table `name` has ever been written, without creating it."""
        return bool(self._files.glob(f"{self.location}/{name}/v*/*"))

    def existing(self, *specs: TableSpec | str) -> list[Table]:
        """Open the given tables that have been written. Unpartitioned ones can be given by name."""
        tables = []
        for spec in specs:
            name = spec if isinstance(spec, str) else spec.name
            if commit_paths := self._files.glob(
                f"{self.location}/{name}/v*/*/change-*"
            ):
                if isinstance(spec, str):
                    spec = TableSpec.from_schema(
                        name, self.spark.read.parquet(commit_paths[-1]).schema
                    )
                tables.append(self.table(spec))
        return tables

    def bucket_catalogue(self, num_buckets: int) -> None:
        """Bucket the catalogue by product code so a small change rewrites only affected buckets.

        The setting is persisted. Calling this after the catalogue has been created has no effect.
        """
        if not self._files.glob(f"{self.location}/{CATALOGUE.name}"):
            self._files.make_folder(
                f"{self.location}/{CATALOGUE.name}/_buckets/{num_buckets}"
            )

    def code_buckets(self) -> PartitionSpec | None:
        """Return the catalogue's partition spec, if one was set by `bucket_catalogue`."""
        for marker in self._files.glob(f"{self.location}/{CATALOGUE.name}/_buckets/*"):
            return PartitionSpec.by_bucket(
                "bucket", "product_code", int(marker.rpartition("/")[2])
            )
        return None

    def table_for(
        self, name: str, df: DataFrame, partition_spec: PartitionSpec | None = None
    ) -> Table:
        """Open a table with the schema of `df`, creating an empty one if it does not exist."""
        return self.table(TableSpec.from_schema(name, df.schema, partition_spec))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return the stored rows."""
        table = self.table_for(name, df)
        table.replace(df)
        return table.read()

    def create_star(self) -> None:
        """Create the five star schema tables and the staging table if they do not exist."""
        for spec in (*STAR_SCHEMA, DELIVERIES):
            self.table(spec)

    def define_view(self, name: str, query: str) -> DataFrame:
        """Persist and read a star schema view. Use `{database}` in `query` as the database name."""
        if self._views().get(name) != query:
            view_dir = f"{self.location}/_views/{name}"
            version = len(self._files.glob(f"{view_dir}/*.sql"))
            self._files.write_text(f"{view_dir}/{version:08d}.sql", query)
        self._register_view(name, query)
        return self.spark.table(f"`{self.database}`.{name}")

    def _views(self) -> dict[str, str]:
        latest_paths = {
            p.split("/")[-2]: p
            for p in self._files.glob(f"{self.location}/_views/*/*.sql")
        }
        return {
            name: self._files.read_text(path) for name, path in latest_paths.items()
        }

    def _register_view(self, name: str, query: str) -> None:
        for spec in STAR_SCHEMA:
            self.table(spec).refresh()
        database = f"`{self.database}`"
        definition = query.replace("{database}", database)
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {definition}")
