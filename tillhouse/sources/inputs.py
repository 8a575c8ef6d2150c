"""Readers that load a job's input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.dates import Period
from tillhouse.operators.ingest import conform_to_schema
from tillhouse.retail import SALES
from tillhouse.schema import FeedSpec, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

# A job's input source: a directory containing each table as `<name>.parquet` (a single file or a
# directory of files), a warehouse, or a mapping of table names to DataFrames.
Source = str | Warehouse | Mapping[str, DataFrame]

# Process a backlog in micro-batches of this size to limit the work lost if a stream is interrupted.
BATCH_BYTES = 256 * 2**30


def read(spark: SparkSession, source: Source, spec: TableSpec | FeedSpec) -> DataFrame:
    """Read an input table or feed."""
    if isinstance(source, Mapping):
        return source[spec.name]
    if isinstance(source, Warehouse):
        if isinstance(spec, FeedSpec):
            raise ValueError(
                f"A warehouse holds no feeds; read {spec.name} from a folder"
            )
        return source.table(spec).read()
    return _load_input(spark.read, f"{source}/{spec.name}.parquet", spec)


def read_sales(spark: SparkSession, source: Source, period: Period) -> DataFrame:
    """Read the sales in `period`, pruning month partitions if the source is a warehouse."""
    if isinstance(source, Warehouse):
        return source.table(SALES).read(period)
    return read(spark, source, SALES).filter(period.holds("sales_date"))


def read_current(source: Source, warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Read a table from `warehouse`, falling back to `source` if it was never written there."""
    return read(
        warehouse.spark, warehouse if warehouse.has(spec.name) else source, spec
    )


def read_stream(
    spark: SparkSession,
    source: Source,
    spec: TableSpec | FeedSpec,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read an input as a file stream, in micro-batches of about `batch_bytes`."""
    if isinstance(source, Mapping):
        return source[spec.name]
    if isinstance(source, Warehouse):
        raise ValueError(
            f"Stream {spec.name} from the folder in which its files arrive"
        )
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # The file source requires a directory or a glob. Use a glob so a single file also works.
    return _load_input(reader, f"{source}/{{{spec.name}.parquet}}", spec)


def seeded(
    spark: SparkSession, source: Source, warehouse: Warehouse | None, *specs: TableSpec
) -> Warehouse:
    """Return the job's target warehouse, defaulting to a scratch warehouse for a dry run.

    Tables in `specs` that have never been written are seeded from the input tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    new_tables = [
        table for table in map(warehouse.table, specs) if table.revision() == 0
    ]
    if new_tables:
        run_concurrently(
            spark,
            *(lambda t=t: t.replace(read(spark, source, t.spec)) for t in new_tables),
        )
    return warehouse


def read_back(warehouse: Warehouse, spec: TableSpec, trial: bool) -> DataFrame:
    """Read a stored table as a job's result, cast to the input schema for a dry run (`trial`).

    A persistent warehouse keeps its own types, since its stock values may overflow the input types.
    """
    df = warehouse.table(spec).read()
    return conform_to_schema(df, spec) if trial else df


def _load_input(
    reader: DataFrameReader | DataStreamReader, path: str, spec: TableSpec | FeedSpec
) -> DataFrame:
    if not (isinstance(spec, FeedSpec) and spec.target.identity):
        return reader.schema(spec.schema).parquet(path)
    # Reject IDs supplied by the producer; the declared schema alone would silently drop them.
    key = spec.target.primary_key
    error_message = f"{spec.target.name}.{key} is generated and cannot be supplied"
    feed_df = reader.schema(f"{spec.schema}, {key} bigint").parquet(path)
    null_id_check = when(col(key).isNull(), True).otherwise(raise_error(error_message))
    return feed_df.filter(null_id_check).drop(key)
