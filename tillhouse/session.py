"""Spark session configuration, shared scratch storage and lineage truncation."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed join partitions is worthwhile even if it adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a task build a sketch per shop and month without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.ansi.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` take precedence."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when its scope or the application ends."""
    if scope_folder := _SCRATCH_SCOPE.get():
        return f"{scope_folder}/{uuid.uuid4().hex}-{label}"
    folder = _new_scratch_name(spark)
    FileSystem(spark, folder).make_temporary_folder(folder)
    return f"{folder}/{label}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created inside the block on exit.

    Long-running applications need this because they cannot rely on cleanup at shutdown.
    """
    folder = _new_scratch_name(spark)
    with FileSystem(spark, folder).new_folder(folder):
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, truncating its lineage.

    Unlike a cache, the copy survives executor loss. It also freezes non-deterministic columns and
    gives the optimizer accurate size statistics for choosing join strategies.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def _new_scratch_name(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
