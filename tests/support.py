"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tillhouse import Warehouse, retail
from tillhouse.filesystem import FileSystem
from tillhouse.jobs import JOBS
from tillhouse.schema import TableSpec

Result = DataFrame | pa.Table

INPUT_SPECS = {
    spec.name: spec
    for spec in (
        retail.SALES,
        *retail.SALES.parents,
        retail.DELIVERIES,
        retail.PRODUCT_EDITS,
        *(feed.lines for feed in retail.FEEDS),
    )
}

# Job options assumed by the reference SQL statements.
JOB_OPTIONS = {
    "archive_old_sales": {"cutoff": date(2024, 1, 1)},
    "customer_age": {"as_of": date(2026, 2, 28)},
    "erase_customers": {"where": "status = 'Closed'"},
    "update_description": {
        "product_code": "10001/01/001",
        "description": "Woven bag with long handles",
    },
    "update_sales_where": {
        "from_shop": "BRN002",
        "to_shop": "BRN003",
        "since": date(2025, 1, 1),
    },
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    retail.MONEY_TYPE: pa.decimal128(12, 2),
}


def job(name: str) -> Callable[..., DataFrame]:
    return partial(JOBS[name], **JOB_OPTIONS.get(name, {}))


def make_arrow_table(spec: TableSpec, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.data_type]) for field in spec.fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.columns, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows), spec.schema)


def write_tables(data_dir: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` as Parquet; unspecified tables are empty."""
    for name, spec in INPUT_SPECS.items():
        pq.write_table(
            make_arrow_table(spec, rows.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` in DuckDB over the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: Result) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def select(data_dir: str, sql: str) -> list[tuple]:
    return collect_rows(query_duckdb(data_dir, sql))


def assert_rows(actual: Result, expected: Result | Iterable[Sequence]) -> None:
    """Assert that rows match as multisets, comparing floats to nine significant digits.

    If `expected` is a DataFrame or Arrow table, column names and types must also match.
    """
    actual_table = _as_arrow(actual)
    if isinstance(expected, Result):
        expected = _as_arrow(expected)
        schemas = [
            [(f.name, f.type) for f in table.schema]
            for table in (actual_table, expected)
        ]
        assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
        expected = collect_rows(expected)
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (collect_rows(actual_table), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse as a new process would, with existing files but no catalog entries."""
    return Warehouse(
        warehouse.spark, f"reopened_{uuid.uuid4().hex}", warehouse.location
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def run_with_crashes(
    warehouse: Warehouse, run_job: Callable[[Warehouse], object]
) -> Warehouse:
    """Inject a crash after each commit and restart `run_job` until it succeeds.

    Each crash hits the worst case: the change is on disk but the catalog is not yet updated.
    """
    original_rename = FileSystem.rename

    def rename_and_crash(fs: FileSystem, source: str, target: str) -> None:
        original_rename(fs, source, target)
        crash_paths.append(target)
        raise SimulatedCrash

    with mock.patch.object(FileSystem, "rename", rename_and_crash):
        for _ in range(60):
            crash_paths: list[str] = []
            warehouse = Warehouse(
                warehouse.spark, warehouse.database, warehouse.location
            )
            try:
                run_job(warehouse)
                return warehouse
            except (SimulatedCrash, StreamingQueryException):
                if not crash_paths:
                    raise
    raise AssertionError("the job does not get any further")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _as_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
