"""Helpers for inspecting a job's executed physical plans. All rows are synthetic test data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter

from tests.rows import (
    NOON,
    customer,
    make_delivery,
    product,
    sale,
    make_staff,
    make_shop,
)
from tests.support import write_tables

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
SALE_COUNT = 2000


class PlanNode(NamedTuple):
    name: str
    columns: set[str]
    shuffled_rows: int
    partitions: int
    scanned_rows: int


def collect_plan_nodes(job: Callable[[], DataFrame]) -> list[PlanNode]:
    """Collect the executed plan nodes of every DataFrame that `job` writes or returns."""
    nodes = []
    original_write = DataFrameWriter.parquet

    def record_plan(df: DataFrame) -> None:
        df.toArrow()
        nodes.extend(_walk_plan(df._jdf.queryExecution().executedPlan()))

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        record_plan(writer._df)
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        record_plan(job())
    return nodes


def shuffled_rows(nodes: list[PlanNode], *columns: str) -> int:
    """Count the rows written by shuffles whose schema includes all of `columns`."""
    return sum(node.shuffled_rows for node in nodes if node.columns >= set(columns))


def write_sales_tables(data_dir: Path) -> str:
    """Write hourly sales and dimensions for 1,500 customers; 1% of sales have an unknown customer."""
    customer_ids = [n % 1500 if n % 100 else -n - 1 for n in range(SALE_COUNT)]
    return write_tables(
        data_dir,
        shop_sales=[
            sale(n, NOON + timedelta(hours=n), buyer=customer_id)
            for n, customer_id in enumerate(customer_ids)
        ],
        customers=[customer(n, name=f"Ann Lee {n}") for n in range(1500)],
        products=[product()],
        new_products=[make_delivery(1, price="3.00")],
        staff=[make_staff(1)],
        shops=[make_shop()],
    )


def _walk_plan(node) -> Iterator[PlanNode]:
    name = node.nodeName()
    is_shuffle = name == "Exchange"
    yield PlanNode(
        name,
        set(node.schema().fieldNames()),
        node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0,
        node.numPartitions() if is_shuffle else 0,
        node.metrics().apply("numOutputRows").value() if name.startswith("Scan") else 0,
    )
    if name == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    if name.endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from _walk_plan(children.apply(index))
