"""Tests that streaming jobs match their reference SQL regardless of batching, order or crashes."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import NOON, make_delivery, sale
from tests.support import (
    INPUT_SPECS,
    make_arrow_table,
    assert_rows,
    run_with_crashes,
    query_duckdb,
    collect_rows,
)
from tillhouse.jobs import JOBS
from tillhouse.retail import DELIVERIES, SALES
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources import read_stream
from tillhouse.statements import build_sql_statement
from tillhouse.streaming.batches import catch_up, foreach_batch_writer
from tillhouse.streaming.trade import CUSTOMER_VISITS, customer_visits_writer


class StreamSource:
    """An input folder in which the `streamed_tables` arrive one batch at a time."""

    def __init__(
        self, source_folder, path, streamed_tables, num_batches, in_order=False
    ):
        self.folder = str(path)
        self._pieces = {}
        for name in INPUT_SPECS:
            if name not in streamed_tables:
                shutil.copy(f"{source_folder}/{name}.parquet", path)
                continue
            (path / f"{name}.parquet").mkdir()
            rows = pq.read_table(f"{source_folder}/{name}.parquet").sort_by(
                INPUT_SPECS[name].columns[0]
            )
            if not in_order:
                rows = rows.take(random.Random(4).sample(range(len(rows)), len(rows)))
            batch_size = len(rows) // num_batches + 1
            self._pieces[name] = [
                rows.slice(i * batch_size, batch_size) for i in range(num_batches)
            ]

    def receive(self, batch_id):
        for name, batches in self._pieces.items():
            pq.write_table(
                batches[batch_id], f"{self.folder}/{name}.parquet/{batch_id}.parquet"
            )


def run_stream_with_crashes(spark, warehouse, source, job):
    """Run three micro-batches, crashing after each step of the second, and return the result."""
    source.receive(0)
    job(spark, source.folder, warehouse)
    source.receive(1)
    warehouse = run_with_crashes(warehouse, lambda w: job(spark, source.folder, w))
    source.receive(2)
    return job(spark, source.folder, warehouse)


def test_each_pos_line_is_loaded_or_quarantined_exactly_once(
    spark, warehouse, awkward, tmp_path
):
    job = JOBS["stream_sales_load"]
    loaded_df = run_stream_with_crashes(
        spark, warehouse, StreamSource(awkward, tmp_path, ["sales_feed"], 3), job
    )
    expected = query_duckdb(awkward, build_sql_statement(job))
    assert_rows(loaded_df.drop("sales_id"), expected.drop(["sales_id"]))
    assert_rows(loaded_df.select("sales_id"), expected.select(["sales_id"]))

    quarantined_df = spark.table(f"{warehouse.database}.sales_feed_rejects")
    assert_rows(
        loaded_df.select("line_id").union(quarantined_df.select("line_id")),
        query_duckdb(awkward, "SELECT DISTINCT line_id FROM sales_feed"),
    )


def test_sales_without_matching_dimension_are_quarantined(spark, warehouse, awkward):
    enriched_df = (
        JOBS["stream_sales_detail"](spark, awkward, warehouse)
        .select("sales_id")
        .distinct()
    )
    quarantined_df = spark.table(f"{warehouse.database}.sales_unmatched").select(
        "sales_id"
    )
    assert_rows(
        enriched_df.union(quarantined_df),
        query_duckdb(awkward, "SELECT sales_id FROM shop_sales"),
    )


def test_single_run_processes_multiple_micro_batches(spark, warehouse, small, tmp_path):
    source = StreamSource(small, tmp_path, ["shop_sales"], 3, in_order=True)
    for batch_id in range(3):
        source.receive(batch_id)
    sales_df = read_stream(spark, source.folder, SALES, batch_bytes=1)
    catch_up(customer_visits_writer(warehouse, sales_df))

    visits_table = warehouse.table(CUSTOMER_VISITS)
    assert len(visits_table.labels()) == 3
    assert_rows(
        visits_table.read(),
        collect_rows(
            query_duckdb(small, build_sql_statement(JOBS["stream_customer_visits"]))
        ),
    )


def test_foreach_batch_cleans_up_scratch_data(spark, warehouse, small):
    scratch_folders = []

    def process_batch(batch_df, _):
        [files] = run_concurrently(spark, lambda: materialize(batch_df).inputFiles())
        scratch_folders.append(Path(files[0].removeprefix("file:")).parent)

    catch_up(
        foreach_batch_writer(
            warehouse, "trial", read_stream(spark, small, SALES), process_batch
        )
    )
    assert scratch_folders and not any(folder.exists() for folder in scratch_folders)


@pytest.mark.parametrize(
    ("name", "spec", "table", "earlier", "later"),
    [
        (
            "stream_customer_visits",
            SALES,
            "customer_visits",
            [sale(n, NOON + timedelta(days=n)) for n in range(20)],
            sale(20, NOON + timedelta(days=3, minutes=5)),
        ),
        (
            "stream_restock",
            DELIVERIES,
            "products",
            [make_delivery(n, code=str(n)) for n in range(100)],
            make_delivery(100, code="7"),
        ),
    ],
)
def test_small_batch_rewrites_one_partition(
    spark, warehouse, empty, tmp_path, name, spec, table, earlier, later
):
    source = StreamSource(empty, tmp_path, [spec.name], 1, in_order=True)
    file_sets = []
    for batch_id, rows in enumerate([earlier, [later]]):
        pq.write_table(
            make_arrow_table(spec, rows),
            tmp_path / f"{spec.name}.parquet/{batch_id}.parquet",
        )
        JOBS[name](spark, source.folder, warehouse)
        file_sets.append(set(spark.table(f"{warehouse.database}.{table}").inputFiles()))
    assert len(file_sets[0]) >= 20 and len(file_sets[0] - file_sets[1]) == 1


def test_visit_can_span_multiple_days(spark, warehouse, empty, tmp_path):
    source = StreamSource(empty, tmp_path, [SALES.name], 1, in_order=True)
    sales = [sale(n, NOON + timedelta(minutes=30 * n)) for n in range(300)]
    for batch_id, rows in enumerate(
        [sales[:40] + sales[41:299], [sales[299]], [sales[40]]]
    ):
        pq.write_table(
            make_arrow_table(SALES, rows),
            tmp_path / f"shop_sales.parquet/{batch_id}.parquet",
        )
        visits_df = JOBS["stream_customer_visits"](spark, source.folder, warehouse)
    assert_rows(visits_df, [(1, "BRN001", NOON, sales[-1][1], 300, 300)])
