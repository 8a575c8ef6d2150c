"""Test that archive restores and fact table compaction move sales without changing the data."""

from datetime import date, datetime
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from tests.rows import make_input_dfs, sale, make_pos_line
from tests.support import assert_rows, make_df, job, run_with_crashes, reopen_warehouse
from tillhouse.maintenance.archive import archive_old_sales, restore_archived_sales
from tillhouse.maintenance.compaction import compact_fact
from tillhouse.retail import SALES


def test_restore_keeps_each_sale_exactly_once_after_crashes(spark, warehouse):
    sale_dates = [
        *(datetime(2023, 4, day) for day in (9, 10, 19, 20)),
        datetime(2025, 1, 1),
        None,
    ]
    sales = [sale(n, day) for n, day in enumerate(sale_dates)]
    source = make_input_dfs(spark, shop_sales=sales)
    archive_old_sales(spark, source, warehouse, cutoff=date(2024, 1, 1))
    date_range = {"since": date(2023, 4, 10), "before": date(2023, 4, 20)}
    restore = partial(restore_archived_sales, spark, source, **date_range)
    warehouse = run_with_crashes(warehouse, restore)
    expected_locations = ["archive", "fact", "fact", "archive", "fact", "fact"]
    assert_rows(
        restore(warehouse),
        [(*row, location) for row, location in zip(sales, expected_locations)],
    )
    assert_rows(
        restore_archived_sales(spark, source, warehouse), [(*s, "fact") for s in sales]
    )


def test_archived_sale_id_is_not_reused(spark, warehouse):
    late_arriving_sale = sale(2, datetime(2020, 1, 1))
    source = make_input_dfs(
        spark,
        shop_sales=[sale(1), late_arriving_sale],
        sales_feed=[make_pos_line(1, 1)],
    )
    archive_old_sales(spark, source, warehouse, cutoff=date(2024, 1, 1))
    loaded_df = job("load_sales")(spark, source, reopen_warehouse(warehouse))
    assert_rows(loaded_df.select("sales_id"), [(1,), (3,)])


def test_compacts_only_fragmented_partitions(spark, warehouse):
    fact_table = warehouse.table(SALES)
    batches = [
        [sale(1), sale(2, None), sale(3, datetime(2025, 6, 1))],
        [sale(4), sale(5, None)],
    ]
    for rows in batches:
        fact_table.append(make_df(spark, SALES, rows))
    [june_file] = (
        path for path in fact_table.read().inputFiles() if "=2025-06" in path
    )

    warehouse = run_with_crashes(warehouse, partial(compact_fact, spark, {}))
    fact_table = warehouse.table(SALES)
    assert_rows(fact_table.read(), batches[0] + batches[1])
    assert june_file in fact_table.read().inputFiles()
    assert_rows(
        compact_fact(spark, {}, warehouse),
        [("2025-05", 1, 1, 2, 2), ("2025-06", 1, 1, 1, 1), ("undated", 1, 1, 2, 2)],
    )
    assert fact_table.revision() == 3


def test_compacts_large_partition_into_multiple_files(spark, warehouse):
    fact_table = warehouse.table(SALES)
    fact_table.append(make_df(spark, SALES, map(sale, range(900))).repartition(9))
    total_bytes = sum(
        Path(urlparse(path).path).stat().st_size
        for path in fact_table.read().inputFiles()
    )
    report_df = compact_fact(spark, {}, warehouse, file_bytes=total_bytes // 3 + 1)
    assert_rows(report_df, [("2025-05", 9, 3, 900, 900)])


def test_compaction_and_restore_handle_empty_fact_table(spark):
    assert compact_fact(spark, make_input_dfs(spark)).isEmpty()
    assert restore_archived_sales(spark, make_input_dfs(spark)).isEmpty()
