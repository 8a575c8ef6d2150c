"""Check restocks and full warehouse runs against a row-by-row reference merge."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    JOB_OPTIONS,
    make_arrow_table,
    assert_rows,
    run_with_crashes,
    query_duckdb,
    reopen_warehouse,
    collect_rows,
    select,
    write_tables,
)
from tillhouse.jobs import JOBS
from tillhouse.loading.values import insert_values
from tillhouse.maintenance.restock import Restock, restock_backlog_merge, restock_cycle
from tillhouse.plans.runs import warehouse_run
from tillhouse.retail import CATALOGUE, DELIVERIES
from tillhouse.sources import read, seeded
from tillhouse.statements import build_sql_statement


def reference_restock(input_dir, products_sql="SELECT * FROM products"):
    """Merge deliveries in plain Python and return the expected catalogue and batch log."""
    catalogue, log = select(input_dir, products_sql), []
    deliveries = select(
        input_dir, "SELECT * EXCLUDE (line_id, staged_at) FROM new_products"
    )
    for batch_no in sorted({line[0] for line in deliveries}):
        batch_lines = [line[1:] for line in deliveries if line[0] == batch_no]
        source_counts, target_counts = Counter(
            line[0] for line in batch_lines
        ), Counter(row[0] for row in catalogue)
        outcome = "refused"
        updated_count = 0
        inserted_rows = []
        if all(source_counts[code] <= 1 for code in target_counts):
            outcome = "merged"
            updated_count = sum(target_counts[code] for code in source_counts)
            inserted_rows = [
                line for line in batch_lines if line[0] not in target_counts
            ]
            for code, name, _, _, price, _, quantity in batch_lines:
                catalogue = [
                    (
                        (code, name, *row[2:4], price, row[5], row[6] + quantity)
                        if row[0] == code
                        else row
                    )
                    for row in catalogue
                ]
            catalogue += inserted_rows
        total_stock = sum(row[6] for row in catalogue)
        log.append(
            (
                batch_no,
                outcome,
                len(batch_lines),
                updated_count,
                len(inserted_rows),
                len(catalogue),
                total_stock,
            )
        )
    return catalogue, log


def test_restock_cycle_merges_deliveries_in_order(spark, warehouse, tables):
    expected_catalogue, expected_log = reference_restock(tables)
    assert_rows(restock_cycle(spark, tables, warehouse), expected_catalogue)
    assert_rows(
        restock_cycle(spark, tables, reopen_warehouse(warehouse)), expected_catalogue
    )
    assert_rows(Restock(warehouse).log.read().drop("digest"), expected_log)
    assert warehouse.table(DELIVERIES).read().isEmpty()


def test_manually_staged_rows_are_merged_exactly_once(warehouse):
    existing_row = ("A", "Mug", "plain", "Home", "4.50", "white", 100)
    staged_row = (
        1,
        1,
        "2026-01-05 06:00:00",
        "A",
        "Big mug",
        "ignored",
        "ignored",
        "5",
        "ignored",
        50,
    )
    insert_values(warehouse.table(CATALOGUE), CATALOGUE.columns, [existing_row])
    insert_values(warehouse.table(DELIVERIES), DELIVERIES.columns, [staged_row])
    with pytest.raises(RuntimeError, match="not finished"):
        Restock(warehouse).stage(warehouse.table(DELIVERIES).read(), 1)

    restock = Restock(run_with_crashes(warehouse, lambda w: Restock(w).finish()))
    assert_rows(
        restock.catalogue.read(), [("A", "Big mug", "plain", "Home", 5, "white", 150)]
    )
    assert restock.staging.read().isEmpty()


def test_restock_does_not_double_count_stock_after_crashes(spark, warehouse, awkward):
    seeded(spark, awkward, warehouse, CATALOGUE)
    deliveries_df = read(spark, awkward, DELIVERIES).filter("batch_no <= 2")
    restock = Restock(
        run_with_crashes(warehouse, lambda w: Restock(w).run(deliveries_df))
    )
    assert restock.staging.read().isEmpty()
    assert_rows(restock.log.read().drop("digest"), reference_restock(awkward)[1][:2])


def test_backlog_is_merged_exactly_once_after_crashes(spark, warehouse, awkward):
    restock = Restock(
        run_with_crashes(warehouse, partial(restock_backlog_merge, spark, awkward))
    )
    restock.run(read(spark, awkward, DELIVERIES))
    assert restock.staging.read().isEmpty()
    assert_rows(
        restock.catalogue.read(),
        query_duckdb(awkward, build_sql_statement(restock_backlog_merge)),
    )


@pytest.mark.parametrize("inputs", ["small", "awkward", "empty"])
def test_warehouse_run_matches_sequential_jobs(
    spark, warehouse, request, tmp_path, inputs
):
    input_dir = request.getfixturevalue(inputs)

    def get_job_sql(job_name):
        return build_sql_statement(JOBS[job_name])

    def compute_totals(name, relation, column="NULL"):
        sql = f"SELECT '{name}', count(*), sum({column})::DOUBLE FROM ({relation})"
        return select(str(tmp_path), sql)[0]

    table_names = ("products", "customers", "shops", "staff", "shop_sales")
    loaded_tables = {
        t: select(input_dir, get_job_sql(f"load_{t.removeprefix('shop_')}"))
        for t in table_names
    }
    write_tables(tmp_path, **loaded_tables)
    expected = [
        compute_totals("stock_valuation", get_job_sql("stock_valuation"), "revenue")
    ]
    restocked_rows, _ = reference_restock(input_dir, get_job_sql("load_products"))
    pq.write_table(
        make_arrow_table(CATALOGUE, restocked_rows), tmp_path / "products.parquet"
    )
    expected += [
        compute_totals("products", "FROM products", "product_quantity"),
        compute_totals("staff", "FROM staff", "salary"),
        compute_totals("shop_sales", "FROM shop_sales", "quantity"),
        *(
            compute_totals(name, f"FROM {name}")
            for name in ("new_products", "customers", "shops")
        ),
        compute_totals("customer_age", get_job_sql("customer_age"), "age"),
        compute_totals("staff_per_shop", get_job_sql("staff_per_shop"), "staff_number"),
        compute_totals("sales_detail", get_job_sql("sales_detail"), "total_amount"),
        compute_totals(
            "latest_month_growth", get_job_sql("latest_month_growth"), "total_sales"
        ),
    ]

    descriptions = dict([JOB_OPTIONS["update_description"].values()])
    as_of = JOB_OPTIONS["customer_age"]["as_of"]
    assert_rows(
        warehouse_run(spark, input_dir, warehouse, as_of, descriptions), expected
    )
    assert not warehouse.has("report_sales_detail")
    expected_catalogue = query_duckdb(str(tmp_path), get_job_sql("update_description"))
    assert_rows(warehouse.table(CATALOGUE).read(), collect_rows(expected_catalogue))
    assert spark.catalog.getTable(f"{warehouse.database}.vw_sales").tableType == "VIEW"


def test_spark_job_count_per_delivery_is_bounded(spark, small):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "restock")
    try:
        restock_cycle(spark, small)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    [(delivery_count,)] = select(
        small, "SELECT count(DISTINCT batch_no) FROM new_products"
    )
    assert len(sc.statusTracker().getJobIdsForGroup("restock")) <= 7 * delivery_count
