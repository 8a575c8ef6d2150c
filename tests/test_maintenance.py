"""Tests for the persisted output and rerun behaviour of maintenance jobs."""

from functools import partial

import pytest
from pyspark.sql.functions import rand

from tests.support import (
    INPUT_SPECS,
    assert_rows,
    job,
    run_with_crashes,
    query_duckdb,
    reopen_warehouse,
    collect_rows,
    select,
)
from tillhouse.audits.keys import foreign_key_audit
from tillhouse.maintenance import corrections, marts, repairs
from tillhouse.maintenance.sampling import star_sample
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES
from tillhouse.sources import read
from tillhouse.statements import build_sql_statement


def read_tables_with_change(spark, input_dir, table_name, transform):
    """Read all input tables as DataFrames and apply `transform` to the named table."""
    tables = {
        table: read(spark, input_dir, spec) for table, spec in INPUT_SPECS.items()
    }
    return tables | {table_name: transform(tables[table_name])}


@pytest.mark.parametrize(
    ("name", "spec"),
    [
        ("update_description", PRODUCTS),
        ("update_sales_where", SALES),
        ("apply_product_edits", PRODUCTS),
        ("customer_upsert", CUSTOMERS),
        ("add_missing_products", PRODUCTS),
        ("repair_sale_keys", SALES),
    ],
)
def test_job_is_idempotent(spark, warehouse, awkward, name, spec):
    first_run_rows = collect_rows(job(name)(spark, awkward, warehouse))
    job(name)(spark, awkward, warehouse)
    assert_rows(reopen_warehouse(warehouse).table(spec).read(), first_run_rows)


def test_rejects_null_description(spark, awkward):
    with pytest.raises(ValueError, match="description"):
        corrections.update_description(
            spark, awkward, product_code="A", description=None
        )


def test_product_deduplication_reconciles_with_source_after_crashes(
    spark, warehouse, awkward
):
    repaired_warehouse = run_with_crashes(
        warehouse, partial(repairs.repair_repeated_products, spark, awkward)
    )
    removed_rows = collect_rows(spark.table(f"{warehouse.database}.products_removed"))
    reconstructed_rows = collect_rows(repaired_warehouse.table(PRODUCTS).read())
    reconstructed_rows += [row[:-1] for row in removed_rows for _ in range(row[-1])]
    assert_rows(read(spark, awkward, PRODUCTS), reconstructed_rows)


def test_sales_deduplication_reconciles_with_source_after_crashes(
    spark, warehouse, awkward
):
    repaired_warehouse = run_with_crashes(
        warehouse, partial(repairs.remove_repeated_sales, spark, awkward)
    )
    removed_df = spark.table(f"{warehouse.database}.shop_sales_removed").select(
        SALES.columns
    )
    assert_rows(
        repaired_warehouse.table(SALES).read().union(removed_df),
        read(spark, awkward, SALES),
    )


def test_single_month_export_overwrites_only_its_partition(spark, warehouse, awkward):
    manifest = collect_rows(marts.sales_mart_export(spark, awkward, warehouse))
    mart_name = f"{warehouse.database}.sales_mart"
    original_files = set(spark.table(mart_name).inputFiles())
    for month in ("2024-12", "undated"):
        assert_rows(marts.sales_mart_export(spark, awkward, warehouse, month), manifest)
    overwritten_partitions = {
        path.split("/")[-2]
        for path in original_files - set(spark.table(mart_name).inputFiles())
    }
    assert overwritten_partitions == {"sale_month=2024-12", "sale_month=undated"}


def test_full_export_overwrites_entire_mart(spark, warehouse, awkward):
    manifest = collect_rows(marts.sales_mart_export(spark, awkward, warehouse))
    dated_source = read_tables_with_change(
        spark, awkward, "shop_sales", lambda df: df.filter("sales_date IS NOT NULL")
    )
    assert_rows(
        marts.sales_mart_export(spark, dated_source, warehouse),
        [row for row in manifest if row[0] != "undated"],
    )


def test_refresh_applies_each_batch_exactly_once_after_crashes(
    spark, warehouse, awkward
):
    initial_source = read_tables_with_change(
        spark, awkward, "sales_feed", lambda df: df.filter("batch_id < 40")
    )
    marts.monthly_sales_refresh(spark, initial_source, warehouse)
    warehouse = run_with_crashes(
        warehouse, lambda w: marts.monthly_sales_refresh(spark, awkward, w)
    )
    assert_rows(
        marts.monthly_sales_refresh(spark, awkward, warehouse),
        query_duckdb(awkward, build_sql_statement(marts.monthly_sales_refresh)),
    )


def test_sample_keeps_full_history_for_ten_percent_of_customers(
    spark, warehouse, tables
):
    sample = collect_rows(star_sample(spark, tables, warehouse))
    sales = select(tables, "SELECT * FROM shop_sales")

    def get_sampling_key(sale):
        return ("sale", sale[0]) if sale[4] is None else ("customer", sale[4])

    sampled_keys = set(map(get_sampling_key, sample))
    all_keys = set(map(get_sampling_key, sales))
    assert sorted(sample) == sorted(
        sale for sale in sales if get_sampling_key(sale) in sampled_keys
    )
    for key_type in ("sale", "customer"):
        sampled_count, total_count = (
            sum(key[0] == key_type for key in keys) for keys in (sampled_keys, all_keys)
        )
        assert abs(sampled_count - total_count / 10) <= 1.5 * total_count**0.5

    orphans_before = select(tables, build_sql_statement(foreign_key_audit))
    assert set(collect_rows(foreign_key_audit(spark, warehouse))) <= set(orphans_before)


def test_sample_is_deterministic_and_requires_empty_warehouse(spark, warehouse, small):
    shuffled_source = read_tables_with_change(
        spark, small, "shop_sales", lambda df: df.repartition(7, rand(1))
    )
    assert_rows(
        star_sample(spark, shuffled_source), star_sample(spark, small, warehouse)
    )
    with pytest.raises(ValueError, match="empty warehouse"):
        star_sample(spark, small, warehouse)
