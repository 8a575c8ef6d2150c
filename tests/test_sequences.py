"""Tests that consecutive jobs on one persistent warehouse never lose, duplicate or corrupt data."""

from datetime import date
from decimal import Decimal

import pytest

from tests.rows import (
    customer,
    make_delivery,
    make_input_dfs,
    product,
    sale,
    make_shop,
    make_pos_line,
)
from tests.support import assert_rows, job, reopen_warehouse, collect_rows
from tillhouse.loading.resumable import load_new_sales
from tillhouse.maintenance.marts import monthly_sales_refresh
from tillhouse.maintenance.repairs import add_missing_products, repair_sale_keys
from tillhouse.maintenance.restock import Restock, restock_backlog_merge, restock_cycle
from tillhouse.plans.runs import star_load
from tillhouse.reports.shops import shop_payroll
from tillhouse.retail import PRODUCTS, SALES
from tillhouse.sources import seeded

AMBIGUOUS_DELIVERIES = [
    make_delivery(1, units=1),
    make_delivery(2, batch=2, units=10),
    make_delivery(3, batch=2, units=100),
]


def get_stock_by_product(products_df):
    return dict(collect_rows(products_df.select("product_code", "product_quantity")))


@pytest.fixture
def refused(spark, warehouse):
    """A warehouse whose restock cycle merged the first delivery batch and rejected the second."""
    source = make_input_dfs(
        spark, products=[product(stock=0)], new_products=AMBIGUOUS_DELIVERIES
    )
    assert get_stock_by_product(restock_cycle(spark, source, warehouse)) == {"A": 1}
    return reopen_warehouse(warehouse)


@pytest.mark.parametrize("still_sent", [AMBIGUOUS_DELIVERIES, []])
def test_backlog_merge_applies_rejected_deliveries(spark, refused, still_sent):
    assert_rows(Restock(refused).rejects.read().select("line_id"), [(2,), (3,)])
    for _ in range(2):
        merged_df = restock_backlog_merge(
            spark, make_input_dfs(spark, new_products=still_sent), refused
        )
        assert get_stock_by_product(merged_df) == {"A": 111}


def test_restock_merges_corrected_batch_and_quarantines_changed_batch(spark, refused):
    source = make_input_dfs(
        spark,
        new_products=[
            *AMBIGUOUS_DELIVERIES[:2],
            make_delivery(4, batch=1, units=1_000),
        ],
    )
    for _ in range(2):
        assert get_stock_by_product(restock_cycle(spark, source, refused)) == {"A": 11}
    quarantined_df = Restock(refused).rejects.read().filter("outcome = 'changed'")
    assert_rows(quarantined_df.select("line_id"), [(1,), (4,)])


def test_jobs_handle_stock_above_int32_max(spark, warehouse):
    source = make_input_dfs(
        spark,
        products=[product(stock=2**31 - 1)],
        new_products=[make_delivery(1, units=1)],
    )
    restock_cycle(spark, source, warehouse)
    for name in ("update_description", "apply_product_edits", "load_products"):
        assert get_stock_by_product(job(name)(spark, source, warehouse)) == {"A": 2**31}


def test_initial_load_is_not_repeated_and_is_partitioned_by_month(
    spark, warehouse, capsys
):
    months = ("2024-12", "2025-01", "2025-02")
    lines = [
        make_pos_line(n, n, f"{month}-05 10:00:00") for n, month in enumerate(months)
    ]
    source = make_input_dfs(spark, sales_feed=lines)
    star_load(spark, source, warehouse)
    assert load_new_sales(spark, source, warehouse).count() == 3
    fact_table = warehouse.table(SALES)
    assert fact_table.read().count() == 3

    files_before = set(fact_table.read().inputFiles())
    update_params = {
        "from_shop": "BRN001",
        "to_shop": "BRN002",
        "since": date(2025, 2, 1),
    }
    job("update_sales_where")(spark, source, warehouse, **update_params)
    [rewritten_file] = files_before - set(fact_table.read().inputFiles())
    assert "segment=2025-02" in rewritten_file

    shop_payroll(spark, warehouse).explain("formatted")
    filters = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "PartitionFilters" in line
    ]
    assert "2025-01" in filters[0] and "2025-12" in filters[0]


def test_incremental_load_handles_batch_arriving_in_two_parts(spark, warehouse):
    early = [
        make_pos_line(1, 1, units="1"),
        make_pos_line(2, 2, units="x"),
        make_pos_line(3, 3, units="10"),
    ]
    late = [
        make_pos_line(4, 1, units="100"),
        make_pos_line(5, 2, units="1000"),
        make_pos_line(6, 3, units="x"),
    ]
    for lines in (early, early + late, late):
        source = make_input_dfs(
            spark, sales_feed=lines, products=[product()], customers=[customer(1)]
        )
        load_new_sales(spark, source, warehouse)
        totals_df = monthly_sales_refresh(spark, source, warehouse)
    assert_rows(warehouse.table(SALES).read().select("quantity"), [(1,), (10,), (100,)])
    quarantined_df = spark.table(f"{warehouse.database}.sales_feed_rejects")
    assert_rows(quarantined_df.select("line_id"), [(2,), (5,), (6,)])
    assert_rows(totals_df.select("total_after"), [(111 * 2.0,)])


def test_repairs_use_warehouse_tables_instead_of_stale_input(spark, warehouse):
    codes = ["ab", "AB", "cd ", "new"]
    seed_source = make_input_dfs(
        spark,
        products=[product(code) for code in ("ab", "AB", "CD")],
        shop_sales=[sale(n, code=code) for n, code in enumerate(codes)],
    )
    seeded(spark, seed_source, warehouse, PRODUCTS, SALES)
    stale_source = make_input_dfs(spark, products=[product("AB")], shops=[make_shop()])

    repaired_df = repair_sale_keys(spark, stale_source, warehouse)
    assert_rows(
        repaired_df.select("sales_id", "product_code"),
        enumerate(["ab", "AB", "CD", "new"]),
    )
    assert_rows(
        spark.table(f"{warehouse.database}.shop_sales_mistyped"), [sale(2, code="cd ")]
    )
    products_df = add_missing_products(spark, stale_source, warehouse)
    added_df = products_df.filter("product_name = 'Unknown'").select(
        "product_code", "product_price"
    )
    assert_rows(added_df, [("new", Decimal(0))])


def test_models_run_after_restock_in_same_session(spark, refused, small):
    for name in ("customer_lapse_model", "customer_segments"):
        assert collect_rows(job(name)(spark, small))
