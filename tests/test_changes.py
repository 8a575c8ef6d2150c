"""Tests for change scripts, merges, erasure, archiving and key enforcement, including crash recovery."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    customer,
    make_delivery,
    make_input_dfs,
    product,
    sale,
    make_staff,
    make_shop,
    make_pos_line,
)
from tests.support import (
    assert_rows,
    make_df,
    job,
    run_with_crashes,
    reopen_warehouse,
    collect_rows,
    select,
)
from tillhouse.audits.accounts import similar_customers
from tillhouse.maintenance.accounts import merge_duplicate_customers
from tillhouse.maintenance.archive import SALES_ARCHIVE, archive_old_sales
from tillhouse.maintenance.enforcement import enforce_star_keys
from tillhouse.maintenance.restock import restock_cycle
from tillhouse.maintenance.scripts import Insert, Update, run_change_script
from tillhouse.reports.sales_view import publish_view
from tillhouse.retail import CUSTOMER_FEED, CUSTOMERS, PRODUCTS, SALES, STAR_SCHEMA
from tillhouse.sources import seeded


def test_change_script_rejects_invalid_statements_and_applies_valid_ones(
    spark, warehouse
):
    source = make_input_dfs(
        spark, products=[product("A", stock=1), product("B", stock=0)]
    )
    script = [
        Update(
            "products",
            {"product_name": "product_colour", "product_colour": "product_name"},
        ),
        Update("products", {"product_price": "nullif(product_quantity, 0)"}),
        Update("products", {"product_price": "1 / product_quantity"}),
        {
            "table": "products",
            "set": {"product_price": "'0.125'"},
            "where": "product_code = 'B'",
        },
        Update("products", {"product_price": "NULL"}, "product_code = NULL"),
        Insert("shop_sales", ["quantity"], [["2"], ["two"]]),
        Insert("shop_sales", ["sales_id"], [[9]]),
        {"table": "shop_sales", "columns": ["quantity"], "rows": [["2"], [" 3 "]]},
    ]
    log_df = run_change_script(spark, source, warehouse, statements=script)
    assert_rows(
        log_df.selectExpr("statement_no", "reason IS NULL", "rows_affected", "total"),
        [
            (1, True, 2, 4.0),
            (2, False, 0, 4.0),
            (3, False, 0, 4.0),
            (4, True, 1, 2.13),
            (5, True, 0, 2.13),
            (6, False, 0, 0.0),
            (7, False, 0, 0.0),
            (8, True, 2, 5.0),
        ],
    )
    swapped_df = (
        reopen_warehouse(warehouse)
        .table(PRODUCTS)
        .read()
        .select("product_name", "product_colour")
    )
    assert_rows(swapped_df, [("white", "Mug")] * 2)


def test_merges_similar_customers_transitively_despite_crashes(spark, warehouse):
    names = {
        5: "ann  LEE",
        3: "Ann Leeaa",
        9: "Ann Leeaaaa",
        7: "Ann Lee",
        1: "Somebody Else",
    }
    source = make_input_dfs(
        spark,
        customers=[customer(customer_id, name) for customer_id, name in names.items()],
        shop_sales=[
            sale(n, buyer=buyer) for n, buyer in enumerate([5, 5, 9, 1, None, 404])
        ],
    )
    merged_rows = [
        (5, 3, 4, False, 2, 0),
        (9, 3, 4, False, 1, 0),
        (7, 3, 4, False, 0, 0),
    ]
    survivor_rows = [(3, 3, 4, True, 0, 3), (1, 1, 1, True, 1, 1)]
    assert_rows(merge_duplicate_customers(spark, source), merged_rows + survivor_rows)

    seeded(spark, source, warehouse, CUSTOMERS, SALES)
    warehouse.table(SALES_ARCHIVE).append(make_df(spark, SALES, [sale(-1, buyer=9)]))
    recovered_warehouse = run_with_crashes(
        warehouse, partial(merge_duplicate_customers, spark, source)
    )
    sales_df = recovered_warehouse.table(SALES).read().select("sales_id", "customer_id")
    assert_rows(sales_df, enumerate([3, 3, 3, 1, None, 404]))
    assert_rows(recovered_warehouse.table(SALES_ARCHIVE).read(), [sale(-1, buyer=3)])
    removed_df = spark.table(
        f"{recovered_warehouse.database}.customers_removed"
    ).select("customer_id", "survivor_id")
    assert_rows(removed_df, [row[:2] for row in merged_rows])


def test_merge_groups_match_connected_components_of_similar_pairs(spark, awkward):
    root_by_id = {n: n for (n,) in select(awkward, "SELECT customer_id FROM customers")}
    for a, b, _ in collect_rows(similar_customers(spark, awkward)):
        min_root, max_root = sorted((root_by_id[a], root_by_id[b]))
        if min_root != max_root:
            root_by_id = {
                n: min_root if root == max_root else root
                for n, root in root_by_id.items()
            }
    merged_df = merge_duplicate_customers(spark, awkward)
    assert_rows(merged_df.select("customer_id", "survivor_id"), root_by_id.items())


@pytest.fixture
def closing(spark):
    """Return inputs where accounts 1 and 2 are closed and 2 shares its email with an active account."""
    emails = {
        1: "Secret@example.com ",
        2: "shared@example.com",
        3: "SHARED@example.com",
    }
    feed_emails = [
        "secret@example.com",
        " SECRET@example.com",
        "shared@example.com",
        None,
    ]
    return make_input_dfs(
        spark,
        customers=[
            customer(n, "", e, "Closed" if n < 3 else "Active")
            for n, e in emails.items()
        ],
        customer_feed=[
            (n, 1, None, None, email, *[None] * 5)
            for n, email in enumerate(feed_emails)
        ],
        shop_sales=[sale(n, buyer=buyer) for n, buyer in enumerate([1, 1, 3, 404])],
        sales_feed=[make_pos_line(1, 1)],
    )


def find_files_containing(warehouse, text):
    files = Path(warehouse.location.removeprefix("file:")).rglob("*.parquet")
    return [
        file
        for file in files
        if text in str(pq.ParquetFile(file).read().to_pylist()).lower()
    ]


def test_erasure_leaves_no_erased_data_in_files_it_writes(spark, warehouse, closing):
    for _ in range(2):
        assert_rows(
            job("erase_customers")(spark, closing, warehouse),
            [(1, 2, 1, 2), (2, 0, 0, 0)],
        )
    assert not find_files_containing(warehouse, "secret")
    reopened_warehouse = reopen_warehouse(warehouse)
    assert_rows(
        reopened_warehouse.table(SALES).read().select("customer_id"),
        [(None,), (None,), (3,), (404,)],
    )
    assert_rows(
        reopened_warehouse.table(CUSTOMER_FEED.lines).read().select("line_id"),
        [(2,), (3,)],
    )


def test_erasure_resumes_after_crashes_and_lists_superseded_folders(
    spark, warehouse, closing
):
    job("load_customers")(spark, closing, warehouse)
    recovered_warehouse = run_with_crashes(
        warehouse, partial(job("erase_customers"), spark, closing)
    )
    assert_rows(
        job("erase_customers")(spark, closing, recovered_warehouse),
        [(1, 2, 1, 2), (2, 0, 0, 0)],
    )
    [superseded_table] = recovered_warehouse.existing("erasure_superseded_folders")
    superseded_folders = {folder for (folder,) in collect_rows(superseded_table.read())}
    assert (
        set()
        < {
            f"file:{file.parent}"
            for file in find_files_containing(recovered_warehouse, "secret")
        }
        <= superseded_folders
    )


def test_archiving_stores_each_sale_exactly_once_despite_crashes(spark, warehouse):
    timestamps = [
        datetime(2023, 1, 9),
        datetime(2024, 3, 14, 23),
        datetime(2024, 3, 15),
        None,
    ]
    source = make_input_dfs(
        spark, shop_sales=[sale(n, ts) for n, ts in enumerate(timestamps)]
    )
    for cutoff in (date(2023, 6, 1), date(2024, 3, 15)):
        run_archive = partial(archive_old_sales, spark, source, cutoff=cutoff)
        warehouse = run_with_crashes(warehouse, run_archive)
    locations_df = run_archive(warehouse).select("sales_id", "stored_in")
    assert_rows(locations_df, enumerate(["archive", "archive", "fact", "fact"]))


def test_quarantining_orphaned_staff_cascades_to_their_sales(spark, warehouse):
    source = make_input_dfs(
        spark,
        products=[product(), product()],
        shops=[make_shop()],
        staff=[make_staff(1), make_staff(2, "nowhere")],
        shop_sales=[
            sale(1, buyer=None),
            sale(2, buyer=None, by=2),
            sale(3, code="a", by=2),
        ],
    )
    assert_rows(
        enforce_star_keys(spark, source, warehouse).filter("rows_set_aside > 0"),
        [
            ("products", "A", 1, 1, "repeated_key"),
            ("staff", "2", 0, 1, "no_shop"),
            ("shop_sales", "2", 0, 1, "no_staff"),
            ("shop_sales", "3", 0, 1, "no_product"),
        ],
    )
    assert_rows(
        enforce_star_keys(spark, warehouse).select("rows_set_aside"), [(0,)] * 4
    )
    with pytest.raises(ValueError, match="of its own"):
        enforce_star_keys(spark, warehouse, warehouse)


def test_published_view_reflects_table_updates_across_sessions(spark, warehouse):
    source = make_input_dfs(
        spark,
        products=[product(price="2.00")],
        customers=[customer(1)],
        shops=[make_shop()],
        staff=[make_staff(1)],
        shop_sales=[sale(1, units=3), sale(2, code="B")],
        new_products=[
            make_delivery(1, price="5.00"),
            make_delivery(2, code="B", price="7.00"),
        ],
    )
    seeded(spark, source, warehouse, *STAR_SCHEMA)
    for _ in range(2):
        assert_rows(publish_view(spark, warehouse).select("total_amount"), [(6.0,)])
    assert all(warehouse.table(spec).revision() == 1 for spec in STAR_SCHEMA)
    restock_cycle(spark, source, warehouse)
    for current_warehouse in (warehouse, reopen_warehouse(warehouse)):
        view_df = spark.newSession().table(f"{current_warehouse.database}.vw_sales")
        assert_rows(view_df.select("total_amount"), [(15,), (7,)])
