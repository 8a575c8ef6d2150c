"""Example-based tests for the core reports. All personal data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows, make_df, collect_rows, write_tables
from tillhouse.reports.customers import with_age
from tillhouse.reports.monthly import (
    latest_month_growth,
    latest_month_in_year,
    monthly_growth,
)
from tillhouse.reports.sales_view import sales_detail, sales_preview
from tillhouse.reports.stock import stock_valuation
from tillhouse.retail import CUSTOMERS, PRODUCTS

CUSTOMER_ROW = (
    1,
    "Ann Lee",
    "QA1",
    "ann@example.com",
    7,
    date(2000, 2, 29),
    "Female",
    "Premium",
    "Active",
)
STAFF_ROW = (
    1,
    "HOME",
    "Kit Orr",
    "",
    "",
    date(1990, 1, 1),
    date(2020, 1, 1),
    "",
    Decimal(1),
    "Left",
)
SHOPS = [
    (shop_id, f"{shop_id} shop", "", "", "", "", "", 1, "")
    for shop_id in ("HOME", "AWAY")
]


def make_product(price, stock=1):
    return (price, "Mug", "plain", "Home", Decimal(price), "white", stock)


def write_purchase_tables(output_dir, *purchases):
    """Write input tables for one customer's purchases, each given as (year, month, price, units)."""
    sales = [
        (n, datetime(year, month, 5), price, units, 1, None, None)
        for n, (year, month, price, units) in enumerate(purchases)
    ]
    products = [
        make_product(price) for price in {purchase[2] for purchase in purchases}
    ]
    return write_tables(
        output_dir, shop_sales=sales, products=products, customers=[CUSTOMER_ROW]
    )


def test_stock_valuation_uses_unrounded_price(spark):
    rows = [
        make_product("4.50", 3),
        make_product("4.50", -3),
        make_product("24.99", 100),
    ]
    products_df = make_df(spark, PRODUCTS, rows)
    valuation_df = stock_valuation(spark, {"products": products_df}).select(
        "price", "revenue"
    )
    assert_rows(valuation_df, [(5.0, 14.0), (5.0, -14.0), (25.0, 2499.0)])


@pytest.mark.parametrize(
    ("as_of", "age"),
    [
        ("2023-02-27", 22),
        ("2023-02-28", 23),
        ("2024-02-28", 23),
        ("2024-02-29", 24),
        ("2000-02-28", -1),
    ],
)
def test_age_handles_leap_day_birthday(spark, as_of, age):
    assert (
        with_age(make_df(spark, CUSTOMERS, [CUSTOMER_ROW]), date.fromisoformat(as_of))
        .first()
        .age
        == age
    )


def test_age_uses_current_date_by_default(spark):
    assert date.today().year - 2000 - with_age(
        make_df(spark, CUSTOMERS, [CUSTOMER_ROW])
    ).first().age in (0, 1)


def test_growth_rounds_only_the_sales_difference(spark, tmp_path):
    units = {(1, "24.99"): 27, (2, "24.99"): 16, (3, "24.99"): 1}
    units |= {(1, "29.99"): 16, (2, "29.99"): 21}
    input_dir = write_purchase_tables(
        tmp_path, *((2026, *key, quantity) for key, quantity in units.items())
    )
    assert_rows(
        monthly_growth(spark, input_dir),
        [
            (2026, "Jan", 1, 1154.57, None),
            (2026, "Feb", 2, 1029.63, -125 / 1154.57),
            (2026, "Mar", 3, 24.99, -1005 / 1029.63),
        ],
    )
    latest_month_df = latest_month_growth(spark, input_dir, separate_maxima=True)
    assert_rows(latest_month_df, [(2026, "Mar", 24.99, -1005 / 1029.63)])


def test_latest_month_handles_gaps_and_year_boundaries(spark, tmp_path):
    input_dir = write_purchase_tables(
        tmp_path, (2024, 11, "100", 1), (2024, 12, "150.40", 1), (2025, 2, "75", 1)
    )
    assert_rows(
        latest_month_growth(spark, input_dir), [(2025, "Feb", 75.0, -75 / 150.40)]
    )
    assert latest_month_growth(spark, input_dir, separate_maxima=True).isEmpty()
    assert_rows(
        latest_month_in_year(spark, input_dir),
        [(2024, "Dec", 150.40, 0.5), (2025, "Feb", 75.0, None)],
    )


def test_preview_reaches_row_limit_when_most_sales_are_unmatched(spark, tmp_path):
    sales = [
        (n, None, "2", 3, 1 if n % 400 == 0 else None, 1, "AWAY") for n in range(6000)
    ]
    input_dir = write_tables(
        tmp_path,
        shop_sales=sales,
        products=[make_product("2")],
        customers=[CUSTOMER_ROW],
        staff=[STAFF_ROW],
        shops=SHOPS,
    )
    expected_values = (None, "Ann Lee", "2", "plain", 3, 6.0, "Kit Orr", "AWAY shop")
    assert collect_rows(sales_preview(spark, input_dir)) == [
        (n, *expected_values) for n in range(0, 4000, 400)
    ]
    assert (
        sales_detail(spark, input_dir).count() == spark.table("vw_sales").count() == 15
    )
