"""Tests for audits, loads and reports on small datasets with hand-calculated results."""

from datetime import date, datetime, timedelta

from tests.rows import (
    NOON,
    customer,
    make_delivery,
    make_input_dfs,
    product,
    sale,
    make_staff,
    make_shop,
    make_pos_line,
)
from tests.support import assert_rows, job
from tillhouse.reports.customers import customer_age


def run(spark, name, **rows):
    return job(name)(spark, make_input_dfs(spark, **rows))


def make_feed_line(line_id, batch_id, values):
    return (
        line_id,
        batch_id,
        *(None if value is None else str(value) for value in values),
    )


FEEDS = {
    "product_feed": [
        make_feed_line(1, 1, product()),
        make_feed_line(2, 2, product(name=None)),
    ],
    "customer_feed": [
        make_feed_line(2, 1, customer(0, "Second")[1:]),
        make_feed_line(1, 2, customer(0, "First")[1:]),
        make_feed_line(3, 3, customer(0, "Sound")[1:]),
        make_feed_line(4, 3, customer(0, None)[1:]),
    ],
    "shop_feed": [
        make_feed_line(1, 1, make_shop("BRN009")[:-1]),
        make_feed_line(2, 2, make_shop("X" * 19)[:-1]),
    ],
    "staff_feed": [make_feed_line(1, 1, make_staff(0, "nowhere", salary="1.005")[1:])],
    "sales_feed": [
        make_pos_line(1, 1),
        make_pos_line(1, 1),
        make_pos_line(2, 2, shop_id="X" * 21),
    ],
}


def test_star_load(spark):
    assert_rows(
        run(spark, "star_load", **FEEDS),
        [
            ("products", 1, 1, 1, 1, None),
            ("customers", 2, 2, 2, 1, 2),
            ("shops", 3, 1, 1, 1, None),
            ("staff", 4, 1, 0, 0, 1),
            ("shop_sales", 5, 2, 1, 1, 2),
        ],
    )


def test_loads_assign_ids_derive_emails_and_round_salaries(spark):
    customers_df = run(spark, "load_customers", customers=[customer(40)], **FEEDS)
    expected = [(40, "Ann Lee"), (41, "First"), (42, "Second")]
    assert_rows(customers_df.select("customer_id", "customer_name"), expected)
    assert_rows(
        run(spark, "load_shops", **FEEDS).select("shop_email"),
        [("BRN009@example.com",)],
    )
    staff_df = run(spark, "load_staff", **FEEDS)
    assert_rows(
        staff_df.selectExpr("staff_id", "shop_id", "string(salary)"),
        [(1, "nowhere", "1.01")],
    )


def test_feed_audits_detect_null_and_length_violations(spark):
    nulls_df = run(spark, "not_null_audit", **FEEDS).filter("null_count > 0")
    assert_rows(
        nulls_df.drop("table_name"),
        [("product_name", 2, 1, 1), ("customer_name", 4, 1, 1)],
    )
    too_long_df = run(spark, "varchar_audit", **FEEDS).filter("too_long > 0")
    assert_rows(
        too_long_df.drop("table_name"),
        [("shop_email", 30, 1, 31), ("shop_id", 20, 1, 21)],
    )


def test_abc_class_uses_cumulative_share_of_preceding_products(spark):
    units = {"A": 79, "B": 16, "C": 5, "D": -1}
    classes_df = run(
        spark,
        "product_abc_classes",
        products=[product(code, "1.00") for code in units],
        shop_sales=[
            sale(n, code=code, units=units[code]) for n, code in enumerate(units)
        ],
    )
    expected = [("A", 0.79, "A"), ("B", 0.95, "A"), ("C", 1.0, "C"), ("D", None, "C")]
    assert_rows(classes_df.drop("revenue"), expected)


def test_staged_product_code_must_be_unique_within_delivery(spark):
    violations_df = run(
        spark,
        "primary_key_audit",
        products=[product("A"), product("A", stock=1), product("a")],
        new_products=[
            make_delivery(1, batch=1),
            make_delivery(2, batch=2),
            make_delivery(3, batch=2),
        ],
    )
    assert_rows(
        violations_df, [("products", None, "A", 2), ("new_products", 2, "A", 2)]
    )


def test_customer_age_as_of_date_defaults_to_today(spark):
    source = make_input_dfs(spark, customers=[customer(1)])
    today = date.today()
    assert customer_age(spark, source).first().age == today.year - 2000 - (
        today.month < 6
    )
    assert customer_age(spark, source, date(2026, 2, 28)).first().age == 25


def test_payroll_counts_active_staff_and_sales_in_reporting_year(spark):
    payroll_df = run(
        spark,
        "shop_payroll",
        shops=[make_shop(), make_shop("BRN002")],
        staff=[
            make_staff(1, salary=10),
            make_staff(2, salary=30),
            make_staff(3, status="Left"),
        ],
        products=[product(price="2.00")],
        shop_sales=[sale(1, units=40), sale(2, datetime(2026, 1, 1))],
    )
    empty_shop_row = ("BRN002", 0, 0.0, None, 0.0, None, None)
    assert_rows(
        payroll_df, [("BRN001", 2, 40.0, 20.0, 80.0, 40.0, 0.5), empty_shop_row]
    )


def test_refund_audit_flags_excess_and_unmatched_refunds(spark):
    quantities = [1, -1, -1, 2, -2]
    sales = [
        sale(n, NOON + timedelta(days=n), units=qty) for n, qty in enumerate(quantities)
    ]
    sales += [sale(5, code="B", units=-1), sale(6, buyer=None, units=-1)]
    expected = {1: "matched", 2: "exceeds_purchase", 4: "matched", 5: "no_purchase"}
    audit_df = run(spark, "refund_audit", shop_sales=sales).select(
        "sales_id", "finding"
    )
    assert_rows(audit_df, [*expected.items(), (6, "untraceable")])


def test_surplus_salary_counts_only_additional_active_records(spark):
    staff = [
        make_staff(1, status="Left"),
        make_staff(2, name=" kit ORR"),
        make_staff(3),
        make_staff(4, name="Kit"),
    ]
    duplicates_df = run(spark, "repeated_staff", staff=staff)
    assert_rows(
        duplicates_df.select(
            "staff_id", "first_staff_id", "entries", "surplus", "surplus_salary"
        ),
        [(1, 1, 3, False, 0), (2, 1, 3, True, 0), (3, 1, 3, True, 100)],
    )


def test_stock_ageing_allocates_unsold_stock_to_latest_deliveries(spark):
    staged_at = datetime(2026, 2, 27, 23)
    ageing_df = run(
        spark,
        "stock_ageing",
        products=[product("A", stock=2), product("B", stock=4), product("C", stock=0)],
        new_products=[
            *(make_delivery(line, at=staged_at, units=5) for line in (1, 2, 3)),
            make_delivery(4, at=datetime(2026, 3, 1)),
            make_delivery(5, at=staged_at - timedelta(days=9), code="B", units=1),
        ],
        shop_sales=[sale(1, units=10), sale(2, None, units=99)],
    )
    expected = [("A", 3, 5, 1), ("A", 2, 2, 1), ("B", 5, 1, 10), ("B", None, 4, None)]
    assert_rows(ageing_df.drop("staged_at"), expected)


def test_domain_audit_requires_full_regex_match(spark):
    codes = ["12345/67/890", "12345/67/890\n", "12345/67/890\n", "", None]
    sales = [sale(n, code=code) for n, code in enumerate(codes)]
    violations_df = run(
        spark, "value_domain_audit", shop_sales=sales, shops=[make_shop("brn001")]
    )
    assert_rows(
        violations_df.drop("column_name"),
        [("shop_sales", codes[1], 2), ("shop_sales", "", 1), ("shops", "brn001", 1)],
    )


def test_each_invalid_value_is_reported_once(spark):
    assert_rows(
        run(spark, "feed_fault_report", **FEEDS),
        [
            ("product_feed", 2, "product_name", 2, "missing", None),
            ("customer_feed", 4, "customer_name", 3, "missing", None),
            ("shop_feed", 2, "shop_email", 2, "too_long", "X" * 19 + "@example.com"),
            ("sales_feed", 2, "shop_id", 2, "too_long", "X" * 21),
        ],
    )


def test_typed_ingest_sets_only_invalid_values_to_null(spark):
    lines = [
        make_pos_line(1, 1, at=" 2025-05-05 12:00:00 ", units="007"),
        make_pos_line(2, 1, at="2025-02-30 12:00:00", units=""),
        make_pos_line(3, 1, at=None, units="-2", shop_id="X" * 21),
    ]
    typed_df = run(spark, "typed_ingest", sales_feed=lines)
    assert_rows(
        typed_df.select("sales_date", "quantity", "shop_id", "faulty_columns"),
        [
            (NOON, 7, "BRN001", ""),
            (None, None, "BRN001", "sales_date,quantity"),
            (None, -2, None, "shop_id"),
        ],
    )


def test_households_link_transitively_and_ignore_unknown_contacts(spark):
    contacts = [
        ("a@example.com", 1),
        ("b@example.com", 1),
        (" B@example.com", 0),
        ("", 0),
        ("", 0),
    ]
    accounts = [
        (*customer(n)[:3], *contact, *customer(n)[5:])
        for n, contact in enumerate(contacts)
    ]
    assert_rows(
        run(spark, "customer_households", customers=accounts),
        [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)],
    )


def test_basket_reports_ignore_refunds_and_repeat_purchases(spark):
    purchases = [
        (buyer, code) for buyer in range(8) for code in ("ABC" if buyer < 5 else "AA")
    ]
    sales = [
        sale(n, code=code, buyer=buyer) for n, (buyer, code) in enumerate(purchases)
    ]
    sales += [sale(-1, code="B", buyer=7, units=-1), sale(-2, code="B", buyer=None)]
    assert_rows(
        run(spark, "products_bought_together", shop_sales=sales),
        [
            *(("A", code, 5, 8, 5, 5 / 8, 1.0) for code in "BC"),
            ("B", "C", 5, 5, 5, 1.0, 8 / 5),
        ],
    )
    assert_rows(
        run(spark, "frequent_product_sets", shop_sales=sales), [("A|B|C", 3, 5, 5 / 8)]
    )
    assert_rows(
        run(spark, "product_centrality", shop_sales=sales),
        [(c, 2, 1 / 3) for c in "ABC"],
    )


def test_large_identity_gap_is_reported_as_single_range(spark):
    rows = {"customers": map(customer, (1, 2, 5)), "shop_sales": map(sale, (7, 10**10))}
    assert_rows(
        run(spark, "identity_gaps", **rows),
        [("customers", 3, 4, 2), ("shop_sales", 8, 10**10 - 1, 10**10 - 8)],
    )


def test_identity_keys_and_late_sales_use_event_time(spark):
    timestamps = [
        NOON,
        None,
        NOON - timedelta(hours=24),
        datetime(2025, 4, 30, 23),
        NOON,
    ]
    sales = [sale(n, ts) for n, ts in enumerate(timestamps)]
    keys_df = run(spark, "identity_keys", shop_sales=sales)
    assert_rows(keys_df.drop("sales_date"), enumerate([3, 5, 2, 1, 4]))
    late_df = run(spark, "late_sales", shop_sales=sales)
    assert_rows(late_df, [(3, "BRN001", timestamps[3], NOON, 5, True)])


def test_merge_preview_flags_only_duplicates_within_delivery(spark):
    lines = [
        make_delivery(1),
        make_delivery(2),
        make_delivery(3, 1, code="b"),
        make_delivery(4, 2, code="b"),
    ]
    assert_rows(
        run(spark, "merge_preview", products=map(product, "AAB"), new_products=lines),
        [
            ("A", "matched", 2, 2, 20, 10, True),
            ("B", "target_only", 1, 0, 10, 0, False),
            ("b", "source_only", 0, 2, 0, 10, False),
        ],
    )


def test_price_history_starts_new_period_when_price_reverts(spark):
    days = [NOON + timedelta(days=n) for n in range(4)]
    staged_prices = [(0, "2"), (1, "9"), (1, "2"), (2, "3"), (3, "2")]
    lines = [
        make_delivery(n, at=days[day], price=price)
        for n, (day, price) in enumerate(staged_prices)
    ]
    assert_rows(
        run(spark, "price_history", new_products=lines),
        [
            ("A", 1, 2, days[0], days[2]),
            ("A", 2, 3, days[2], days[3]),
            ("A", 3, 2, days[3], None),
        ],
    )


def test_shop_email_comparison_is_case_sensitive(spark):
    contacts_df = run(spark, "shop_contacts", shops=[make_shop("a"), make_shop("A")])
    assert_rows(
        contacts_df.select("derived_email", "email_matches"),
        [("a@example.com", True), ("A@example.com", False)],
    )


def test_stock_ledger_uses_catalogue_stock_as_opening_balance(spark):
    refunded_at = NOON + timedelta(days=3)
    sales = [
        sale(1, units=30),
        sale(2, refunded_at, units=-2),
        sale(3, None),
        sale(4, code="B"),
    ]
    rows = {
        "products": map(product, "AA"),
        "new_products": [make_delivery(1)],
        "shop_sales": sales,
    }
    assert_rows(
        run(spark, "stock_ledger", **rows),
        [
            ("A", NOON.date(), 5, 30, -5),
            ("A", refunded_at.date(), 0, -2, -3),
            ("B", NOON.date(), 0, 1, -1),
        ],
    )


def test_rollup_counts_distinct_codes_and_sums_all_stock(spark):
    catalogue = [product(), product(price="0.25", stock=-2, category="Toys")]
    assert_rows(
        run(spark, "stock_value_rollup", products=catalogue),
        [
            ("both", "Home", "white", 1, 10, 20.0),
            ("both", "Toys", "white", 1, -2, -0.5),
            ("category", "Home", None, 1, 10, 20.0),
            ("category", "Toys", None, 1, -2, -0.5),
            ("colour", None, "white", 1, 8, 19.5),
            ("total", None, None, 1, 8, 19.5),
        ],
    )


def test_trading_hours_preserve_timestamps_in_dst_gap(spark):
    dst_gap_sale = sale(4, datetime(2025, 3, 30, 1, 30), units=None, by=None)
    sales = [
        sale(1, units=3),
        sale(2, units=-1),
        sale(3, by=2),
        dst_gap_sale,
        sale(5, None),
    ]
    assert_rows(
        run(spark, "trading_hours", shop_sales=sales),
        [("BRN001", 1, 12, 3, 3, 2, 0.75), ("BRN001", 7, 1, 1, 0, 0, 0.25)],
    )


def test_expected_salary_matches_least_squares_fit(spark):
    staff = [
        (
            *make_staff(days)[:6],
            date(2026, 2, 28) - timedelta(days),
            *make_staff(days, salary=salary)[7:],
        )
        for days, salary in enumerate([100, 400, 400])
    ]
    predictions_df = run(spark, "salary_model", staff=staff).select(
        "service_days", "expected_salary"
    )
    assert_rows(predictions_df, enumerate([150.0, 300.0, 450.0]))
