"""Row factories for handwritten test cases. All people and places are fictional."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.support import INPUT_SPECS, make_df

NOON = datetime(2025, 5, 5, 12)


def make_input_dfs(spark, **rows):
    """Return a DataFrame for every input table; unspecified tables are empty."""
    assert rows.keys() <= INPUT_SPECS.keys()
    return {
        name: make_df(spark, spec, rows.get(name, []))
        for name, spec in INPUT_SPECS.items()
    }


def product(code="A", price="2.00", stock=10, name="Mug", category="Home"):
    return (code, name, "plain", category, Decimal(price), "white", stock)


def customer(number, name="Ann Lee", email="ann@example.com", status="Active"):
    return (
        number,
        name,
        "QA1 1AA",
        email,
        700,
        date(2000, 6, 1),
        "Female",
        "Standard",
        status,
    )


def make_shop(shop_id="BRN001", name="Harbour"):
    return (
        shop_id,
        name,
        "1 Way",
        "Velmouth",
        "Velshire",
        "Avrenmark",
        "QA1",
        1,
        "a@example.com",
    )


def make_staff(number, shop_id="BRN001", name="Kit Orr", salary=100, status="Active"):
    dates = (date(1990, 1, 1), date(2020, 1, 1))
    return (
        number,
        shop_id,
        name,
        "kit@example.com",
        "Male",
        *dates,
        "",
        Decimal(salary),
        status,
    )


def sale(number, at=NOON, code="A", units=1, buyer=1, by=1, shop_id="BRN001"):
    return (number, at, code, units, buyer, by, shop_id)


def make_delivery(line_id, batch=1, at=NOON, code="A", price="2.00", units=5):
    return (line_id, batch, at, *product(code, price, units))


def make_pos_line(
    line_id, batch, at="2026-03-16 08:00:00", units="1", shop_id="BRN001"
):
    return (line_id, batch, at, "A", units, 1, 1, shop_id)
