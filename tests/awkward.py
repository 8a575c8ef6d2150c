"""Small input tables covering edge cases: nulls, duplicates, ties, hot keys and extreme values.

All names, emails, phone numbers and deliberately corrupted text are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

INT_MAX = 2**31 - 1
HOT_PRODUCT_CODE = "10001/01/001"
PRODUCT_CODES = [f"2/{number:03d}" for number in range(150)]
EDGE_CASE_CODES = ["", " 2/001", "2/001 ", "é", "～", "\U0001f6d2", "never listed"]
SHOP_IDS = ["BRN001", "BRN002", "BRN003", "BRN004", "brn002", "BRN002 ", ""]
PRICES = [
    Decimal(text)
    for text in ("0.00", "0.50", "4.50", "-2.50", "24.99", "24.99", "999.95")
]
BIRTH_DATES = [
    date.fromisoformat(day)
    for day in ("2000-02-29", "1985-02-28", "1900-01-01", "1995-03-01", "2061-07-19")
]

# Month ends, a leap day, a reset clock, and the hours that daylight saving skips and repeats.
BASE_TIMESTAMPS = [
    datetime(2020, 1, 1),
    datetime(2024, 2, 29, 23, 30),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 2, 28, 23, 30),
    datetime(2025, 3, 23, 1, 0),
    datetime(2025, 3, 30, 0, 30),
    datetime(2025, 10, 26, 0, 30),
    datetime(2025, 11, 30, 23, 30),
    datetime(2026, 1, 31, 23, 30),
    datetime(2026, 2, 28, 23, 30),
]
MICROSECOND = timedelta(microseconds=1)
OFFSETS = [timedelta(minutes=m) for m in (0, 0, 30, 60, 120, 24 * 60, 168 * 60)]

VALID_INTEGERS = ["7", " 007 ", "+3", "-0", str(INT_MAX), "0" * 30 + "1"]
INVALID_INTEGERS = [
    "",
    " ",
    "1.0",
    "1e3",
    "two",
    "1 2",
    "\t1",
    "1\n",
    "٣",
    "9" * 20,
    "--1",
]
VALID_AMOUNTS = [
    "24.99",
    " 1.005 ",
    "-1.005",
    "+12",
    "9999999999.994",
    "0.004999999999999999999999",
]
INVALID_AMOUNTS = ["", ".5", "5.", "1,249.00", "£7.45", "1e2", "NaN", "9999999999.995"]
VALID_DATES = ["2000-02-29", " 1987-12-31 ", "1500-01-01"]
INVALID_DATES = [
    "",
    "1987-02-29",
    "1987-2-3",
    "23/11/1975",
    "1987",
    "1987-12-31 00:00:00",
]
VALID_TIMESTAMPS = [
    "2026-03-29 01:30:00",
    " 2026-04-30 23:59:59 ",
    "2025-03-01 00:00:00",
]
INVALID_TIMESTAMPS = [
    "",
    "2026-04-31 10:05:00",
    "2026-03-20 24:00:00",
    "2026-03-20",
    "2026-03-20T10:00:00",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, in random order."""
    rng = random.Random(seed)
    tables = {
        "products": _generate_products(rng),
        "customers": _generate_customers(rng),
        "shops": _generate_shops(),
        "staff": _generate_staff(rng),
        "shop_sales": _generate_sales(rng),
        "new_products": _generate_deliveries(rng),
        "product_edits": _generate_edits(rng),
        **_generate_feeds(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    return (
        rng.choice(BASE_TIMESTAMPS)
        + rng.choice(OFFSETS)
        + rng.choice([0, 0, 0, 1, -1]) * MICROSECOND
    )


def _generate_product(rng: random.Random, code: str) -> tuple:
    return (
        code,
        f"{rng.choice(['Mug', 'Pen', 'Pad'])} {rng.randrange(100)}",
        rng.choice(["", "plain", 'it\'s "fine"\nkeep dry', "long " * 300]),
        rng.choice(["Home", "Home", "home", "Office", ""]),
        rng.choice(PRICES),
        rng.choice(["white", "Écru", ""]),
        rng.choice([0, -3, 1, 3, 5, 40]),
    )


def _generate_products(rng: random.Random) -> list[tuple]:
    codes = (
        [HOT_PRODUCT_CODE] * 3
        + PRODUCT_CODES[:100]
        + PRODUCT_CODES[:4]
        + EDGE_CASE_CODES[:6]
    )
    rows = [_generate_product(rng, code) for code in codes]
    return [
        *rows,
        rows[5],
        rows[5],
        ("full", "Pin", "", "Home", Decimal("0.01"), "", INT_MAX),
    ]


def _generate_customers(rng: random.Random) -> list[tuple]:
    names = ["Ann Lee", " ANN  lee ", "Anne Lea", "Ánn Lee", "ánn lee"]
    names += ["Bo", "", "\U0001f6d2", "Annie"]
    return [
        (
            customer_id,
            rng.choice(names),
            rng.choice(["QA1 1AA", "qa11aa", ""]),
            rng.choice(
                ["", " ", "{}@example.com", " {}@EXAMPLE.com", "É{}@x", "é{}@x"]
            ).format(rng.randrange(25)),
            rng.choice([0, rng.randrange(1, 50)]),
            rng.choice(BIRTH_DATES),
            rng.choice(["Female", "Male", "male"]),
            rng.choice(["Standard", "Premium"]),
            rng.choice(["Active", "Closed"]),
        )
        for customer_id in [-70, -1, *range(1, 60), 62, 63, 64, 130, 5_000_000_000]
    ]


def _generate_shops() -> list[tuple]:
    shops = [
        ("BRN001", "Quay", "Velmouth"),
        ("BRN001", "Quay", "Velmouth"),
        ("BRN002", "Outlet", "Velmouth"),
        ("BRN002", "Outlet, renamed", "Orsk Vale"),
        ("BRN003", "Outlet", "Orsk Vale"),
        ("BRN009", "Unstaffed", ""),
    ]
    return [
        (
            shop_id,
            name,
            "1 Way",
            city,
            "Velshire",
            "Avrenmark",
            "QA1",
            7,
            "BRN001@example.com",
        )
        for shop_id, name, city in shops
    ]


def _generate_staff(rng: random.Random) -> list[tuple]:
    return [
        (
            staff_id,
            rng.choice(SHOP_IDS),
            rng.choice(["Kit Orr", "Jo Vane"]),
            "staff@example.com",
            "Female",
            rng.choice(BIRTH_DATES),
            rng.choice(BASE_TIMESTAMPS).date() + timedelta(days=rng.randrange(2)),
            (
                rng.choice(["Lead", "Associate", "associate"])
                if staff_id > 1
                else "Founder"
            ),
            rng.choice([Decimal("20000.01"), Decimal("20000.02"), Decimal("48000.00")]),
            rng.choice(["Active", "Active", "Active", "active", "Left"]),
        )
        for staff_id in range(1, 50)
    ]


def _generate_sales(rng: random.Random) -> list[tuple]:
    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.04 else value

    sales = []
    for _ in range(500):
        timestamp = maybe_null(_random_timestamp(rng))
        shop_id = maybe_null(rng.choice(SHOP_IDS))
        customer_id = maybe_null(rng.choice([1, rng.randrange(70), rng.randrange(70)]))
        for _ in range(rng.randrange(1, 7)):
            code = rng.choice(
                rng.choice(
                    [
                        [HOT_PRODUCT_CODE],
                        PRODUCT_CODES[:6],
                        PRODUCT_CODES[:6],
                        PRODUCT_CODES,
                        EDGE_CASE_CODES,
                    ]
                )
            )
            quantity = maybe_null(rng.choice([1, 1, 1, 2, 3, 0, -2, -6]))
            code, staff_id = maybe_null(code), maybe_null(rng.randrange(45))
            sales.append((timestamp, code, quantity, customer_id, staff_id, shop_id))
    for size in (70, 90, 150):
        bulk_order = [
            HOT_PRODUCT_CODE,
            *PRODUCT_CODES[:4],
            *rng.sample(PRODUCT_CODES, size),
        ]
        sales += [
            (BASE_TIMESTAMPS[3], code, 1, 1000 + size, 1, "BRN001")
            for code in bulk_order
        ]
    sales += sales[:40] + [sales[7]] * 80
    sales += [(BASE_TIMESTAMPS[2], "full", INT_MAX, 2, 2, "BRN001")] * 2

    ids = [-3]
    for _ in sales[1:]:
        ids.append(ids[-1] + rng.choices([1, 2, 64, 3_000_000_000], [300, 4, 1, 1])[0])
    return [(sales_id, *sale) for sales_id, sale in zip(ids, sales)]


def _generate_deliveries(rng: random.Random) -> list[tuple]:
    batches = {
        1: [
            HOT_PRODUCT_CODE,
            "full",
            "",
            *PRODUCT_CODES[:8],
            PRODUCT_CODES[120],
            PRODUCT_CODES[120],
            "never listed",
        ],
        2: [HOT_PRODUCT_CODE, PRODUCT_CODES[120], PRODUCT_CODES[121], "2/001 "],
        4: [PRODUCT_CODES[121], PRODUCT_CODES[121], PRODUCT_CODES[122]],
        5: [HOT_PRODUCT_CODE] * 60,
        9: ["full", PRODUCT_CODES[122], PRODUCT_CODES[122], *PRODUCT_CODES[4:12]],
    }
    lines = [
        (n, _random_timestamp(rng), *_generate_product(rng, c))
        for n, codes in batches.items()
        for c in codes
    ]
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _generate_edits(rng: random.Random) -> list[tuple]:
    return [
        (
            edit_id,
            rng.choice(BASE_TIMESTAMPS[:3]),
            rng.choice([None, HOT_PRODUCT_CODE, *PRODUCT_CODES[:6], *EDGE_CASE_CODES]),
            rng.choice([None, "", f"edit {edit_id}", f"edit {edit_id}"]),
        )
        for edit_id in range(60)
    ]


def _generate_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    text_cases = (["Some text", "", " padded "], [])
    bigint_cases = (VALID_INTEGERS, INVALID_INTEGERS)
    amount_cases = (VALID_AMOUNTS, INVALID_AMOUNTS)
    date_cases = (VALID_DATES, INVALID_DATES)
    int_cases = (VALID_INTEGERS, [*INVALID_INTEGERS, str(INT_MAX + 1)])
    emails = ["", " ", *(f"{n}@Example.com " for n in range(10, 45)), "é3@x", "É3@x"]

    def make_varchar_cases(length: int) -> tuple[list[str], list[str]]:
        valid_values = [
            "BRN001",
            "",
            "\U0001f6d2" * length,
            "x" * (length - 1) + "    ",
        ]
        return valid_values, [
            "x" * (length + 1),
            " " + "x" * length,
            "x" * length + "\t",
        ]

    def generate_feed(*columns: tuple[list, list]) -> list[tuple]:
        """Generate one line per invalid value and null in each column, mixed with valid lines."""

        def generate_valid_line() -> list:
            return [rng.choice(valid_values) for valid_values, _ in columns]

        lines = [generate_valid_line() for _ in range(120)]
        for index, (_, invalid_values) in enumerate(columns):
            for value in [*invalid_values, None]:
                lines.append(generate_valid_line())
                lines[-1][index] = value
        rng.shuffle(lines)
        return [
            (3 * position, rng.randrange(90), *line)
            for position, line in enumerate(lines)
        ]

    shop_id_cases = (
        ["BRN001", "x" * 18, "BRN700 "],
        ["x" * 19, "BRN700" + " " * 20, "x" * 21],
    )
    sales = generate_feed(
        (VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (PRODUCT_CODES[:9], []),
        int_cases,
        ([1, 2, 99], []),
        ([1], []),
        make_varchar_cases(20),
    )
    return {
        "product_feed": generate_feed(
            (PRODUCT_CODES[110:], []),
            text_cases,
            text_cases,
            text_cases,
            amount_cases,
            text_cases,
            int_cases,
        ),
        "customer_feed": generate_feed(
            text_cases,
            make_varchar_cases(15),
            (emails, []),
            bigint_cases,
            date_cases,
            text_cases,
            text_cases,
            text_cases,
        ),
        "shop_feed": generate_feed(
            shop_id_cases,
            text_cases,
            text_cases,
            text_cases,
            text_cases,
            text_cases,
            make_varchar_cases(15),
            bigint_cases,
        ),
        "staff_feed": generate_feed(
            make_varchar_cases(20),
            text_cases,
            text_cases,
            text_cases,
            date_cases,
            date_cases,
            text_cases,
            amount_cases,
            text_cases,
        ),
        "sales_feed": sales + sales[:25] + sales[:4] * 30,
    }
