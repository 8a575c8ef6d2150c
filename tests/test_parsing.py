"""Tests for parsing raw feed strings into typed values. The invalid values are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import awkward
from tests.support import assert_rows
from tillhouse.functions.parsing import (
    MALFORMED,
    MISSING,
    TOO_LONG,
    get_validation_error,
    parse_field,
)
from tillhouse.retail import MONEY_TYPE
from tillhouse.schema import Field

CASES = {
    Field("units", "int"): (
        {" 007 ": 7, "+3": 3, "-2147483648": -(2**31)},
        [*awkward.INVALID_INTEGERS, "2147483648"],
    ),
    Field("price", MONEY_TYPE): (
        {"12": Decimal("12.00"), " 1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")},
        awkward.INVALID_AMOUNTS,
    ),
    Field("born", "date"): (
        {" 2000-02-29 ": date(2000, 2, 29)},
        [*awkward.INVALID_DATES, "0000-01-01"],
    ),
    Field("sold", "timestamp_ntz", required=False): (
        {"2026-03-29 01:30:00": datetime(2026, 3, 29, 1, 30)},
        [*awkward.INVALID_TIMESTAMPS, "2026-03-20 23:59:60"],
    ),
    Field("code", max_length=3): (
        {"": "", "ab    ": "ab ", "ééé": "ééé"},
        ["abcd", " abc", "abc\t"],
    ),
}


@pytest.mark.parametrize("field", CASES, ids=lambda field: field.name)
def test_parses_valid_values_and_reports_validation_errors(spark, field):
    valid_cases, invalid_inputs = CASES[field]
    expected = [
        *((text, value, None) for text, value in valid_cases.items()),
        *(
            (text, None, TOO_LONG if field.max_length else MALFORMED)
            for text in invalid_inputs
        ),
        (None, None, MISSING if field.required else None),
    ]
    raw_col = col("text")
    input_df = spark.createDataFrame(pa.table({"text": [case[0] for case in expected]}))
    parsed_col = parse_field(raw_col, field)
    assert_rows(
        input_df.select(
            raw_col, parsed_col, get_validation_error(raw_col, parsed_col, field)
        ),
        expected,
    )
