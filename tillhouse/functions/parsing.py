"""Strict parsing of raw feed strings into their declared column types.

Spark's casts are lenient: they accept '1e3' as a price and '2026-3' as a date. Each string must
therefore match its type's pattern first; the cast then checks that it is valid and in range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, rtrim, substring, trim, when

from tillhouse.schema import Field

MISSING = "missing"
MALFORMED = "malformed"
TOO_LONG = "too_long"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The regex a raw value must match for each type, ignoring surrounding spaces.
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(\.[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def significant_length(text: str | Column) -> Column:
    """Return the length in code points, excluding trailing spaces, for length limit checks."""
    return length(rtrim(text))


def parse_field(raw: Column, field: Field) -> Column:
    """Parse `raw` as the field's type, returning null if it is malformed or too long."""
    if field.max_length:
        is_within_limit = significant_length(raw) <= field.max_length
        return when(is_within_limit, substring(raw, 1, field.max_length))
    if field.data_type == "string":
        return raw
    pattern = _TYPE_PATTERNS[field.data_type.partition("(")[0]]
    return when(raw.rlike(rf"\A *{pattern} *\z"), trim(raw).try_cast(field.data_type))


def get_validation_error(raw: Column, parsed: Column, field: Field) -> Column:
    """Return the error code ('missing', 'malformed' or 'too_long'), or null for a valid value."""
    return when(raw.isNull(), lit(MISSING if field.required else None)).when(
        parsed.isNull(), TOO_LONG if field.max_length else MALFORMED
    )
