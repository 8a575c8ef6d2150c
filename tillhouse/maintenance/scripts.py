"""Change scripts of conditional updates and literal inserts. Each statement is atomic."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, count, expr, lit

from tillhouse.functions.parsing import get_validation_error, parse_field
from tillhouse.loading.values import insert_values, create_literal_df
from tillhouse.operators.ingest import (
    validate_no_identity_column,
    validate_known_columns,
)
from tillhouse.retail import DELIVERIES, STAR_SCHEMA
from tillhouse.schema import Field, TableSpec
from tillhouse.sources import Source, Table, Warehouse, seeded

logger = logging.getLogger(__name__)

CHANGE_LOG = TableSpec(
    "change_log",
    (
        Field("statement_no", "int"),
        Field("table_name"),
        Field("outcome"),
        Field("rows_affected", "bigint"),
        Field("table_rows", "bigint"),
        Field("total", "double"),
        Field("reason", required=False),
    ),
)

# The column summed as each table's control total, logged to show a statement's effect.
CONTROL_COLUMNS = {
    "products": "product_price",
    "staff": "salary",
    "shop_sales": "quantity",
}

_SPECS_BY_NAME = {spec.name: spec for spec in (*STAR_SCHEMA, DELIVERIES)}


@dataclass(frozen=True)
class Update:
    """Update rows matching the SQL predicate `where`, using SQL expressions of their old values."""

    table: str
    set: Mapping[str, str]
    where: str = "true"

    def apply(self, table: Table) -> int:
        """Validate all new values, write them, and return the number of rows matched."""
        validate_known_columns(self.set, table.spec)
        validate_no_identity_column(self.set, table.spec)
        assignments = {
            column.lower(): expr(value) for column, value in self.set.items()
        }
        error_exprs = []
        for field in (
            field for field in table.spec.fields if field.name in assignments
        ):
            raw_value = assignments[field.name].cast("string")
            error_type = get_validation_error(
                raw_value, parse_field(raw_value, field), field
            )
            error_exprs.append(concat(lit(f"{field.name}: "), error_type))
        matched_rows = table.read().filter(self.where)
        match_count, error = matched_rows.agg(
            count("*"), F.min(coalesce(*error_exprs))
        ).first()
        if error:
            raise ValueError(f"Cannot store {error}")
        if match_count:
            table.update(expr(self.where), assignments)
        return match_count


@dataclass(frozen=True)
class Insert:
    """Insert literal `rows`, with values in the order of `columns`."""

    table: str
    columns: Sequence[str]
    rows: Sequence[Sequence[object]]

    def apply(self, table: Table) -> int:
        """Insert the rows, generating ids for any identity column, and return the row count."""
        insert_values(table, self.columns, self.rows)
        return len(self.rows)


def run_change_script(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    *,
    statements: Sequence[Update | Insert | Mapping[str, object]],
) -> DataFrame:
    """Run updates and inserts in order, record them in `change_log`, and return their entries.

    A statement may also be a mapping of `Update` or `Insert` fields. One that fails, or would write
    a missing, malformed or overlong value, is rejected entirely, and later statements still run.
    Each entry records the table's row count and control total after the statement.
    """
    script = [_parse_statement(statement) for statement in statements]
    if unknown_tables := sorted(
        {statement.table for statement in script} - _SPECS_BY_NAME.keys()
    ):
        raise ValueError(f"The warehouse has no table {', '.join(unknown_tables)}")
    target_specs = (
        spec for spec in STAR_SCHEMA if any(spec.name == stmt.table for stmt in script)
    )
    warehouse = seeded(spark, source, warehouse, *target_specs)
    log = warehouse.table(CHANGE_LOG)
    entries = log.read().limit(0)
    for statement_no, statement in enumerate(script, 1):
        table = warehouse.table(_SPECS_BY_NAME[statement.table])
        entry = {"statement_no": statement_no} | _execute_statement(statement, table)
        label = f"statement-{log.revision() + 1}"
        log.append(create_literal_df(spark, CHANGE_LOG.columns, [entry]), label)
        entries = entries.unionByName(log.written(label))
    return entries


def _parse_statement(
    statement: Update | Insert | Mapping[str, object],
) -> Update | Insert:
    if isinstance(statement, Mapping):
        return Insert(**statement) if "rows" in statement else Update(**statement)
    return statement


def _execute_statement(statement: Update | Insert, table: Table) -> dict[str, object]:
    revision = table.revision()
    try:
        entry = {"outcome": "applied", "rows_affected": statement.apply(table)}
    except (ValueError, PySparkException, Py4JJavaError) as exc:
        if table.revision() != revision:
            raise
        reason = str(exc).splitlines()[0]
        logger.warning("Refused a change to %s: %s", table.name, reason)
        entry = {"outcome": "refused", "rows_affected": 0, "reason": reason}
    control_column = expr(CONTROL_COLUMNS.get(statement.table, "0"))
    row_count, total = table.read().agg(count("*"), F.sum(control_column)).first()
    return entry | {
        "table_name": statement.table,
        "table_rows": row_count,
        "total": total or 0,
    }
