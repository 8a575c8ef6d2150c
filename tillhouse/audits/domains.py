"""Validation of code formats and allowed values that no declared constraint covers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tillhouse.operators.joins import union_by_name
from tillhouse.retail import DELIVERIES, STAR_SCHEMA
from tillhouse.sources import Source, read

# The documented format of each column, as a regex that must match the entire value.
DOMAIN_PATTERNS = {
    "product_code": "[0-9]{5}/[0-9]{2}/[0-9]{3}",
    "shop_id": "[A-Z]{3}[0-9]{3}",
    "customers.customer_gender": "Male|Female",
    "customers.membership_type": "Premium|Standard",
    "staff.gender": "Male|Female",
}


def value_domain_audit(
    spark: SparkSession, source: Source, rules: Mapping[str, str] | None = None
) -> DataFrame:
    """Count rows that violate a domain rule, by table, column and value.

    `rules` defaults to DOMAIN_PATTERNS. Keys are `table.column`, or a column name that applies to
    every table containing it. Nulls pass. Each table is read once, and only invalid values are shuffled.
    """
    rules = rules or DOMAIN_PATTERNS
    findings, unused_rules = [], set(rules)
    for spec in (*STAR_SCHEMA, DELIVERIES):
        checks = []
        for column in spec.columns:
            rule_keys = [
                key for key in (f"{spec.name}.{column}", column) if key in rules
            ]
            unused_rules.difference_update(rule_keys)
            if rule_keys:
                value = col(column).cast("string")
                invalid_value = when(
                    ~value.rlike(rf"\A(?:{rules[rule_keys[0]]})\z"), value
                )
                column_name = lit(column).alias("column_name")
                checks.append(struct(column_name, invalid_value.alias("bad_value")))
        if checks:
            table_name = lit(spec.name).alias("table_name")
            findings.append(
                read(spark, source, spec).select(table_name, inline(array(*checks)))
            )
    if unused_rules:
        raise ValueError(f"No table has a column {', '.join(sorted(unused_rules))}")
    violations = union_by_name(*findings).filter("bad_value IS NOT NULL")
    return violations.groupBy(violations.columns).agg(count("*").alias("row_count"))
