"""Insert literal rows, like `INSERT INTO table (columns) VALUES ...`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, struct

from tillhouse.operators import ingest
from tillhouse.sources import Table


def insert_values(
    table: Table, columns: Sequence[str], rows: Sequence[Sequence[object]]
) -> None:
    """Append `rows` of Python values or constant Column expressions to `table`.

    `columns` may be listed in any order, and omitted columns are null. Values are cast with the
    same rules as feed data, so one invalid value fails the insert. Ids are generated in row order.
    """
    spec = table.spec
    ingest.validate_known_columns(columns, spec)
    ingest.validate_no_identity_column(columns, spec)
    if not rows:
        return
    column_names = [column.lower() for column in columns]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    literal_df = create_literal_df(
        table.spark, [f.name for f in spec.supplied_fields], records
    )
    exprs = [
        ingest.cast_or_fail(col(f.name), f).alias(f.name) for f in spec.supplied_fields
    ]
    if spec.identity:
        exprs.append(
            (col("index").cast("bigint") + table.next_id()).alias(spec.primary_key)
        )
    table.append(literal_df.select(exprs))


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a DataFrame of string columns plus a row `index`; missing values are null."""
    rows = (
        struct(*(lit(r.get(c)).cast("string").alias(c) for c in columns))
        for r in records
    )
    exploded = posexplode(array(*rows)).alias("index", "row")
    return spark.range(0, 1, numPartitions=1).select(exploded).select("index", "row.*")
