"""Sample the warehouse for development while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillhouse.operators.joins import select_join_keys, union_by_name
from tillhouse.retail import CUSTOMERS, PRODUCTS, SALES, SHOPS, STAFF, STAR_SCHEMA
from tillhouse.schema import TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources import Source, Warehouse, read

_SAMPLING_BUCKETS = 1_000_000


def star_sample(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a sample of the star into an empty warehouse and return its sales.

    A customer's sales are taken together or not at all, and anonymous sales one by one. The lot is
    a hash of the id and `seed`, so it is repeatable however the input is split. Every dimension
    row that the sampled sales or staff point to comes along.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    if any(warehouse.table(spec).revision() for spec in STAR_SCHEMA):
        raise ValueError(
            f"A sample needs an empty warehouse, and {warehouse.database} is not"
        )

    is_anonymous = col("customer_id").isNull()
    bucket = pmod(
        xxhash64(lit(seed), is_anonymous, coalesce("customer_id", "sales_id")),
        _SAMPLING_BUCKETS,
    )
    fact = warehouse.table(SALES)
    fact.replace(
        read(spark, source, SALES).filter(bucket < fraction * _SAMPLING_BUCKETS)
    )
    sales = fact.read()

    def copy_referenced_rows(spec: TableSpec, *child_dfs: DataFrame) -> DataFrame:
        key = spec.primary_key
        table = warehouse.table(spec)
        referenced_keys = select_join_keys(
            union_by_name(*(df.select(key) for df in child_dfs)), key
        )
        table.replace(read(spark, source, spec).join(referenced_keys, key, "left_semi"))
        return table.read()

    run_concurrently(
        spark,
        lambda: copy_referenced_rows(PRODUCTS, sales),
        lambda: copy_referenced_rows(CUSTOMERS, sales),
        lambda: copy_referenced_rows(SHOPS, sales, copy_referenced_rows(STAFF, sales)),
    )
    return sales
