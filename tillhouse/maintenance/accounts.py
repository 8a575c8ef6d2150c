"""Merge and erase customer accounts. Sales are updated first to preserve referential integrity."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tillhouse.audits.accounts import find_duplicate_clusters
from tillhouse.functions.text import normalise_email
from tillhouse.loading.batches import build_rejects_spec
from tillhouse.maintenance.archive import SALES_ARCHIVE
from tillhouse.maintenance.repairs import quarantine_rows
from tillhouse.operators.joins import aggregate_by_key
from tillhouse.retail import CUSTOMER_FEED, CUSTOMERS, SALES, SALES_FEED
from tillhouse.schema import Field, TableSpec
from tillhouse.session import run_concurrently, materialize
from tillhouse.sources import Source, Table, Warehouse, seeded

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ["sales_unlinked", "fed_sales_unlinked", "feed_lines_deleted"]

ERASURE_RECEIPT = TableSpec(
    "erasure_receipt",
    tuple(Field(name, "bigint") for name in ("customer_id", *_COUNT_COLUMNS)),
)

_SUPERSEDED_FOLDERS = TableSpec("erasure_superseded_folders", (Field("folder"),))

# Tables where other jobs may have written copies of accounts and sales.
_ACCOUNT_COPY_TABLES = ("customers_removed", "report_customer_age")
_SALES_COPY_TABLES = (
    SALES_ARCHIVE,
    build_rejects_spec(SALES_FEED),
    "shop_sales_removed",
    "shop_sales_mistyped",
    "sales_unmatched",
)


def merge_duplicate_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    max_edits: int = 2,
) -> DataFrame:
    """Merge each cluster of duplicate customers into its lowest id and reassign their sales.

    Archived sales are reassigned too. Duplicates are quarantined in `customers_removed` with their
    `survivor_id`. Returns every original account with its fact table row counts before and after.
    """
    warehouse = seeded(spark, source, warehouse, CUSTOMERS, SALES)
    customers = warehouse.table(CUSTOMERS)
    fact_table = warehouse.table(SALES)
    accounts_df = customers.before(None)
    sales_df = fact_table.before(None)
    clusters_df = materialize(find_duplicate_clusters(accounts_df, max_edits))
    duplicates_df = clusters_df.filter("customer_id != survivor_id").drop("set_size")
    if not duplicates_df.isEmpty():
        quarantine_rows(
            warehouse, customers, accounts_df.join(duplicates_df, "customer_id")
        )
        for table in (fact_table, *warehouse.existing(SALES_ARCHIVE)):
            _reassign_sales(table, duplicates_df)
        customers.delete(duplicates_df)

    survivors_df = customers.read().selectExpr("customer_id", "true AS kept")
    return (
        accounts_df.select("customer_id")
        .join(clusters_df, "customer_id", "left")
        .join(survivors_df, "customer_id", "left")
        .join(
            _count_rows_by_key(sales_df, "customer_id", "sales_before"),
            "customer_id",
            "left",
        )
        .join(
            _count_rows_by_key(fact_table.read(), "customer_id", "sales_after"),
            "customer_id",
            "left",
        )
        .withColumn("survivor_id", coalesce("survivor_id", "customer_id"))
        .fillna({"set_size": 1, "kept": False, "sales_before": 0, "sales_after": 0})
    )


def erase_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Warehouse | None = None,
    *,
    where: str,
) -> DataFrame:
    """Erase the accounts matching the SQL predicate `where` and anonymise their sales.

    The pending customer and sales feeds are persisted in the warehouse and scrubbed too, as are
    rows copied or quarantined by other jobs. A customer feed line is deleted if its email belongs
    only to erased accounts. The erasure receipt, which contains no personal details, is written
    first and the accounts are deleted last, so a rerun completes an interrupted erasure.

    Files written and then superseded by this run are deleted. Those from earlier runs are listed
    in `erasure_superseded_folders` for the warehouse operator to clean up. The sales mart and the
    streaming report tables must be rebuilt afterwards. Returns the erasure receipt.
    """
    specs = (SALES, SALES_FEED.lines, CUSTOMER_FEED.lines, CUSTOMERS)
    warehouse = warehouse or Warehouse.scratch(spark)
    fact_table, sales_feed, customer_feed, customers = tables = [
        warehouse.table(spec) for spec in specs
    ]
    receipt = warehouse.table(ERASURE_RECEIPT)
    initial_revisions = [t.revision() for t in tables]
    seeded(spark, source, warehouse, *specs)

    sales_tables = [fact_table, sales_feed, *warehouse.existing(*_SALES_COPY_TABLES)]
    customer_feed_tables = [
        customer_feed,
        *warehouse.existing(build_rejects_spec(CUSTOMER_FEED)),
    ]
    account_tables = [*warehouse.existing(*_ACCOUNT_COPY_TABLES), customers]

    email = normalise_email("customer_email").alias("email")
    accounts_df = customers.read().select(
        "customer_id", email, expr(where).alias("erased")
    )
    erased_ids_df = materialize(accounts_df.filter("erased").select("customer_id"))
    erased_emails_df = aggregate_by_key(
        accounts_df, "email", expr("every(erased IS TRUE) AS gone")
    ).filter("gone")
    if not erased_ids_df.isEmpty():
        line_counts_df = _count_rows_by_key(
            customer_feed.read().select(email), "email", "feed_lines_deleted"
        )
        receipt_entries_df = (
            accounts_df.filter("erased")
            .join(receipt.read(), "customer_id", "left_anti")
            .join(
                _count_rows_by_key(fact_table.read(), "customer_id", _COUNT_COLUMNS[0]),
                "customer_id",
                "left",
            )
            .join(
                _count_rows_by_key(sales_feed.read(), "customer_id", _COUNT_COLUMNS[1]),
                "customer_id",
                "left",
            )
            .join(line_counts_df.join(erased_emails_df, "email"), "email", "left")
        )
        if not erased_ids_df.join(receipt.read(), "customer_id", "left_anti").isEmpty():
            receipt.append(receipt_entries_df.fillna(0, _COUNT_COLUMNS))
        run_concurrently(
            spark,
            *(partial(_unlink_sales, table, erased_ids_df) for table in sales_tables),
            *(
                partial(_delete_by_keys, table, email, erased_emails_df.select("email"))
                for table in customer_feed_tables
            ),
        )
        for table in account_tables:
            # An account merged into an erased one belongs to the same person, so erase it too.
            id_col = (
                "survivor_id" if "survivor_id" in table.spec.columns else "customer_id"
            )
            _delete_by_keys(table, col(id_col), erased_ids_df)

    for table, revision in zip(tables, initial_revisions):
        table.discard_own_superseded(after=revision)
    if receipt.revision():
        _record_superseded_folders(
            warehouse, [*sales_tables, *customer_feed_tables, *account_tables]
        )
    return receipt.read()


def _count_rows_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    return aggregate_by_key(df, key, count("*").alias(count_col))


def _filter_by_keys(
    table: Table, key: Column, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return table.read().join(keys_df.toDF("wanted"), key == col("wanted"), how)


def _reassign_sales(sales: Table, mapping_df: DataFrame) -> None:
    """Reassign the sales of each `customer_id` in `mapping_df` to its `survivor_id`."""

    def remap_customer_ids(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            mapping_df.withColumn("moves", lit(True)), "customer_id", "left"
        )
        return joined_df.withColumn(
            "customer_id", expr("if(moves, survivor_id, customer_id)")
        )

    join_key = col("customer_id")
    old_ids_df = mapping_df.select("customer_id")
    if not (affected_df := _filter_by_keys(sales, join_key, old_ids_df)).isEmpty():
        sales.rewrite(affected_df, remap_customer_ids)
        _assert_keys_absent(sales, join_key, old_ids_df)


def _unlink_sales(sales: Table, erased: DataFrame) -> None:
    _reassign_sales(sales, erased.withColumn("survivor_id", lit(None).cast("bigint")))


def _delete_by_keys(table: Table, key: Column, unwanted: DataFrame) -> None:
    if not _filter_by_keys(table, key, unwanted).isEmpty():
        table.replace(_filter_by_keys(table, key, unwanted, "left_anti"))
        _assert_keys_absent(table, key, unwanted)


def _assert_keys_absent(table: Table, key: Column, keys_df: DataFrame) -> None:
    if not _filter_by_keys(table, key, keys_df).isEmpty():
        raise RuntimeError(f"{table.name} still names a customer who is gone")


def _record_superseded_folders(warehouse: Warehouse, tables: list[Table]) -> None:
    folders = sorted(
        folder for table in tables for folder in table.superseded_folders()
    )
    manifest = warehouse.table(_SUPERSEDED_FOLDERS)
    if folders != sorted(row.folder for row in manifest.read().collect()):
        manifest.replace(warehouse.spark.createDataFrame(zip(folders), "folder string"))
    if folders:
        logger.warning(
            "Erased rows remain until the folders in %s are emptied", manifest.name
        )
