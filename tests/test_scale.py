"""Tests for query plans when keys are skewed and no dimension is small enough to broadcast."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, when

from tests.support import INPUT_SPECS, assert_rows, settings
from tillhouse.jobs import JOBS
from tillhouse.operators.running import with_sequence
from tillhouse.session import SHARED_FOLDER_SETTING, materialize, new_scratch_path
from tillhouse.sources import read

# Thresholds are scaled down to the test data. Skew join optimization is not forced,
# matching a default Spark session.
LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

HOT_KEYS = {
    "product_code": "10001/01/001",
    "customer_id": 1,
    "staff_id": 1,
    "shop_id": "BRN001",
}


@pytest.fixture(scope="module")
def skewed(spark, medium):
    """Input tables in which a third of the sales share one hot value of each foreign key."""
    tables = {name: read(spark, medium, spec) for name, spec in INPUT_SPECS.items()}
    skewed_columns = {
        key: when(pmod(F.hash("sales_id", lit(key)), 3) == 0, value).otherwise(col(key))
        for key, value in HOT_KEYS.items()
    }
    sales_df = tables["shop_sales"].withColumns(skewed_columns).repartition(8)
    return tables | {"shop_sales": materialize(sales_df)}


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "hot_joins"),
    [
        ("sales_detail", 4),
        ("sales_reconciliation", 4),
        ("foreign_key_audit", 4),
        ("monthly_sales", 1),
        ("shop_daily_trend", 1),
        ("away_sales", 1),
    ],
)
def test_aqe_splits_every_skewed_join(spark, skewed, capsys, name, hot_joins):
    with settings(spark, LARGE_CLUSTER_CONF):
        result_df = JOBS[name](spark, skewed)
        actual = result_df.toArrow()
        plan = get_query_plan(result_df, capsys)
    assert (
        len(re.findall(r"^\(\d+\) SortMergeJoin\(skew=true\)", plan, re.M)) >= hot_joins
    )
    assert not re.search("Broadcast|Cartesian|EvalPython", plan)
    assert_rows(actual, JOBS[name](spark, skewed))


def find_skewed_shuffles(node, in_join=False):
    """Yield shuffles in an executed plan that send over 20% of a large join input to one task."""
    name = node.nodeName()
    if name == "AQEShuffleRead" and node.hasSkewedPartition():
        in_join = False
    if name == "ShuffleQueryStage" and in_join and node.mapStats().isDefined():
        sizes = list(node.mapStats().get().bytesByPartitionId())
        if sum(sizes) > 100_000 and max(sizes) > sum(sizes) / 5:
            yield node.plan().simpleString(5)
    if name == "AdaptiveSparkPlan":
        yield from find_skewed_shuffles(node.executedPlan())
    if name.endswith("QueryStage"):
        yield from find_skewed_shuffles(node.plan())
    children = node.children()
    for index in range(children.size()):
        yield from find_skewed_shuffles(
            children.apply(index), in_join or "Join" in name
        )


def find_skewed_joins(df):
    df.toArrow()
    return list(find_skewed_shuffles(df._jdf.queryExecution().executedPlan()))


@pytest.mark.parametrize(
    "name",
    [
        "shop_monthly_growth",
        "revenue_restatement",
        "sales_at_historic_price",
        "top_products_per_category",
        "product_abc_classes",
        "category_year_on_year",
        "revenue_by_location",
        "shop_payroll",
        "staff_sales_ranking",
        "customer_rfm",
        "spend_by_age_band",
        "cohort_retention",
        "refund_audit",
        "unusual_sales",
        "approx_amount_quantiles",
        "stock_ageing",
    ],
)
def test_no_job_step_has_unhandled_join_skew(spark, skewed, monkeypatch, name):
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args):
        assert not find_skewed_joins(writer._df)
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    with settings(spark, LARGE_CLUSTER_CONF):
        assert not find_skewed_joins(JOBS[name](spark, skewed))


def test_skew_check_detects_unhandled_join_skew(spark, skewed):
    with settings(spark, LARGE_CLUSTER_CONF):
        assert find_skewed_joins(
            skewed["shop_sales"].join(skewed["products"], "product_code", "full")
        )


@pytest.mark.parametrize(("keys", "order"), [([], ["shop_id"]), (["shop_id"], [])])
def test_row_numbering_is_distributed_across_tasks(spark, skewed, keys, order):
    with settings(spark, LARGE_CLUSTER_CONF | {"spark.sql.shuffle.partitions": "200"}):
        numbered_df = with_sequence(
            skewed["shop_sales"], "n", [*order, "sales_id"], keys
        )
        task_assignments = numbered_df.select(
            "n", spark_partition_id().alias("task")
        ).toArrow()
    row_counts = (
        task_assignments.group_by("task")
        .aggregate([("n", "count")])["n_count"]
        .to_pylist()
    )
    assert max(row_counts) < sum(row_counts) / 4


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, medium, capsys):
    plan = get_query_plan(JOBS["stock_cover"](spark, medium), capsys)
    assert re.search(r"PushedFilters: .*LessThan\(sales_date,2026-03-01", plan)
    assert "struct<sales_date:timestamp_ntz,product_code:string,quantity:int>" in plan


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(5)).inputFiles()
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(shared_folder.removeprefix("file:") in path for path in files)


def test_scratch_path_requires_shared_folder_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        new_scratch_path(mock_spark, "rows")
