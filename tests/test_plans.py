"""Tests for the physical plan properties that determine whether the jobs scale to large data."""

import re

import pytest

from meterloom.queries.catalog import QUERIES
from meterloom.sources.workbooks import rebalance_files
from tests.support import get_final_plan


@pytest.fixture
def plan_of(spark, tiny_dir, set_conf):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.maxMetadataStringLength", "2000")
    return lambda name: get_final_plan(QUERIES[name](spark, tiny_dir))


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    "name",
    [
        "monthly_usage",
        "publish_decision",
        "account_status",
        "coverage_spans",
        "utility_daily_load",
        "usage_turnaround",
    ],
)
def test_usage_is_scanned_once_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    (scan,) = find_table_scans(plan, "usage_reads")
    assert "remark" not in scan
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert not re.search(r"SortMergeJoin \[utility#\d+\]", plan)


def test_file_date_filter_is_pushed_down(plan_of):
    (scan,) = find_table_scans(plan_of("monthly_usage"), "usage_reads")
    assert (
        "GreaterThanOrEqual(file_date," in scan
        and "LessThanOrEqual(file_date,2024-04-03)" in scan
    )
    assert "path:string" not in scan


def test_workbooks_are_shuffled_only_when_scan_has_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    for num_partitions, expect_shuffle in ((1, True), (4 * parallelism, False)):
        files_df = spark.range(0, 100, 1, num_partitions).selectExpr(
            "string(id) AS path"
        )
        assert (
            "Exchange" in get_final_plan(rebalance_files(files_df))
        ) == expect_shuffle


def test_publish_decision_prunes_period_and_usage_columns(plan_of):
    (scan,) = find_table_scans(plan_of("publish_decision"), "usage_reads")
    assert "ReadSchema: struct<utility:string,file_date:date,account:string>" in scan


def test_top_accounts_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("rfp_top_accounts"))
