"""Tests of job behavior on large tables: shuffles, staging, data skew and per-task data volume."""

import re
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from meterloom import Inputs, PricingRun, Publication, ReportArchive, StagedPricingRun
from meterloom.operators import submissions
from meterloom.queries.catalog import QUERIES, get_sql_definition
from meterloom.queries.common import DEFAULT_SETTINGS
from meterloom.sinks.report_tables import Location
from meterloom.sinks.tables import Table
from meterloom.streaming.deliveries import DistinctReads
from meterloom.toolkit.grouping import Grouping
from meterloom.toolkit.joins import MAX_UNSALTED_MATCHES, hot_keys
from meterloom.toolkit.staging import stage_in_buckets
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    frame,
    to_sorted_rows,
    run_sql,
    get_shuffles,
    write_tables,
)


def test_daily_rates_when_forward_fill_spans_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        submissions, "forward_fill", partial(submissions.forward_fill, task_rows=2)
    )
    submission_rows = [
        {"account": "1"},
        {"account": "2", "rfp_name": None},
        {"account": "3", "rfp_name": None},
    ]
    folder = write_tables(
        tmp_path, submissions=submission_rows, usage_reads=[{"account": "3"}]
    )
    rates_df = QUERIES["period_daily_rate"](spark, folder, output_root=tmp_path)
    assert to_sorted_rows(rates_df, "rfp_name", "daily_use") == [("A", 10.0)]


@pytest.fixture
def five_accounts(tmp_path) -> str:
    """Write five accounts with one read each. Only the first belongs to a report that is due for publication."""
    return write_tables(
        tmp_path / "in",
        submissions=[
            {"account": account, "rfp_name": "Due" if account == "1" else "Done"}
            for account in "12345"
        ],
        usage_reads=[{"account": account} for account in "12345"],
        published_reports=[{"path": "out/U/Q2_2024/Done.xlsx"}],
    )


def test_counts_only_run_stages_reads_only_for_due_reports(
    spark, five_accounts, tmp_path, staged_tables
):
    publication = Publication(
        Inputs(spark, five_accounts),
        DEFAULT_SETTINGS,
        ReportArchive(spark, str(tmp_path)),
    )
    log_df = publication.publish_and_describe(
        "completeness", lambda run: run.completeness, counts_only=True
    )
    assert to_sorted_rows(log_df, "rfp_name", "joined_reads", "decision") == [
        ("Done", 4, "exists"),
        ("Due", 1, "publish"),
    ]
    assert [
        spark.read.parquet(path).count()
        for path in staged_tables
        if "/staged-reads-" in path
    ] == [1]


def test_multipart_report_rows_are_computed_once(spark, tmp_path, staged_tables):
    accounts = [{"account": account} for account in "123"]
    inputs = Inputs(
        spark, write_tables(tmp_path, submissions=accounts, usage_reads=accounts)
    )
    archive = ReportArchive(spark, str(tmp_path), rows_per_sheet=2)
    Publication(inputs, DEFAULT_SETTINGS, archive, formats=["workbooks"]).publish()
    assert [
        spark.read.parquet(path).count()
        for path in staged_tables
        if "/staged-sheet-rows-" in path
    ] == [15]
    assert to_sorted_rows(archive.workbooks.outline(), "data_rows") == [(3,)] * 5


@pytest.fixture
def as_if_large(set_conf):
    """Disable automatic broadcast joins and AQE so that Spark plans queries as it would for large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.enabled", "false")


def test_report_tables_do_not_shuffle_staged_reads_or_months(
    spark, five_accounts, as_if_large
):
    run = StagedPricingRun(Inputs(spark, five_accounts), DEFAULT_SETTINGS)
    rfps_df = frame(spark, "utility string, rfp_name string", [("U", "Done")])
    for dataset in ("usage_by_rfp", "cal_summary", "monthly_usage", "ts_summary"):
        report_df = run.report_table(dataset, rfps_df)
        assert not any(
            {"path", "attr", "attr_month"} & set(columns)
            for _, columns in get_shuffles(report_df)
        )
        assert report_df.count() == 4
    assert spark.sql("SHOW TABLES LIKE 'meterloom*'").isEmpty()


def test_complete_months_are_published_without_shuffle(
    spark, five_accounts, tmp_path, monkeypatch, as_if_large
):
    shuffles = []
    original_write = DataFrameWriter.parquet

    def record_shuffles(writer, path, **options):
        if "/ts_summary/" in path:
            shuffles.append(get_shuffles(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_shuffles)
    archive = ReportArchive(spark, str(tmp_path))
    Publication(Inputs(spark, five_accounts), DEFAULT_SETTINGS, archive).publish()
    assert shuffles == [[]]
    expected = PricingRun(
        Inputs(spark, five_accounts), DEFAULT_SETTINGS
    ).ts_summary.filter("rfp_name = 'Due'")
    stored_df = archive.tables.fetch("ts_summary", archive.ledger.read().first())
    assert stored_df.count() == 1
    assert_rows_equal(stored_df.select(*expected.columns), expected)


def test_shard_size_is_bounded_regardless_of_shuffle_partitions(spark):
    sizes = [("U", str(i), 1, 10_000) for i in range(2_000)]
    rfps_df = frame(
        spark,
        "utility string, rfp_name string, n_submissions bigint, delivered_rows bigint",
        sizes,
    )
    assert 20_000_000 / Location.new("Q2_2024", rfps_df).n_shards <= 500_000


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the skew thresholds so that a few reads make an account large and a few join pairs make it a hot key."""
    monkeypatch.setattr(
        Grouping, "of", staticmethod(partial(Grouping.of, group_rows=12))
    )
    monkeypatch.setattr(
        "meterloom.operators.usage.hot_keys", partial(hot_keys, rows_per_salt=8)
    )


def test_reads_are_shuffled_once_by_account(spark, five_accounts, as_if_large):
    run = PricingRun(Inputs(spark, five_accounts), DEFAULT_SETTINGS)
    for df in (run.reads, run.monthly_usage):
        shuffle_keys = [
            keys
            for keys, columns in get_shuffles(df)
            if {"from_date", "attr"} & set(columns)
        ]
        assert shuffle_keys == [["utility", "account"]]


def test_deduplication_sorts_reads_once(spark, five_accounts, as_if_large):
    plan = get_final_plan(
        PricingRun(Inputs(spark, five_accounts), DEFAULT_SETTINGS).reads
    )
    assert len(re.findall(r"Sort \[.*from_date", plan)) == 1


def test_stage_in_buckets_writes_without_sort(spark, as_if_large):
    df = spark.range(100).selectExpr("id % 10 AS key", "id").repartition(4, "key")
    staged_df = stage_in_buckets(df, "dealt-keys", ["key"], 4)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(5)
    )
    plans = [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]
    (write_plan,) = [
        plan for plan in plans if "WriteFiles" in plan and "staged-dealt-keys" in plan
    ]
    assert (
        "Sort" not in write_plan
        and spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    )
    assert not get_shuffles(staged_df.groupBy("key").count())
    assert_rows_equal(staged_df.join(df.select("key").distinct(), "key"), df)


@pytest.mark.parametrize(
    ("n_submissions", "is_shuffled"), [(2, False), (MAX_UNSALTED_MATCHES + 1, True)]
)
def test_skewed_account_is_reshuffled_only_with_many_submissions(
    spark, tmp_path, monkeypatch, as_if_large, n_submissions, is_shuffled
):
    monkeypatch.setattr(
        Grouping, "of", staticmethod(partial(Grouping.of, group_rows=2))
    )
    submission_rows = [{"account": "1"}] * n_submissions + [{"account": "2"}]
    reads = [
        {"account": "1", "projected_usage": float(amount)} for amount in (1, 2, 3, 1)
    ] + [{"account": "2"}]
    folder = write_tables(tmp_path, submissions=submission_rows, usage_reads=reads)
    joined_df = StagedPricingRun(Inputs(spark, folder), DEFAULT_SETTINGS).usage_by_rfp
    assert (
        any("path" in columns for _, columns in get_shuffles(joined_df)) == is_shuffled
    )
    expected = run_sql(folder, get_sql_definition("usage_by_rfp"))
    assert_rows_equal(joined_df.select(*expected.column_names), expected)


def test_skewed_groups_are_isolated_including_null_keys(spark):
    df = spark.range(100).selectExpr(
        "CASE WHEN id < 40 THEN 0 WHEN id >= 80 THEN id END AS key"
    )
    partitioned = Grouping.of(df, ["key"], group_rows=10).deal(df)
    assert_rows_equal(partitioned.large.groupBy("key").count(), [(0, 40), (None, 40)])
    assert_rows_equal(partitioned.rows, df)


def test_skew_handling_does_not_change_reports(spark, messy_dir, low_limits):
    run = StagedPricingRun(Inputs(spark, messy_dir), DEFAULT_SETTINGS)
    for dataset in ("usage_by_rfp", "monthly_usage"):
        expected = run_sql(messy_dir, get_sql_definition(dataset))
        assert_rows_equal(
            getattr(run, dataset).select(*expected.column_names), expected
        )


@pytest.fixture
def shuffles_into(monkeypatch, as_if_large) -> dict[str, list]:
    """Record the shuffles in each table write during the test, keyed by table name."""
    shuffles, original_write = {}, Table._write

    def record_shuffles(table, rows, mode, tag):
        shuffles.setdefault(table.path.rpartition("/")[2], []).extend(
            get_shuffles(rows)
        )
        return original_write(table, rows, mode, tag)

    monkeypatch.setattr(Table, "_write", record_shuffles)
    return shuffles


def test_store_merge_and_read_preserve_account_partitioning(
    spark, messy_dir, tmp_path, shuffles_into
):
    merged_df = QUERIES["usage_store_merge"](spark, messy_dir, tmp_path, batches=(1, 2))
    assert not any(
        "start_date" in keys
        for keys, _ in shuffles_into["usage_history"] + get_shuffles(merged_df)
    )


def test_skew_handling_does_not_change_store_merge(
    spark, messy_dir, tmp_path, low_limits
):
    merged_df = QUERIES["usage_store_merge"](spark, messy_dir, tmp_path)
    assert_rows_equal(
        merged_df, run_sql(messy_dir, get_sql_definition("usage_store_merge"))
    )


def test_inflation_audit_preserves_account_partitioning(
    spark, five_accounts, as_if_large
):
    audit_df = QUERIES["usage_inflation_audit"](spark, five_accounts)
    assert not any(
        {"from_date", "start_date", "attr"} & set(keys)
        for keys, _ in get_shuffles(audit_df)
    )
    assert to_sorted_rows(audit_df, "inflation") == [(1.0,)] * 5


def test_skew_handling_does_not_change_inflation_audit(spark, messy_dir, low_limits):
    audit_df = QUERIES["usage_inflation_audit"](spark, messy_dir)
    assert_rows_equal(
        audit_df, run_sql(messy_dir, get_sql_definition("usage_inflation_audit"))
    )


def test_monthly_history_backlog_is_shuffled_once_by_account(
    spark, five_accounts, tmp_path, shuffles_into
):
    months_df = QUERIES["stream_monthly_history"](spark, five_accounts, tmp_path)
    assert [keys for keys, _ in shuffles_into["monthly_history"]] == [
        ["utility", "account"]
    ]
    assert to_sorted_rows(months_df, "prorated_use") == [(300.0,)] * 5


def test_quarantine_replay_looks_up_retained_rows_by_block(
    spark, tmp_path, shuffles_into
):
    accounts = {0: "1", 62: "2", 63: "2", 64: "1", 127: "3", 1 << 40: "3"}
    reads = [
        {"row_no": row_no, "account": account, "from_date": "4/1/23"}
        for row_no, account in accounts.items()
    ]
    replayed_df = QUERIES["quarantine_replay"](
        spark, write_tables(tmp_path, usage_reads=reads), tmp_path
    )
    expected = {
        row_no: "superseded" if row_no in (0, 62, 127) else "recovered"
        for row_no in accounts
    }
    assert_rows_equal(replayed_df.select("row_no", "outcome"), expected.items())
    assert ["utility", "path", "row_no"] not in [
        keys for keys, _ in shuffles_into["replay_outcomes"]
    ]
    for table in ("usage_history", "monthly_history"):
        assert [keys for keys, _ in shuffles_into[table]] == [["utility", "account"]]


def test_read_backlog_is_processed_in_bounded_micro_batches(
    spark, five_accounts, tmp_path, set_conf
):
    feed_dir = tmp_path / "usage_reads.parquet"
    reads = pq.read_table(f"{five_accounts}/usage_reads.parquet")
    feed_dir.mkdir()
    for part in range(4):
        pq.write_table(reads[part : part + 2], feed_dir / f"{part}.parquet")
    set_conf("spark.sql.shuffle.partitions", "2")
    set_conf("spark.sql.files.maxPartitionBytes", "1g")
    job = DistinctReads(Inputs(spark, str(tmp_path)), f"{tmp_path}/out")
    job.split_bytes = max(path.stat().st_size for path in feed_dir.iterdir())
    assert to_sorted_rows(job.catch_up(), "account") == [
        (account,) for account in "12345"
    ]
    assert Table(spark, f"{job.folder}/distinct_reads").last_tag() == "batch_1"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
