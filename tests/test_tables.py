from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from meterloom import Inputs, RunSettings
from meterloom.queries.catalog import get_sql_definition
from meterloom.queries.history import (
    coverage_spans,
    feed_quality_by_file,
    quarantine_replay,
    usage_store_merge,
)
from meterloom.queries.usage import monthly_usage, period_daily_rate, usage_summaries
from meterloom.sinks.tables import KeyedTable, Table
from meterloom.sinks.usage_store import UsageStore
from tests.support import (
    assert_rows_equal,
    frame,
    to_sorted_rows,
    count_scanned_rows,
    run_sql,
    write_tables,
)

KEY_VALUE_SCHEMA = "key int, value string"


def test_append_replace_and_tags(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.append(frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]), "first")
    snapshot_df = table.read()
    assert_rows_equal(
        table.append(frame(spark, KEY_VALUE_SCHEMA, [(1, "retried")]), "first"),
        [(1, "a")],
    )
    table.append(frame(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
    assert_rows_equal(Table(spark, tmp_path).read(), [(1, "a"), (2, "b")])
    table.replace(frame(spark, KEY_VALUE_SCHEMA, [(3, "c")]))
    assert_rows_equal(table.read(), [(3, "c")])
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert [Path(folder).is_dir() for folder in table.obsolete_folders()] == [
        True,
        True,
    ]


def test_failed_write_preserves_previous_state(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    failing_df = spark.range(0, 40, 1, 4).selectExpr(
        "int(id) AS key", "IF(id < 39, 'x', raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df, "second")
    assert_rows_equal(table.read(), [(1, "a")])
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(1, "b")]), "second")
    assert_rows_equal(table.read(), [(1, "b")])


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path / "a b", ["key"], KEY_VALUE_SCHEMA, compact_after=3
    )
    expected = {}
    for i in range(7):
        changes = {i: "new", i // 2: None if i % 2 else f"v{i}"}
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, changes.items()), f"batch_{i}")
        expected |= changes
        assert_rows_equal(table.read(), expected.items())
    table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(0, "replayed")]), "batch_0")
    assert table.obsolete_folders()
    assert_rows_equal(
        table.read(matching=frame(spark, "key int", [(0,), (3,), (3,), (99,)])),
        [(0, None), (3, "v6")],
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["key"], KEY_VALUE_SCHEMA, compact_after=2)
    original_df = table.replace(
        spark.range(5_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for i in range(5):
        table.upsert(frame(spark, KEY_VALUE_SCHEMA, [(i, "changed"), (-1, f"v{i}")]))
    assert (
        set(original_df.inputFiles()) <= set(table.read().inputFiles())
        and table.obsolete_folders()
    )
    assert table.read().count() == 5_001
    assert_rows_equal(
        table.read().filter("key < 5"),
        [(-1, "v4"), *((i, "changed") for i in range(5))],
    )


def test_merge_inserts_updates_and_ignores_stale_rows(spark, tmp_path):
    reads = [
        {"account": "1", "file_date": date(2024, 3, 2), "projected_usage": 10.0},
        {
            "account": "01",
            "file_date": date(2024, 3, 3),
            "projected_usage": 20.0,
            "from_date": "4/1/2023",
        },
        {"account": "1", "file_date": date(2024, 3, 1), "projected_usage": 30.0},
        {"account": None},
    ]
    inputs = Inputs(spark, write_tables(tmp_path, usage_reads=reads))
    store = UsageStore(spark, f"{tmp_path}/store", inputs["utility_profiles"])
    changes = [
        to_sorted_rows(
            store.merge(inputs["usage_reads"].filter(f"row_no = {batch_id}"), batch_id),
            "usage",
        )
        for batch_id in (1, 2, 3, 4, 2, 4)
    ]
    assert changes == [[(10.0,)], [(20.0,)], [], [], [], []]
    assert_rows_equal(
        store.history.read().select("usage", "first_batch", "stored_batch"),
        [(20.0, 1, 2)],
    )
    assert_rows_equal(
        store.rejected.read().select("row_no", "cause"), [(4, "no_account")]
    )


def test_merge_is_order_independent_and_store_is_queryable(spark, messy_dir, tmp_path):
    merged_df = usage_store_merge(spark, messy_dir, tmp_path, batches=(3, 1, 2, 1))
    assert_rows_equal(
        merged_df, run_sql(messy_dir, get_sql_definition("usage_store_merge"))
    )
    spans_df = coverage_spans(
        spark, write_tables(tmp_path / "no raw rows"), store=tmp_path
    )
    assert_rows_equal(
        spans_df, run_sql(messy_dir, get_sql_definition("coverage_spans"))
    )


def test_invalid_rows_are_quarantined_exactly_once(spark, messy_dir, tmp_path):
    totals = feed_quality_by_file(spark, messy_dir, tmp_path).groupBy().sum().first()
    cause_counts = dict(
        Table(spark, tmp_path / "quarantine").read().groupBy("cause").count().collect()
    )
    assert len(cause_counts) == 5 and cause_counts == {
        cause: totals[f"sum({cause})"] for cause in cause_counts
    }


def test_reads_with_unparseable_dates_are_quarantined(spark, tmp_path):
    reads = [
        {"account": "1"},
        {"account": "1", "to_date": "TBD"},
        {"account": "1", "from_date": None},
    ]
    reads += [{"account": "never submitted", "to_date": "TBD"}]
    folder = write_tables(
        tmp_path, submissions=[{"account": "1"}], usage_reads=reads + reads
    )
    assert to_sorted_rows(
        period_daily_rate(spark, folder, output_root=tmp_path), "row_no", "daily_use"
    ) == [(1, 10.0)]
    assert to_sorted_rows(
        Table(spark, tmp_path / "undated_reads").read(), "row_no", "rfp_name"
    ) == [(2, "A"), (3, "A")]


def test_rerun_overwrites_summaries(spark, tmp_path):
    for usage in (300.0, 600.0):
        reads = [
            {"account": "1", "projected_usage": usage},
            {"account": "1", "to_date": "TBD"},
        ]
        folder = write_tables(
            tmp_path / str(usage), submissions=[{"account": "1"}], usage_reads=reads
        )
        summaries_df = usage_summaries(spark, folder, output_root=tmp_path / "out")
        assert_rows_equal(
            summaries_df.select("summary", "amount"),
            [("cal", usage), ("tab", usage), ("ts", usage)],
        )
    assert_rows_equal(
        Table(spark, tmp_path / "out/unprorated_reads")
        .read()
        .select("row_no", "cause"),
        [(2, "bad_date")],
    )


def test_small_batch_lookup_scans_few_rows_of_large_store(spark, tmp_path, set_conf):
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path, utility_profiles=[{}, {"utility": "V"}], usage_reads=[{}]
        ),
    )
    reads_df = (
        inputs["usage_reads"]
        .drop("utility", "account")
        .selectExpr("*", "explode(sequence(1, 40000)) AS n")
    )
    store = UsageStore(spark, f"{tmp_path}/store", inputs["utility_profiles"])
    set_conf("parquet.block.size", "8192")
    store.merge(
        reads_df.selectExpr(
            "*", "IF(n % 2 = 0, 'U', 'V') AS utility", "string(n) AS account"
        ),
        1,
    )

    set_conf("spark.sql.adaptive.enabled", "false")
    accounts = [("U", f"E{account_no:010d}") for account_no in (2, 20_000, 40_000)]
    matched_df = store.history.read_unmerged(
        matching=frame(spark, "utility string, account string", accounts)
    )
    assert 3 <= count_scanned_rows(matched_df) < 2_000
    assert to_sorted_rows(matched_df, "utility", "account") == accounts


def test_extra_date_formats_recover_reads_into_monthly_usage(spark, tmp_path):
    reads = [
        {"from_date": "4/1/23"},
        {"from_date": "45017", "to_date": "4/30/2023 0:00", "projected_usage": 600.0},
        {"from_date": "5/1/23"},
        {"from_date": "4/1/23", "projected_usage": None},
        {"from_date": "4/1/2023 24:00"},
    ]
    folder = write_tables(
        tmp_path,
        submissions=[{"account": "1"}],
        usage_reads=[{"account": "1", **r} for r in reads],
    )
    outcomes = list(
        enumerate(
            ["superseded", "recovered", "no_days", "no_usage", "bad_date"], start=1
        )
    )
    for _ in ("replay", "second replay"):
        replayed_df = quarantine_replay(spark, folder, tmp_path)
        assert to_sorted_rows(replayed_df, "row_no", "outcome") == outcomes
        assert (
            to_sorted_rows(
                Table(spark, tmp_path / "quarantine").read(), "row_no", "cause"
            )
            == outcomes[2:]
        )
        assert to_sorted_rows(
            Table(spark, tmp_path / "monthly_history").read(), "prorated_use"
        ) == [(600.0,)]
    assert_rows_equal(
        replayed_df, run_sql(folder, get_sql_definition("quarantine_replay"))
    )
    monthly_df = monthly_usage(
        spark, folder, RunSettings(60, date(2024, 4, 2), ("M/d/yy",))
    )
    assert to_sorted_rows(monthly_df, "attr", "prorated_use") == [
        (date(2023, 4, 30), 300.0)
    ]
