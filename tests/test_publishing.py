from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterloom import InputError, Inputs, Publication, ReportArchive
from meterloom.queries import reports
from meterloom.queries.catalog import get_sql_definition
from meterloom.sinks.report_tables import Location, ReportSlices, ReportTables
from meterloom.sources.inputs import SCHEMAS
from tests.support import (
    assert_rows_equal,
    frame,
    to_sorted_rows,
    run_sql,
    write_tables,
)
from tests.test_pricing_run import SETTINGS, write_example_tables
from tests.xlsx_files import read_workbook

EXPECTED_REPORTS = [
    ("U", "Acme  HQ", "out/U/Q2_2024/Acme  HQ - (1).xlsx", 2, 5, 2, 1),
    ("U", "Gamma", "out/U/Q2_2024/Gamma.xlsx", 1, 1, 1, 1),
]


@pytest.mark.parametrize(("steps_taken", "published"), [(2, 0), (5, 0), (6, 2), (7, 2)])
def test_restart_publishes_and_notifies_exactly_once(
    spark, tmp_path, steps_taken, published
):
    inputs = Inputs(spark, write_example_tables(tmp_path))
    root = f"{tmp_path}/out"
    for step in Publication(inputs, SETTINGS, ReportArchive(spark, root)).steps()[
        :steps_taken
    ]:
        step()
    assert (
        ReportArchive(spark, root)
        .read("usage_by_rfp")
        .select("rfp_name")
        .distinct()
        .count()
        == published
    )

    log_df = Publication(inputs, SETTINGS, ReportArchive(spark, root)).publish()
    assert log_df.filter("decision = 'exists'").count() == published
    assert_rows_equal(ReportArchive(spark, root).inventory(), EXPECTED_REPORTS)


def test_invalid_inputs_raise_before_any_write(spark, tmp_path):
    folder = write_example_tables(tmp_path)
    root = tmp_path / "out"
    with pytest.raises(InputError, match="Unknown utility 'u'"):
        reports.utility_report(spark, folder, output_root=root, utility="u")
    reads_path = f"{folder}/usage_reads.parquet"
    pq.write_table(pq.read_table(reads_path).drop_columns("to_date"), reads_path)
    with pytest.raises(InputError, match="usage_reads lacks to_date"):
        reports.all_utilities_report(spark, folder, output_root=root)
    with pytest.raises(InputError, match="Cannot open table"):
        reports.all_utilities_report(spark, f"{tmp_path}/nowhere", output_root=root)
    assert not root.exists()


def test_utilities_are_isolated_in_shared_output_root(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        utility_profiles=[{"utility": name, "output_folder": name} for name in "UVW"],
        submissions=[{"utility": name, "account": "1"} for name in "UVWX"],
        usage_reads=[{"utility": name, "account": "1"} for name in "UV"],
        account_responses=[{"utility": name, "account": "1"} for name in "UW"],
    )
    reports.utility_report(spark, folder, output_root=tmp_path / "out", utility="V")
    summary_df = reports.all_utilities_report(
        spark, folder, output_root=tmp_path / "out"
    )
    assert to_sorted_rows(summary_df, "utility", "decision") == [
        ("U", "publish"),
        ("V", "exists"),
        ("W", "no_data"),
    ]
    archive = ReportArchive(spark, f"{tmp_path}/out")
    assert to_sorted_rows(archive.read("monthly_usage"), "utility") == [("U",), ("V",)]
    assert to_sorted_rows(archive.outbox.read(), "subject") == [("U--A",), ("V--A",)]
    assert set(
        to_sorted_rows(archive.log("input_issues").read(), "utility", "table", "issue")
    ) == {
        ("V", "account_responses", "no_data"),
        ("W", "usage_reads", "no_data"),
        ("X", "submissions", "no_profile"),
    }


def test_large_rfp_is_written_to_one_shard_by_multiple_tasks(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes = [("U", "large", 1, 400_000), ("U", "small", 1, 1)]
    rfps = frame(
        spark,
        "utility string, rfp_name string, n_submissions bigint, delivered_rows bigint",
        sizes,
    )
    status_df = spark.range(1_000).selectExpr(
        "'U' AS utility",
        "IF(id < 900, 'large', 'small') AS rfp_name",
        "string(id) AS account",
        "id AS row_no",
    )
    status_df = status_df.withColumns(
        dict.fromkeys(["status", "description", "reason"], F.lit(""))
    )
    tables = ReportTables(spark, str(tmp_path))
    location = Location.new("Q2_2024", rfps)
    tables.write("account_status", status_df, location)
    large_df, small_df = (
        tables.fetch("account_status", entry)
        for entry in location.assign_to(rfps).collect()
    )
    assert_rows_equal(large_df.union(small_df).select(*status_df.columns), status_df)
    assert [
        df.select(F.input_file_name()).distinct().count() > 1
        for df in (large_df, small_df)
    ] == [True, False]


def test_report_is_identical_when_published_alone_or_with_others(spark, tmp_path):
    inputs = Inputs(spark, write_example_tables(tmp_path))
    published_df = frame(
        spark, SCHEMAS["published_reports"], [("out/U/Q2_2024/Acme  HQ.xlsx", None)]
    )
    workbooks = []
    for name, run_inputs in (
        ("together", inputs),
        ("alone", inputs.replacing(published_reports=published_df)),
    ):
        Publication(
            run_inputs,
            SETTINGS,
            ReportArchive(spark, f"{tmp_path}/{name}"),
            formats=["workbooks"],
        ).publish()
        workbooks.append(
            {
                path.name: read_workbook(path.read_bytes())
                for path in (tmp_path / name).rglob("*.xlsx")
            }
        )
    assert workbooks[1] == {"Gamma.xlsx": workbooks[0]["Gamma.xlsx"]}


def test_report_outbox_is_idempotent(spark, tmp_path):
    folder = write_example_tables(tmp_path)
    assert [
        reports.report_outbox(spark, folder, SETTINGS, tmp_path / "out").count()
        for _ in range(2)
    ] == [2, 2]


def test_rerun_overwrites_only_its_own_partitions(spark, tmp_path):
    all_submissions = [
        {"account": "1", "rfp_name": "a\\%20"},
        {"account": "2", "rfp_name": "#"},
    ]
    for run_no, (submissions, accounts) in enumerate(
        [(all_submissions, "12"), (all_submissions[:1], "2")]
    ):
        reads = [{"account": account} for account in accounts]
        folder = write_tables(
            tmp_path / str(run_no), submissions=submissions, usage_reads=reads
        )
        sizes_df = reports.report_partitions(spark, folder, output_root=tmp_path)
    assert dict(sizes_df.groupBy("rfp_name").count().collect()) == {"a\\%20": 1, "": 5}

    slices = ReportSlices(spark, f"{tmp_path}/report_slices")
    overwritten_df = slices.fetch("account_status", "U", "Q2_2024", "a\\%20")
    assert to_sorted_rows(overwritten_df, "account", "status") == [
        ("E0000000001", "Not Back")
    ]
    assert to_sorted_rows(slices.read("monthly_usage"), "rfp_name", "prorated_use") == [
        ("", 300.0)
    ]
    with pytest.raises(KeyError):
        slices.fetch("account_status", "U", "Q1_2024", "")


@pytest.mark.parametrize("tables", ["data_dir", "messy_dir"])
def test_rerun_with_late_files_publishes_only_new_reports(spark, request, tables):
    folder = request.getfixturevalue(tables)
    published_paths = pq.read_table(f"{folder}/published_reports.parquet")[
        "path"
    ].to_pylist()
    sql = (
        get_sql_definition("publish_decision")
        + " JOIN rfp_completeness USING (utility, rfp_name, not_back)"
    )
    sql += " JOIN utility_profiles USING (utility) WHERE in_all"
    columns = (
        "utility",
        "rfp_name",
        "not_back",
        "joined_reads",
        "decision",
        "report_path",
    )
    expected = []
    for run_no, cutoff in enumerate(
        [datetime(2024, 4, 3, tzinfo=UTC), datetime(2024, 4, 10, tzinfo=UTC)], start=1
    ):
        decisions = run_sql(
            folder,
            sql.replace("2024-04-03", str(cutoff.date())),
            usage_reads=pq.read_table(f"{folder}/usage_reads.parquet").filter(
                pc.field("received_at") < cutoff
            ),
            published_reports=pa.table({"path": published_paths}),
        )
        published_paths += decisions["report_path"].drop_null().to_pylist()
        expected += [(run_no, *row) for row in to_sorted_rows(decisions, *columns)]
    assert_rows_equal(reports.report_rerun_late_files(spark, folder), expected)


def test_all_reports_in_quarter_are_checked_for_staleness(spark, tmp_path):
    january = datetime(2024, 1, 5, tzinfo=UTC)
    february = datetime(2024, 2, 5, tzinfo=UTC)
    folder = write_tables(
        tmp_path,
        submissions=[
            {"account": "1", "rfp_name": "Old", "day_submitted": "2023-06-01"},
            {"account": "2"},
        ],
        usage_reads=[
            {"account": "1", "file_date": january.date(), "received_at": february}
        ],
        published_reports=[
            {"path": f"out/U/Q2_2024/{name}.xlsx", "modified_at": january}
            for name in ("Old", "Gone")
        ],
    )
    stale = reports.stale_reports(spark, folder).select(
        "rfp_name", "n_accounts", "changed_accounts", "last_news_at"
    )
    assert_rows_equal(stale, [("Old", 1, 1, february), ("Gone", 0, 0, None)])


def test_report_paths_are_unique(spark, tmp_path):
    # "B - (1)" is skipped because of a path collision with "B", so it does not block "B - (1) - (2)".
    missing = {"B": 1, "B - (1)": 2, "B - (1) - (2)": 0, "C - (1)": 0, "C": 1}
    submissions = [
        {"account": f"{name}{k}", "rfp_name": name}
        for name, n in missing.items()
        for k in range(n + 1)
    ]
    folder = write_tables(
        tmp_path,
        submissions=submissions,
        usage_reads=[{"account": f"{name}0"} for name in missing],
    )
    decisions = reports.publish_decision(spark, folder).toArrow()
    expected = dict(zip(missing, ["publish", "exists", "publish", "publish", "exists"]))
    assert dict(to_sorted_rows(decisions, "rfp_name", "decision")) == expected
    assert_rows_equal(
        decisions, run_sql(folder, get_sql_definition("publish_decision"))
    )


def test_run_with_summary_and_few_due_reports_stages_each_table_once(
    spark, tmp_path, staged_tables
):
    folder = write_tables(
        tmp_path,
        submissions=[
            {"account": account, "rfp_name": "Due" if account == "1" else "Done"}
            for account in "12345"
        ],
        usage_reads=[{"account": account} for account in "12345"],
        published_reports=[{"path": "out/U/Q2_2024/Done.xlsx"}],
    )
    reports.all_utilities_report(spark, folder, output_root=tmp_path)
    assert [
        sum(f"/staged-{name}-" in path for path in staged_tables)
        for name in ("reads", "monthly-usage")
    ] == [1, 1]
