"""Check that streaming jobs match the batch results regardless of arrival order, including after crash recovery."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterloom import Inputs, RunSettings
from meterloom.queries import reports, streams
from meterloom.queries.catalog import QUERIES, get_sql_definition
from meterloom.sinks import tables
from meterloom.sinks.tables import Table
from meterloom.streaming.deliveries import DistinctReads, WorkbookLanding
from tests.support import assert_rows_equal, to_sorted_rows, run_sql, write_tables

# For each job, a crash is injected after the write to this table and before Spark commits the micro-batch.
CRASH_POINTS = {
    "stream_usage_dedup": "distinct_reads",
    "stream_monthly_history": "usage_history",
    "stream_feed_arrivals": "file_arrivals",
    "stream_account_status": "account_status",
    "stream_rfp_ready": "account_arrivals",
    "stream_response_followup": "sightings",
}


class MicroBatchSource:
    """A copy of the input tables that delivers each streamed table in three batches, with rows in random order."""

    def __init__(self, source_dir: str, folder: Path, *streamed: str):
        shutil.copytree(
            source_dir,
            folder,
            ignore=lambda *_: [f"{name}.parquet" for name in streamed],
        )
        folder.chmod(0o755)
        self.folder = str(folder)
        self._tables = {
            folder / f"{name}.parquet": pq.read_table(f"{source_dir}/{name}.parquet")
            for name in streamed
        }

    def deliver(self, batch_index: int) -> None:
        for folder, table in self._tables.items():
            folder.mkdir(exist_ok=True)
            shuffled_indices = random.Random(1).sample(
                range(table.num_rows), table.num_rows
            )
            pq.write_table(
                table.take(shuffled_indices[batch_index::3]), folder / ".arriving"
            )
            (folder / ".arriving").rename(folder / f"part-{batch_index}.parquet")


def run_with_crash(
    source: MicroBatchSource, run_stream, crash_after_table: str, monkeypatch
):
    original_append = Table.append

    def append_then_crash(table, rows, tag=None):
        appended_df = original_append(table, rows, tag)
        if table.path.endswith(crash_after_table):
            raise OSError("crash made up for the test")
        return appended_df

    source.deliver(0)
    run_stream()
    source.deliver(1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(Table, "append", append_then_crash)
        run_stream()
    source.deliver(2)
    return run_stream()


@pytest.mark.parametrize("name", CRASH_POINTS)
def test_stream_recovers_from_crash_without_data_loss_or_duplicates(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    source = MicroBatchSource(
        messy_dir, tmp_path / "in", "usage_reads", "account_responses"
    )

    def run_stream():
        return QUERIES[name](spark, source.folder, output_root=tmp_path / "out")

    result_df = run_with_crash(source, run_stream, CRASH_POINTS[name], monkeypatch)
    assert_rows_equal(result_df, run_sql(messy_dir, get_sql_definition(name)))


def test_workbooks_are_ingested_exactly_once_after_crash(
    spark, tiny_dir, tmp_path, monkeypatch
):
    baseline_job = WorkbookLanding(Inputs(spark, tiny_dir), f"{tmp_path}/undisturbed")
    source = MicroBatchSource(tiny_dir, tmp_path / "in", "feed_files")
    job = WorkbookLanding(Inputs(spark, source.folder), f"{tmp_path}/out")
    log_df = run_with_crash(source, job.catch_up, "feeds", monkeypatch)
    assert_rows_equal(log_df, baseline_job.catch_up())
    assert_rows_equal(job.zone.feeds().usage, baseline_job.zone.feeds().usage)
    stored_count = job.zone.feeds().usage.count() + job.zone.feeds().responses.count()
    assert stored_count == log_df.groupBy().sum("data_rows").first()[0] > 0


def test_running_job_consumes_provided_stream_and_restores_session_conf(
    spark, messy_dir, tmp_path
):
    source = MicroBatchSource(messy_dir, tmp_path / "in", "usage_reads")
    source.deliver(0)
    stream_df = Inputs(spark, source.folder).stream("usage_reads", maxFilesPerTrigger=1)
    job = DistinctReads(Inputs(spark, usage_reads=stream_df), str(tmp_path))
    query = job.start(every="100 milliseconds")
    try:
        source.deliver(1)
        source.deliver(2)
        query.processAllAvailable()
        assert (
            "rocksdbGetCount" in query.recentProgress[0].stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert_rows_equal(
        job.result(), run_sql(messy_dir, get_sql_definition("stream_usage_dedup"))
    )


def append_stream_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Write ``rows`` as a new Parquet file in a streaming source table under ``folder``."""
    table_path = folder / f"{table}.parquet"
    if table_path.is_file():
        table_path.unlink()
        table_path.mkdir()
    staging_dir = write_tables(folder / "next", **{table: rows})
    Path(staging_dir, table_path.name).rename(
        table_path / f"part-{len(list(table_path.iterdir()))}.parquet"
    )


def crash_before_marker(monkeypatch, table: str, run_stream) -> None:
    original_create_marker = tables.create_marker

    def create_marker_or_crash(spark, path: str) -> None:
        if f"/{table}/" in path:
            raise OSError("crash made up for the test")
        original_create_marker(spark, path)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up for the test"
    ):
        patch.setattr(tables, "create_marker", create_marker_or_crash)
        run_stream()


def test_account_status_reflects_later_files_and_submissions(spark, tmp_path):
    def get_statuses(accounts: str, run_date: date | None) -> list[str]:
        reads = [{"account": "1", "file_date": date(2024, 4, 5)}, {"account": "2"}]
        folder = write_tables(
            tmp_path,
            submissions=[{"account": name} for name in accounts],
            usage_reads=reads,
        )
        result_df = streams.stream_account_status(
            spark, folder, RunSettings(60, run_date), tmp_path / "out"
        )
        return [status for _, status in to_sorted_rows(result_df, "account", "status")]

    assert get_statuses("1", date(2024, 4, 2)) == ["Not Back"]
    assert get_statuses("1", None) == ["Back"]
    assert get_statuses("123", None) == ["Back", "Back", "Not Back"]


def test_follow_up_batch_prunes_out_of_range_date_partitions(spark, tmp_path):
    responses = [{"account": "1"}, {"account": "1", "file_date": date(2024, 1, 5)}]
    folder = write_tables(tmp_path, account_responses=responses)
    append_stream_file(tmp_path, "usage_reads", [])
    streams.stream_response_followup(spark, folder, tmp_path / "out")
    (out_of_range_file,) = tmp_path.glob(
        "out/*/sightings/*/file_date=2024-01-05/*.parquet"
    )
    out_of_range_file.write_bytes(b"damaged on purpose, so that reading it fails")
    append_stream_file(
        tmp_path, "usage_reads", [{"account": "1", "file_date": date(2024, 4, 1)}]
    )
    result_df = streams.stream_response_followup(spark, folder, tmp_path / "out").drop(
        "utility", "account"
    )
    assert_rows_equal(
        result_df,
        [(date(2024, 1, 5), None, 0), (date(2024, 3, 25), date(2024, 4, 1), 1)],
    )


def test_report_stream_matches_batch_run(spark, tiny_dir):
    columns = ["utility", "rfp_name", "not_back", "read_rows"]
    batch = reports.report_from_workbooks(spark, tiny_dir)
    streamed = streams.stream_report_publishing(spark, tiny_dir)
    assert_rows_equal(
        streamed.selectExpr(
            *columns,
            "IF(issued, current_path, NULL) AS path",
            "notifications",
            "stored_reads",
        ),
        batch.selectExpr(
            *columns,
            "report_path",
            "bigint(decision = 'publish') AS n",
            "IF(n = 1, read_rows, NULL)",
        ),
    )
