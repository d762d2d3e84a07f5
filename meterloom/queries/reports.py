"""Queries that decide which RFP reports are due, publish them and queue their notifications."""

from collections.abc import Collection
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.analytics import follow_up
from meterloom.keys import RFP_KEY
from meterloom.operators.decisions import (
    filter_due_reports,
    build_ledger_from_listing,
    parse_report_listing,
)
from meterloom.plans.landing import LandedFeeds, LandingZone
from meterloom.plans.pricing_run import StagedPricingRun
from meterloom.plans.publishing import (
    SHEET_SIZE_COLUMNS,
    TABLES_FORMAT,
    WORKBOOKS_FORMAT,
    Publication,
    ReportArchive,
    describe_accounts,
)
from meterloom.queries.common import (
    DEFAULT_SETTINGS,
    load_all_submissions,
    output_folder,
    build_pricing_run,
)
from meterloom.settings import RunSettings
from meterloom.sinks.outbox import Outbox
from meterloom.sinks.report_tables import Location, ReportSlices
from meterloom.sinks.sheets import SheetOptions
from meterloom.sinks.tables import Table
from meterloom.sources.feed_files import further_usage_headers
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.joins import materialize_small_table
from meterloom.toolkit.staging import run_concurrently, stage, temporary_staging

DEFAULT_UTILITY = "VELMAR"


def publish_decision(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return whether each recent RFP is due a report this quarter, and the report path. Nothing is written."""
    decisions = build_pricing_run(spark, data_dir, settings).decide()
    return decisions.select(*RFP_KEY, "quarter", "not_back", "decision", "report_path")


def published_report_ledger(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write and return the ledger of reports found in the output folders, with the order in which they were issued."""
    inputs = Inputs(spark, data_dir)
    with temporary_staging(spark):
        ledger = build_ledger_from_listing(
            inputs["published_reports"], inputs["utility_profiles"]
        )
        return Table(
            spark, f"{output_folder(spark, output_root)}/issued_reports"
        ).replace(ledger)


def stale_reports(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each report issued this quarter, regardless of RFP age, count the accounts with new reads since it was issued."""
    inputs = Inputs(spark, data_dir)
    profiles = inputs["utility_profiles"]
    issued_reports = parse_report_listing(inputs["published_reports"], profiles).filter(
        F.col("quarter") == settings.quarter
    )
    return follow_up.find_stale_reports(
        issued_reports, load_all_submissions(inputs), inputs["usage_reads"], profiles
    )


def all_utilities_report(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
    formats: Collection[str] = (TABLES_FORMAT,),
) -> DataFrame:
    """Run the full pipeline on the loaded tables, publishing every due report for all utilities.

    Returns each RFP's decision and sheet sizes. Utilities without a profile and feeds without data are
    logged to the ``logs/input_issues`` table.
    """
    archive = ReportArchive(spark, output_folder(spark, output_root))
    with temporary_staging(spark):
        return _publish_with_sizes(
            Publication(Inputs(spark, data_dir), settings, archive, formats=formats)
        )


def utility_report(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
    formats: Collection[str] = (TABLES_FORMAT,),
    utility: str = DEFAULT_UTILITY,
) -> DataFrame:
    """Run the full pipeline for one utility, and return a per-account summary of its reports."""
    archive = ReportArchive(spark, output_folder(spark, output_root))
    with temporary_staging(spark):
        publication = Publication(
            Inputs(spark, data_dir), settings, archive, utility, formats
        )
        accounts = publication.publish_and_describe("accounts", describe_accounts)
    status_cols = [
        "account",
        "rfp_name",
        "status",
        "description",
        "reason",
        "decision",
        "report_path",
    ]
    return accounts.select(
        *status_cols, "months", "total_use", "full_months", "annual_use"
    )


def report_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
    formats: Collection[str] = (WORKBOOKS_FORMAT,),
) -> DataFrame:
    """Run the full pipeline from raw files: ingest the workbooks, then publish a workbook for every due RFP.

    Ingested rows, unreadable files and feeds without data are recorded under ``landing``. Ingestion is
    incremental: a later run with the same ``output_root`` parses only new or changed feed files.
    """
    root = output_folder(spark, output_root)
    with temporary_staging(spark):
        landed_inputs, _ = _land_feeds(spark, data_dir, settings, root)
        return _publish_with_sizes(
            Publication(
                landed_inputs, settings, ReportArchive(spark, root), formats=formats
            )
        )


def report_full_export(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Publish like ``report_from_workbooks``, but include every source usage column and write months as date values.

    Returns a summary of the contents of each report column.
    """
    root = output_folder(spark, output_root)
    archive = ReportArchive(spark, root)
    with temporary_staging(spark):
        landed_inputs, feeds = _land_feeds(spark, data_dir, settings, root)
        options = SheetOptions(
            materialize_small_table(further_usage_headers(feeds.files)), real_dates=True
        )
        Publication(
            landed_inputs,
            settings,
            archive,
            formats=[WORKBOOKS_FORMAT],
            sheet_options=options,
        ).publish()
    return archive.workbooks.column_census().drop("report_path")


def report_workbooks(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Publish the five-sheet workbook for every due RFP, regardless of ``in_all``, and summarize the written sheets."""
    archive = ReportArchive(spark, output_folder(spark, output_root))
    with temporary_staging(spark):
        Publication(
            Inputs(spark, data_dir), settings, archive, F.lit(True), [WORKBOOKS_FORMAT]
        ).publish()
    return archive.workbooks.outline()


def report_partitions(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Write the five report tables for all recent RFPs as replaceable partitions, and return the stored row counts."""
    slices = ReportSlices(spark, f"{output_folder(spark, output_root)}/report_slices")
    with temporary_staging(spark):
        run = StagedPricingRun(Inputs(spark, data_dir), settings)
        rfps, _ = run_concurrently(
            spark, [lambda: stage(run.rfps, "rfps"), lambda: run.reads]
        )
        slices.replace(rfps, run.report_table, Location.new(settings.quarter, rfps))
    return slices.sizes()


def report_outbox(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Queue a notification for each due report that does not already have one, and return the outbox."""
    outbox = Outbox(spark, f"{output_folder(spark, output_root)}/outbox")
    outbox.queue(
        filter_due_reports(build_pricing_run(spark, data_dir, settings).decide())
    )
    return outbox.read()


def report_rerun_late_files(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
    days_later: int = 7,
) -> DataFrame:
    """Publish on the run date and again ``days_later`` days later, each time using only the files received by then.

    The second run reads the ledger to find the reports that the first one issued. Returns the decisions of both runs.
    """
    inputs = Inputs(spark, data_dir)
    root = output_folder(spark, output_root)
    run_logs = []
    first_run_date = settings.dated().run_date
    for run_no, run_date in enumerate(
        (first_run_date, first_run_date + timedelta(days=days_later)), start=1
    ):
        with temporary_staging(spark):
            archive = ReportArchive(spark, root)
            publication = Publication(
                inputs.received_by(run_date),
                replace(settings, run_date=run_date),
                archive,
            )
            run_log = publication.publish_and_describe(
                "completeness", lambda run: run.completeness, counts_only=True
            )
        run_logs.append(run_log.withColumn("run_no", F.lit(run_no)))
    combined_logs = reduce(DataFrame.unionByName, run_logs)
    return combined_logs.select(
        "run_no", *RFP_KEY, "not_back", "joined_reads", "decision", "report_path"
    )


def report_restart(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
    steps_before_stop: int = 1,
) -> DataFrame:
    """Simulate failure recovery: interrupt a publishing run, restart it, then run it once more.

    By default the first run leaves every report partially written. The runs share only persisted state.
    Returns each published report with its stored rows and notifications.
    """
    inputs = Inputs(spark, data_dir)
    root = output_folder(spark, output_root)
    with temporary_staging(spark):
        steps = Publication(inputs, settings, ReportArchive(spark, root)).steps()
        for step in steps[:steps_before_stop]:
            step()
    for _ in ("restart", "rerun"):
        with temporary_staging(spark):
            Publication(inputs, settings, ReportArchive(spark, root)).publish()
    return ReportArchive(spark, root).inventory()


def _land_feeds(
    spark: SparkSession, data_dir: str, settings: RunSettings, root: str
) -> tuple[Inputs, LandedFeeds]:
    return LandingZone(spark, f"{root}/landing").load_for_run(
        Inputs(spark, data_dir), settings, F.col("in_all")
    )


def _publish_with_sizes(publication: Publication) -> DataFrame:
    rfps = publication.publish_and_describe("sheet_sizes", lambda run: run.sheet_sizes)
    return rfps.select(
        *RFP_KEY,
        "not_back",
        "decision",
        "report_path",
        *SHEET_SIZE_COLUMNS,
        "total_use",
    )
