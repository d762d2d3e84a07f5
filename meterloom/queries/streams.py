"""Entry points for the streaming jobs. Each processes all available input and then stops.

Calling a job again with the same ``output_root`` resumes from its checkpoint and processes only new files.
To run a job continuously, call ``start(every=...)`` on its class in ``meterloom.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from meterloom.queries.common import DEFAULT_SETTINGS, output_folder
from meterloom.settings import RunSettings
from meterloom.sources.inputs import Inputs
from meterloom.streaming.accounts import AccountStatus, ResponseFollowUp, RfpReadiness
from meterloom.streaming.deliveries import (
    DistinctReads,
    FeedArrivals,
    MonthlyHistory,
    WorkbookLanding,
)
from meterloom.streaming.reports import ReportPublishing


def stream_workbook_landing(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Ingest each feed workbook once as it arrives, and return the log of per-file outcomes."""
    return WorkbookLanding(
        Inputs(spark, data_dir), output_folder(spark, output_root)
    ).catch_up()


def stream_usage_dedup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Deduplicate the stream of reads, no matter how late a duplicate arrives."""
    return DistinctReads(
        Inputs(spark, data_dir), output_folder(spark, output_root)
    ).catch_up()


def stream_monthly_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Incrementally update each account's calendar-month usage, with corrections replacing the original reads."""
    return MonthlyHistory(
        Inputs(spark, data_dir), output_folder(spark, output_root)
    ).catch_up()


def stream_feed_arrivals(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Monitor both feeds by file date, counting rows, files and late deliveries per utility."""
    return FeedArrivals(
        Inputs(spark, data_dir), output_folder(spark, output_root)
    ).catch_up()


def stream_account_status(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Update the Back or Not Back status of recently submitted accounts as usage and responses arrive."""
    return AccountStatus(
        Inputs(spark, data_dir), output_folder(spark, output_root), settings
    ).catch_up()


def stream_rfp_ready(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Track when each recent RFP first received usage for an account, and when it became complete."""
    return RfpReadiness(
        Inputs(spark, data_dir), output_folder(spark, output_root), settings
    ).catch_up()


def stream_response_followup(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Identify which responses were followed by usage within a week."""
    return ResponseFollowUp(
        Inputs(spark, data_dir), output_folder(spark, output_root)
    ).catch_up()


def stream_report_publishing(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Publish each RFP's report and notification as soon as incoming workbooks make it due."""
    return ReportPublishing(
        Inputs(spark, data_dir), output_folder(spark, output_root), settings
    ).catch_up()
