"""End-to-end streaming pipeline that publishes reports as soon as incoming workbooks make them due."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.keys import RFP_KEY
from meterloom.operators.decisions import with_report_paths
from meterloom.plans.pricing_run import PricingRun
from meterloom.plans.publishing import WORKBOOKS_FORMAT, Publication, ReportArchive
from meterloom.settings import RunSettings
from meterloom.sources.inputs import Inputs
from meterloom.sources.master_workbooks import concat_submission_sheets
from meterloom.streaming.deliveries import WorkbookLanding
from meterloom.streaming.job import batch_tag
from meterloom.toolkit.staging import stage


class ReportPublishing(WorkbookLanding):
    """Ingest each incoming feed workbook once and publish the reports that are due after each micro-batch.

    Reports, ledger and outbox are stored under ``root``, as in a batch run. Publishing is idempotent, so
    replayed micro-batches need no special handling. Submission workbooks are reloaded on every start.
    If ``settings`` has no run date, each micro-batch uses the current date.

    The first micro-batch after a start, and of each day, checks all utilities. Later ones check only the
    utilities present in the batch.
    """

    name = "stream_report_publishing"

    def __init__(self, inputs: Inputs, root: str, settings: RunSettings):
        super().__init__(inputs, root)
        self.archive = ReportArchive(self.spark, root)
        self._settings = settings
        self._all_seen_on: date | None = None

    def prepare(self) -> None:
        self.zone.load_submissions(
            self.inputs["master_workbooks"], self.inputs["utility_profiles"]
        )
        self._all_seen_on = None

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_feeds = self.zone.append_feeds(batch_df, self._matcher, batch_tag(batch_id))
        settings = self._settings.dated()
        utility_filter = F.col("in_all")
        if settings.run_date == self._all_seen_on:
            batch_utilities = new_feeds.files.select("utility").distinct().collect()
            utility_filter &= F.col("utility").isin(
                [row.utility for row in batch_utilities]
            )
        Publication(
            self._landed(), settings, self.archive, utility_filter, [WORKBOOKS_FORMAT]
        ).publish()
        self._all_seen_on = settings.run_date

    def result(self) -> DataFrame:
        """Return each recent RFP with its ``current_path`` and what this job ``issued`` and stored at that path."""
        run = PricingRun(self._landed(), self._settings, F.col("in_all"))
        ledger_df = self.archive.ledger.read()
        report_key = [*RFP_KEY, "report_path"]
        existing_paths_df = (
            self.inputs["published_reports"]
            .select("path")
            .union(ledger_df.select("report_path"))
        )
        complete_paths_df = existing_paths_df.distinct().selectExpr(
            "path AS complete_path", "true AS is_closed"
        )
        current_path = F.expr(
            "CASE WHEN joined_reads > 0 THEN IF(is_closed, complete_path, partial_path) END"
        )
        notification_counts_df = (
            self.archive.outbox.read()
            .groupBy(*RFP_KEY, F.col("attachment_path").alias("report_path"))
            .count()
        )
        stored_counts_df = (
            self.archive.workbooks.outline()
            .filter("sheet_name = '867 Data'")
            .select(*report_key, "data_rows")
        )
        return (
            with_report_paths(run.completeness, run.profiles, run.settings.quarter)
            .join(complete_paths_df, "complete_path", "left")
            .withColumn("report_path", current_path)
            .join(
                ledger_df.selectExpr(*report_key, "true AS issued"), report_key, "left"
            )
            .join(notification_counts_df, report_key, "left")
            .join(stored_counts_df, report_key, "left")
            .selectExpr(
                *RFP_KEY,
                "not_back",
                "joined_reads AS read_rows",
                "report_path AS current_path",
                "issued IS NOT NULL AS issued",
                "coalesce(count, 0) AS notifications",
                "IF(issued, data_rows, NULL) AS stored_reads",
            )
        )

    def _landed(self) -> Inputs:
        submissions_df = stage(
            concat_submission_sheets(self.zone.submissions.read()), "submission-sheets"
        )
        return (
            self.zone.feeds()
            .as_inputs(self.inputs)
            .replacing(submissions=submissions_df)
        )
