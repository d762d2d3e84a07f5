"""Publish each due report exactly once, even across job failures and restarts.

A run writes the reports, then records them in the ledger, then queues notifications. A report counts as
published only once it is in the ledger, so a partially written one stays due for the next run. Notifications
are derived from the ledger, so if a run fails before queuing them, the next run queues them instead.
"""

from collections.abc import Callable, Collection
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.amounts import total
from meterloom.keys import ACCOUNT_KEY, RFP_KEY
from meterloom.operators.decisions import PUBLISH, filter_due_reports
from meterloom.operators.profiles import with_profile
from meterloom.operators.summaries import (
    compute_account_totals,
    compute_annual_usage,
    filter_complete_months,
)
from meterloom.plans.pricing_run import PricingRun, StagedPricingRun
from meterloom.settings import RunSettings
from meterloom.sinks.outbox import Outbox
from meterloom.sinks.report_tables import (
    INDEX_SCHEMA,
    REPORT_SCHEMAS,
    Location,
    ReportTables,
)
from meterloom.sinks.sheets import ReportSheets, SheetOptions
from meterloom.sinks.tables import Table
from meterloom.sinks.workbooks import MAX_DATA_ROWS, ReportWorkbooks
from meterloom.sources.inputs import FEED_TABLES, InputError, Inputs
from meterloom.toolkit.joins import join_skewed, materialize_small_table
from meterloom.toolkit.staging import locked_cached_property, run_concurrently, stage

TABLES_FORMAT = "tables"
WORKBOOKS_FORMAT = "workbooks"
SHEET_SIZE_COLUMNS = ["status_rows", "read_rows", "cal_rows", "tab_rows", "ts_rows"]

_ROW_TABLES = ("submissions", *FEED_TABLES)

# Pre-filtering to the due reports' reads is only worthwhile when they are less than this fraction of all reads.
_RFP_FILTER_THRESHOLD = 0.5


class ReportArchive:
    """All publishing outputs under one output root. Supports only one writer at a time."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_sheet: int = MAX_DATA_ROWS
    ):
        self.tables = ReportTables(spark, f"{root}/report_tables")
        self.workbooks = ReportWorkbooks(spark, root, rows_per_sheet)
        self.ledger = Table(
            spark,
            f"{root}/ledger",
            f"{INDEX_SCHEMA}, not_back bigint, report_path string",
        )
        self.outbox = Outbox(spark, f"{root}/outbox")
        self._spark = spark
        self._root = root

    def log(self, name: str) -> Table:
        """Return a log table that runs append to, such as ``decisions`` or ``input_issues``."""
        return Table(self._spark, f"{self._root}/logs/{name}")

    def read(self, dataset: str) -> DataFrame:
        """Read one of the five report tables for all published reports. ``run_id`` distinguishes an RFP's versions."""
        return self.tables.read(dataset, self.ledger.read()).drop("shard")

    def inventory(self) -> DataFrame:
        """Return each published report with its actual stored row and notification counts."""
        ledger = self.ledger.read()
        dataset_by_column = {
            "status_rows": "account_status",
            "read_rows": "usage_by_rfp",
            "ts_rows": "ts_summary",
        }
        row_count_aggs = [
            total(F.when(F.col("dataset") == dataset, F.col("n_rows"))).alias(name)
            for name, dataset in dataset_by_column.items()
        ]
        report_key = [*RFP_KEY, "report_path"]
        row_counts = (
            ledger.join(self.tables.sizes(ledger), [*RFP_KEY, "run_id"], "left")
            .groupBy(*report_key)
            .agg(*row_count_aggs)
        )
        notification_counts = (
            self.outbox.read()
            .groupBy(*RFP_KEY, F.col("attachment_path").alias("report_path"))
            .count()
        )
        return row_counts.join(notification_counts, report_key, "left").select(
            *row_counts.columns, F.coalesce("count", F.lit(0)).alias("notifications")
        )


class _DueReports(NamedTuple):
    rfps: DataFrame
    source: PricingRun
    location: Location


class Publication:
    """A single publishing run. Inputs are validated before anything is written.

    ``utilities`` is a utility name or a filter condition on the profiles, and defaults to ``in_all``.
    ``formats`` selects Parquet tables, workbooks or both, and ``sheet_options`` sets the workbook layout.

    Decisions are computed first, from a cheap scan of the feed. If few reports are due, as on most days of a
    quarter, only their reads are deduplicated and prorated, unless a description of the full run needs them all.
    """

    def __init__(
        self,
        inputs: Inputs,
        settings: RunSettings,
        archive: ReportArchive,
        utilities: str | Column | None = None,
        formats: Collection[str] = (TABLES_FORMAT,),
        sheet_options: SheetOptions = SheetOptions(),
    ):
        if not formats or set(formats) - {TABLES_FORMAT, WORKBOOKS_FORMAT}:
            raise ValueError(
                f"formats must name {TABLES_FORMAT!r}, {WORKBOOKS_FORMAT!r} or both, got {formats!r}"
            )
        inputs.require("utility_profiles", "published_reports", *_ROW_TABLES)
        utility_filter = build_utility_filter(inputs, utilities)
        if isinstance(utilities, str):
            inputs = inputs.replacing(
                **{name: inputs[name].filter(utility_filter) for name in _ROW_TABLES}
            )
        inputs = inputs.replacing(
            usage_reads=sheet_options.with_further_cells(inputs["usage_reads"])
        )
        self.run = StagedPricingRun(inputs, settings, utility_filter)
        self._archive = archive
        self._formats = formats
        self._sheet_options = sheet_options
        self._may_narrow = True

    def publish(self) -> DataFrame:
        """Publish the due reports, and return the logged decision for each RFP."""
        decision_log, *_ = run_concurrently(
            self.run.spark,
            [
                lambda: self._log("decisions", self._decisions),
                lambda: self._log("input_issues", input_issues(self.run)),
                *self._report_writes(),
            ],
        )
        self._record()
        self._notify()
        return decision_log

    def steps(self) -> list[Callable[[], object]]:
        """Return the publishing writes in order. A run can safely be interrupted between or during any of them."""
        return [*self._report_writes(), self._record, self._notify]

    def publish_and_describe(
        self,
        log_name: str,
        describe: Callable[[PricingRun], DataFrame],
        counts_only: bool = False,
    ) -> DataFrame:
        """Publish, and concurrently log the output of ``describe``, joined to the RFP decisions, to ``log_name``.

        Set ``counts_only`` if ``describe`` needs only counts. A run with few due reports then stages and
        prorates only their reads.
        """

        def log_description() -> DataFrame:
            stages_all_reads = not counts_only or (
                self._due is not None and self._due.source is self.run
            )
            description_df = describe(
                self.run if stages_all_reads else self.run.unstaged()
            ).drop("not_back")
            decisions = self._decisions.select(
                *RFP_KEY, "not_back", "decision", "report_path"
            )
            return self._log(
                log_name, join_skewed(description_df, decisions, RFP_KEY, "left")
            )

        self._may_narrow = counts_only
        _, description = run_concurrently(
            self.run.spark, [self.publish, log_description]
        )
        return description

    @locked_cached_property
    def _existing(self) -> DataFrame:
        """Report paths from the input listing and the ledger. This archive's workbooks count only once recorded."""
        listed_reports = self.run.inputs["published_reports"].join(
            self._archive.workbooks.begun.read(), "path", "left_anti"
        )
        return listed_reports.select("path").union(
            self._archive.ledger.read().select("report_path")
        )

    @locked_cached_property
    def _decisions(self) -> DataFrame:
        """The publishing decisions, materialized before the run updates the ledger they depend on."""
        return stage(self.run.decide(self._existing), "decisions")

    @locked_cached_property
    def _due(self) -> _DueReports | None:
        is_due = F.col("decision") == PUBLISH
        n_submissions, n_due_rows, n_total_rows = self._decisions.agg(
            total(F.when(is_due, F.col("n_submissions"))),
            total(F.when(is_due, F.col("delivered_rows"))),
            total("delivered_rows"),
        ).first()
        if n_submissions == 0:
            return None
        rfps = filter_due_reports(self._decisions)
        is_below_threshold = n_due_rows < _RFP_FILTER_THRESHOLD * n_total_rows
        source_run = (
            self.run.narrowed_to(rfps, n_submissions)
            if is_below_threshold and self._may_narrow
            else self.run
        )
        return _DueReports(
            rfps, source_run, Location.new(self.run.settings.quarter, rfps)
        )

    def _report_writes(self) -> list[Callable[[], object]]:
        table_writes = {
            dataset: partial(self._write_table, dataset) for dataset in REPORT_SCHEMAS
        }
        table_writes |= {
            "monthly_usage": lambda: self._stored_months,
            "ts_summary": self._write_complete_months,
        }
        writes_by_format = {
            TABLES_FORMAT: table_writes.values(),
            WORKBOOKS_FORMAT: [self._write_workbooks],
        }
        return [
            write
            for fmt in writes_by_format
            if fmt in self._formats
            for write in writes_by_format[fmt]
        ]

    def _write_table(self, dataset: str) -> None:
        if due := self._due:
            self._archive.tables.write(
                dataset, due.source.report_table(dataset, due.rfps), due.location
            )

    @locked_cached_property
    def _stored_months(self) -> DataFrame | None:
        """The monthly usage of the due reports, written on first access."""
        if not (due := self._due):
            return None
        self._write_table("monthly_usage")
        return self._archive.tables.written("monthly_usage", due.location)

    def _write_complete_months(self) -> None:
        if due := self._due:
            self._archive.tables.write_in_place(
                "ts_summary", filter_complete_months(self._stored_months), due.location
            )

    def _write_workbooks(self) -> None:
        if due := self._due:
            get_table = partial(due.source.report_table, rfps=due.rfps)
            sheets, sizes = run_concurrently(
                self.run.spark,
                [
                    lambda: ReportSheets(
                        get_table, due.source.month_numbers, self._sheet_options
                    ),
                    lambda: due.source.sheet_sizes.select(
                        *RFP_KEY, F.greatest(*SHEET_SIZE_COLUMNS).alias("longest_sheet")
                    ),
                ],
            )
            self._archive.workbooks.write(
                sheets, due.rfps.join(sizes, RFP_KEY), self._existing
            )

    def _record(self) -> None:
        if due := self._due:
            entries = due.location.assign_to(
                due.rfps.select(*RFP_KEY, "not_back", "report_path")
            )
            self._archive.ledger.append(entries, tag=due.location.run_id)

    def _notify(self) -> None:
        self._archive.outbox.queue(self._archive.ledger.read())

    def _log(self, name: str, df: DataFrame) -> DataFrame:
        return self._archive.log(name).append(
            df.withColumn("run_date", F.lit(self.run.settings.run_date))
        )


def build_utility_filter(inputs: Inputs, utilities: str | Column | None) -> Column:
    """Convert ``utilities`` to a filter condition on the profiles. Raise ``InputError`` for an unknown name."""
    if not isinstance(utilities, str):
        return F.col("in_all") if utilities is None else utilities
    utility_filter = F.col("utility") == utilities
    if inputs["utility_profiles"].filter(utility_filter).isEmpty():
        raise InputError(f"Unknown utility {utilities!r}")
    return utility_filter


def input_issues(run: PricingRun) -> DataFrame:
    """Return the run's missing inputs as rows of ``utility``, input ``table`` and ``issue``.

    ``no_profile`` marks a utility whose rows were ignored, and ``no_data`` a feed with no rows
    in the utility's lookback window. Neither fails the run.
    """
    # Scan each table once (feeds only for the run's dates) and reduce it to one row per utility and date.
    feeds = {
        name: run.inputs[name].filter(run.lookback.may_include(F.col("file_date")))
        for name in FEED_TABLES
    }
    date_dfs = [
        df.select("utility", F.lit(name).alias("table"), "file_date")
        for name, df in feeds.items()
    ]
    date_dfs.append(
        run.inputs["submissions"].selectExpr(
            "utility", "'submissions' AS table", "date(NULL) AS file_date"
        )
    )
    observed_df = materialize_small_table(
        reduce(DataFrame.unionByName, date_dfs).distinct()
    )

    no_profile_df = (
        with_profile(observed_df, run.inputs["utility_profiles"], how="left_anti")
        .drop("file_date")
        .distinct()
    )
    expected_df = run.profiles.select(
        "utility", F.explode(F.lit(list(FEED_TABLES))).alias("table")
    )
    no_data_df = expected_df.join(
        run.lookback.within(observed_df), ["utility", "table"], "left_anti"
    )
    return no_profile_df.withColumn("issue", F.lit("no_profile")).unionByName(
        no_data_df.withColumn("issue", F.lit("no_data"))
    )


def describe_accounts(run: PricingRun) -> DataFrame:
    """Return each account's status and usage totals, regardless of which RFP the usage is attributed to."""
    return (
        run.account_status.join(
            compute_account_totals(run.monthly_usage).drop("rfp_name"),
            ACCOUNT_KEY,
            "left",
        )
        .join(
            compute_annual_usage(run.calendar_profile).select(
                *ACCOUNT_KEY, "annual_use"
            ),
            ACCOUNT_KEY,
            "left",
        )
        .fillna(0)
    )
