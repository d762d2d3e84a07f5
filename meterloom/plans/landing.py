"""Ingest raw workbooks into landing tables.

Decoding is expensive and Spark cannot push pruning into it, so each feed file is decoded once, by
the first run that needs it. All later steps and runs read Parquet.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.plans.pricing_run import PricingRun
from meterloom.settings import RunSettings
from meterloom.sinks.tables import Table, digest
from meterloom.sources import feed_files, master_workbooks
from meterloom.sources.feed_files import (
    FEED_COLUMNS,
    LOG_COLUMNS,
    RESPONSE_FEED,
    USAGE_FEED,
    FeedMatcher,
)
from meterloom.sources.inputs import Inputs, stream_table
from meterloom.toolkit.joins import join_small, materialize_small_table
from meterloom.toolkit.staging import run_concurrently, stage, temporary_staging

_TABLE_BY_FEED = {USAGE_FEED: "usage_reads", RESPONSE_FEED: "account_responses"}
_LOG_TABLE = "load_log"
_LANDING_SCHEMA = f"{feed_files.TYPED_SCHEMA}, table string"


class LandedFeeds(NamedTuple):
    """The rows of both feeds, plus one row per utility, feed and file with its load status and ``header``."""

    usage: DataFrame
    responses: DataFrame
    files: DataFrame

    @classmethod
    def among(cls, landed_df: DataFrame) -> "LandedFeeds":
        feeds = [
            landed_df.filter(F.col("table") == name).select(*FEED_COLUMNS[feed])
            for feed, name in _TABLE_BY_FEED.items()
        ]
        return cls(
            *feeds,
            landed_df.filter(F.col("table") == _LOG_TABLE).select(
                *LOG_COLUMNS, "received_at", "header"
            ),
        )

    @property
    def load_log(self) -> DataFrame:
        """The load status of each file."""
        return self.files.select(*LOG_COLUMNS)

    def as_inputs(self, inputs: Inputs) -> Inputs:
        """Return ``inputs`` with both feed tables replaced by the landed rows."""
        return inputs.replacing(
            usage_reads=self.usage, account_responses=self.responses
        )


class LandingZone:
    """The landing tables and load error logs under ``root``.

    Usage rows, response rows and the load log are partitions of ``feeds``, so one write commits all three.
    Its files are sorted by ``file_date``, so a run can skip the row groups of other days. Partitioning by day
    would allow the same pruning, but produce many small files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.submissions = Table(spark, f"{root}/submission_rows")
        self.submission_problems = Table(spark, f"{root}/submission_problems")
        self.availability = Table(spark, f"{root}/feed_availability")
        self._feeds = Table(
            spark, f"{root}/feeds", _LANDING_SCHEMA, partition_by=["table"]
        )

    def load_submissions(self, workbooks: DataFrame, profiles: DataFrame) -> DataFrame:
        """Overwrite the landed submission rows with those from ``workbooks``, and return them.

        Decoding and writing are skipped if the workbooks are unchanged since the last load.
        """
        source_hashes = workbooks.select(F.xxhash64("path", "content")).union(
            profiles.select(F.xxhash64("utility"))
        )

        def decode() -> DataFrame:
            return stage(
                master_workbooks.decode_master_workbooks(workbooks, profiles),
                "master-sheets",
            )

        with temporary_staging(self._spark):
            if not self.submissions.exists():
                decoded, version = run_concurrently(
                    self._spark, [decode, lambda: digest(source_hashes)]
                )
            elif (version := digest(source_hashes)) == self._landed_version():
                return self.submissions.read()
            else:
                decoded = decode()
            tag = f"sheets_{uuid.uuid4().hex[:8]}_{version}"
            writes = [
                lambda: self.submissions.replace(
                    master_workbooks.extract_submission_rows(decoded), tag
                ),
                lambda: self.submission_problems.replace(
                    master_workbooks.find_workbook_errors(decoded), tag
                ),
            ]
            return run_concurrently(self._spark, writes)[0]

    def feeds(self) -> LandedFeeds:
        """Return all feed data landed so far."""
        return LandedFeeds.among(self._feeds.read())

    def append_feeds(
        self, files: DataFrame, matcher: FeedMatcher, tag: str | None = None
    ) -> LandedFeeds:
        """Decode and append the matching files, and return their rows. Idempotent per ``tag``."""
        return LandedFeeds.among(
            self._feeds.append(_build_landing_rows(files, matcher), tag)
        )

    def load_feeds(self, files: DataFrame, matcher: FeedMatcher) -> LandedFeeds:
        """Return the current contents of the matching files, decoding only new and modified ones."""
        if not self._feeds.exists():
            return self.append_feeds(files, matcher)
        manifest = matcher.manifest(files, F.col("modified_at").alias("received_at"))
        current_versions = materialize_small_table(
            manifest.select("path", _file_version())
        )
        new_versions = materialize_small_table(
            current_versions.join(
                self.feeds().files.select(_file_version()), "version", "left_anti"
            )
        )
        if not new_versions.isEmpty():
            self._feeds.append(
                _filter_by_file_versions(
                    _build_landing_rows(
                        join_small(files, new_versions, ["path"], how="left_semi"),
                        matcher,
                    ),
                    new_versions,
                )
            )
        return LandedFeeds.among(
            _filter_by_file_versions(self._feeds.read(), current_versions)
        )

    def with_submissions(self, inputs: Inputs) -> Inputs:
        """Land the submission workbooks, and return ``inputs`` with their rows as the ``submissions`` table."""
        submission_rows = self.load_submissions(
            inputs["master_workbooks"], inputs["utility_profiles"]
        )
        return inputs.replacing(
            submissions=stage(
                master_workbooks.concat_submission_sheets(submission_rows),
                "submission-sheets",
            )
        )

    def with_feed_streams(self, inputs: Inputs) -> Inputs:
        """Return ``inputs`` with both feeds as streams of the rows appended here, for downstream jobs."""
        folders = {
            name: f"{self._feeds.appended_folders()}/table={name}"
            for name in _TABLE_BY_FEED.values()
        }
        return inputs.replacing(
            **{name: stream_table(self._spark, name, folders[name]) for name in folders}
        )

    def load_for_run(
        self,
        inputs: Inputs,
        settings: RunSettings,
        utility_filter: Column | None = None,
    ) -> tuple[Inputs, LandedFeeds]:
        """Land the data for a pricing run. Return inputs backed by the landed tables, and the landed feeds.

        The submission workbooks determine each utility's lookback window; only feed files within it are decoded.
        """
        inputs = self.with_submissions(inputs)
        run = PricingRun(inputs, settings, utility_filter)
        feeds = self.load_feeds(
            inputs["feed_files"], FeedMatcher(inputs["feed_patterns"], run.lookback)
        )
        self.availability.replace(feed_files.availability(feeds.load_log, run.profiles))
        return feeds.as_inputs(inputs), feeds

    def _landed_version(self) -> str | None:
        """Return the digest of the landed submission workbooks, or None if the two tables' tags differ."""
        tag = self.submissions.last_tag()
        return (
            tag.rpartition("_")[2]
            if tag == self.submission_problems.last_tag()
            else None
        )


def _build_landing_rows(files: DataFrame, matcher: FeedMatcher) -> DataFrame:
    table_col = F.when(F.isnull("row_no"), _LOG_TABLE)
    for feed, name in _TABLE_BY_FEED.items():
        table_col = table_col.when(F.col("feed") == feed, name)
    landing_df = feed_files.with_typed_cells(matcher.decode(files)).withColumn(
        "table", table_col
    )
    return landing_df.sortWithinPartitions("table", "file_date")


def _file_version() -> Column:
    """Return a hash that identifies one version of a file, per matching utility and feed."""
    return F.xxhash64(*feed_files.MANIFEST_COLUMNS, "received_at").alias("version")


def _filter_by_file_versions(df: DataFrame, versions: DataFrame) -> DataFrame:
    return join_small(
        df.select("*", _file_version()), versions, ["version"], how="left_semi"
    ).drop("version")
