"""Streaming jobs over raw feed deliveries: ingestion, deduplication, monthly history and monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.dates import utc_day
from meterloom.keys import ACCOUNT_KEY, ACCOUNT_MONTH_KEY
from meterloom.operators.history import monthly_history
from meterloom.operators.proration import split_by_month
from meterloom.operators.usage import RAW_READ_COLUMNS, with_usage
from meterloom.plans.landing import LandingZone
from meterloom.session import get_shuffle_partitions
from meterloom.sinks.tables import KeyedTable, Table
from meterloom.sinks.usage_store import UsageStore
from meterloom.sources.feed_files import RESPONSE_FEED, USAGE_FEED, FeedMatcher
from meterloom.sources.inputs import Inputs
from meterloom.streaming.job import (
    StreamJob,
    batch_tag,
    deduplicate_stream,
    write_batch,
)
from meterloom.toolkit.grouping import Grouping
from meterloom.toolkit.staging import stage


class WorkbookLanding(StreamJob):
    """Ingest each matching feed workbook once, on arrival. Corrupt files are logged and do not fail the job."""

    name = "stream_workbook_landing"
    stateful = False

    def __init__(self, inputs: Inputs, root: str):
        super().__init__(inputs, root)
        self.zone = LandingZone(self.spark, self.folder)
        self._matcher = FeedMatcher(inputs["feed_patterns"])

    def changes(self) -> DataFrame:
        return self.inputs.stream("feed_files")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.zone.append_feeds(batch_df, self._matcher, batch_tag(batch_id))

    def result(self) -> DataFrame:
        return self.zone.feeds().load_log


class DistinctReads(StreamJob):
    """Deduplicate meter reads into an append-only table, no matter how late the duplicates arrive.

    Nearly all reads are distinct, and each task holds its reads in memory both before and after the shuffle.
    Files are therefore read in small splits, and a backlog is processed in batches of one split per state partition.
    """

    name = "stream_usage_dedup"
    split_bytes = 4 << 20

    def __init__(self, inputs: Inputs, root: str):
        super().__init__(inputs, root)
        schema = "utility string, account string, from_date string, to_date string, usage double"
        self._reads = Table(self.spark, f"{self.folder}/distinct_reads", schema)

    def changes(self) -> DataFrame:
        reads_df = self.inputs.stream(
            "usage_reads",
            maxBytesPerTrigger=self.split_bytes * get_shuffle_partitions(self.spark),
        )
        return deduplicate_stream(with_usage(reads_df).select(*RAW_READ_COLUMNS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(self._reads, batch_df, batch_tag(batch_id))

    def result(self) -> DataFrame:
        return self._reads.read()


class MonthlyHistory(StreamJob):
    """Incrementally maintain usage per account and month, with corrections replacing the original reads.

    Reads are merged into a ``UsageStore``. Months affected by a changed read are then recomputed from
    the store, so no error accumulates from adding and subtracting deltas. Both steps scan only the
    part of the store that contains the batch's accounts.
    """

    name = "stream_monthly_history"
    stateful = False

    def __init__(self, inputs: Inputs, root: str):
        super().__init__(inputs, root)
        schema = "utility string, account string, attr date, prorated_use double, read_days bigint"
        self._months = KeyedTable(
            self.spark, f"{self.folder}/monthly_history", ACCOUNT_MONTH_KEY, schema
        )
        self._usage = UsageStore(self.spark, self.folder, inputs["utility_profiles"])

    def changes(self) -> DataFrame:
        return self.inputs.stream("usage_reads")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_reads_df = self._usage.merge(batch_df, batch_id, batch_tag(batch_id))
        if self._months.exists():
            affected_months_df = stage(
                split_by_month(changed_reads_df).select(*ACCOUNT_MONTH_KEY).distinct(),
                "touched-months",
            )
            reads_df = self._usage.history.read(
                matching=affected_months_df.select(*ACCOUNT_KEY).distinct()
            )
            monthly_df = monthly_history(reads_df).join(
                affected_months_df, ACCOUNT_MONTH_KEY, "left_semi"
            )
        else:
            monthly_df = Grouping.of(changed_reads_df, ACCOUNT_KEY).apply(
                monthly_history, changed_reads_df
            )
        self._months.upsert(
            monthly_df.select(*ACCOUNT_MONTH_KEY, "prorated_use", "read_days"),
            batch_tag(batch_id),
        )

    def result(self) -> DataFrame:
        return self._months.read()


class FeedArrivals(StreamJob):
    """Count rows, files and late rows per utility, feed and file date.

    State is keyed by file, which gives an exact file count without storing a set of paths per day.
    """

    name = "stream_feed_arrivals"
    _DAY = ("utility", "feed", "file_date")

    def __init__(self, inputs: Inputs, root: str):
        super().__init__(inputs, root)
        schema = "utility string, feed string, file_date date, path string, n_rows bigint, late_rows bigint, delay int"
        self._files = KeyedTable(
            self.spark, f"{self.folder}/file_arrivals", [*self._DAY, "path"], schema
        )

    def changes(self) -> DataFrame:
        delay_days = F.datediff(utc_day("received_at"), "file_date").alias("delay")
        usage_df, responses_df = (
            self.inputs.stream(table_name)
            .withColumn("feed", F.lit(feed))
            .select(*self._DAY, "path", delay_days)
            for table_name, feed in (
                ("usage_reads", USAGE_FEED),
                ("account_responses", RESPONSE_FEED),
            )
        )
        grouped_by_file = usage_df.unionByName(responses_df).groupBy(*self._DAY, "path")
        return grouped_by_file.agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(delay > 0) AS late_rows"),
            F.max("delay").alias("delay"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        write_batch(self._files, batch_df, batch_tag(batch_id))

    def result(self) -> DataFrame:
        grouped_by_day = self._files.read().groupBy(*self._DAY)
        return grouped_by_day.agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_files"),
            F.sum("late_rows").alias("late_rows"),
            F.max("delay").alias("max_delay_days"),
        )
