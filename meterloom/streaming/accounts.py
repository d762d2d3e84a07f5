"""Streaming jobs that track submitted accounts: account status, RFP readiness and response follow-up."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY, READING_ORDER, RFP_KEY
from meterloom.operators.profiles import normalize_feed_accounts, with_profile
from meterloom.operators.status import status_label
from meterloom.operators.submissions import get_first_submissions
from meterloom.plans.pricing_run import PricingRun
from meterloom.settings import RunSettings
from meterloom.sinks.tables import KeyedTable, Table, digest
from meterloom.sources.inputs import Inputs
from meterloom.streaming.job import (
    StreamJob,
    batch_tag,
    deduplicate_stream,
    write_batch,
)
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

FOLLOW_UP_DAYS = 7

_ROSTER_SCHEMA = "utility string, account string, rfp_name string"


class RosterJob(StreamJob):
    """Base class for jobs over the roster of recently submitted accounts, which is read as an additional stream.

    Streaming state is valid for only one roster and one file date window. On startup, the job compares their
    fingerprint with the checkpoint's. If the submissions or settings have changed, it starts a new generation
    that reprocesses the feeds. The old results stay readable until that generation's first batch overwrites them.
    """

    ends_at_run_date = True

    def __init__(self, inputs: Inputs, root: str, settings: RunSettings):
        super().__init__(inputs, root)
        self._run = PricingRun(inputs, settings)
        self._last_file_date = (
            settings.last_file_date
            if settings.run_date and self.ends_at_run_date
            else None
        )
        self._generations = Table(
            self.spark, f"{self.folder}/generation", "name string, basis string"
        )
        self._generation = ""

    def prepare(self) -> None:
        roster_df = stage(
            get_first_submissions(self._run.submissions).select(
                *ACCOUNT_KEY, "rfp_name"
            ),
            "roster",
        )
        lookback_df = with_profile(
            self._run.lookback.sheets.select("utility", "latest_day"),
            self._run.profiles,
            "acct_len",
        )
        fingerprint = f"{digest(roster_df)} {digest(lookback_df)} {self._run.settings.lookback_days} {self._last_file_date}"
        generation = self._generations.read().first()
        if generation is None or generation.basis != fingerprint:
            new_generation_df = self.spark.sql(
                "SELECT ? AS name, ? AS basis", [uuid.uuid4().hex[:12], fingerprint]
            )
            generation = self._generations.replace(new_generation_df).first()
        self._generation, self.checkpoint = (
            generation.name,
            f"{self.folder}/checkpoint-{generation.name}",
        )
        self._roster_table().append(roster_df, "roster")

    def _roster(self) -> DataFrame:
        return self.spark.readStream.schema(_ROSTER_SCHEMA).parquet(
            self._roster_table().appended_folders()
        )

    def _feed(self, table_name: str) -> DataFrame:
        """Stream feed rows from the window start, with normalized accounts. No run date means no upper bound."""
        feed_df = self._run.lookback.since_start(
            self.inputs.stream(table_name), "file_date"
        )
        if self._last_file_date:
            feed_df = feed_df.filter(F.col("file_date") <= self._last_file_date)
        return normalize_feed_accounts(feed_df, self._run.profiles)

    def _write(self, table: KeyedTable, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch. The first one has the full roster, so it overwrites any previous generation's rows."""
        return write_batch(
            table,
            df,
            f"{batch_tag(batch_id)}_{self._generation}",
            replace=batch_id == 0,
        )

    def _roster_table(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/roster-{self._generation}", _ROSTER_SCHEMA
        )


class AccountStatus(RosterJob):
    """Maintains the status and first response of each recently submitted account.

    State consists of min and max aggregates per account, so duplicates and arrival order do not affect the
    result. Each micro-batch upserts the affected accounts without reading any table.
    """

    name = "stream_account_status"

    def __init__(self, inputs: Inputs, root: str, settings: RunSettings):
        super().__init__(inputs, root, settings)
        schema = f"{_ROSTER_SCHEMA}, status string, description string, reason string"
        self._status = KeyedTable(
            self.spark, f"{self.folder}/account_status", ACCOUNT_KEY, schema
        )

    def changes(self) -> DataFrame:
        response = F.struct(*READING_ORDER, "description", "reason").alias("response")
        events_df = (
            self._roster()
            .withColumn("submitted", F.lit(True))
            .unionByName(
                self._feed("usage_reads").select(
                    *ACCOUNT_KEY, F.lit(True).alias("back")
                ),
                True,
            )
            .unionByName(
                self._feed("account_responses").select(*ACCOUNT_KEY, response), True
            )
        )
        agg_exprs = [
            F.max(name).alias(name) for name in ("submitted", "rfp_name", "back")
        ]
        accounts_df = (
            events_df.groupBy(*ACCOUNT_KEY)
            .agg(*agg_exprs, F.min("response").alias("response"))
            .filter("submitted")
        )
        status = status_label(F.col("back")).alias("status")
        return accounts_df.select(
            *ACCOUNT_KEY, "rfp_name", status, "response.description", "response.reason"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._write(self._status, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._status.read()


class RfpReadiness(RosterJob):
    """Maintains, per recent RFP, how many accounts have usage data and when the first and last one received it.

    Each micro-batch re-aggregates only the affected RFPs, reading from a table clustered by RFP.
    """

    name = "stream_rfp_ready"
    ends_at_run_date = False

    def __init__(self, inputs: Inputs, root: str, settings: RunSettings):
        super().__init__(inputs, root, settings)
        path = f"{self.folder}/account_arrivals"
        schema = f"{_ROSTER_SCHEMA}, back_at timestamp"
        self._accounts = KeyedTable(
            self.spark, path, [*RFP_KEY, "account"], schema, cluster_by=RFP_KEY
        )
        schema = (
            "utility string, rfp_name string, n_accounts bigint, n_back bigint, "
            "first_data_at timestamp, complete_at timestamp"
        )
        self._rfps = KeyedTable(
            self.spark, f"{self.folder}/rfp_readiness", RFP_KEY, schema
        )

    def changes(self) -> DataFrame:
        events_df = self._roster().unionByName(
            self._feed("usage_reads").select(*ACCOUNT_KEY, "received_at"), True
        )
        agg_exprs = F.max("rfp_name").alias("rfp_name"), F.min("received_at").alias(
            "back_at"
        )
        return (
            events_df.groupBy(*ACCOUNT_KEY)
            .agg(*agg_exprs)
            .filter("rfp_name IS NOT NULL")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accounts_df = self._write(self._accounts, batch_df, batch_id)
        if batch_id > 0:
            accounts_df = self._accounts.read(
                matching=accounts_df.select(*RFP_KEY).distinct()
            )
        self._write(self._rfps, self._readiness(accounts_df), batch_id)

    def result(self) -> DataFrame:
        return self._rfps.read()

    @staticmethod
    def _readiness(accounts_df: DataFrame) -> DataFrame:
        return accounts_df.groupBy(*RFP_KEY).agg(
            F.count("*").alias("n_accounts"),
            F.count("back_at").alias("n_back"),
            F.min("back_at").alias("first_data_at"),
            F.when(F.count("back_at") == F.count("*"), F.max("back_at")).alias(
                "complete_at"
            ),
        )


class ResponseFollowUp(StreamJob):
    """Tracks, per account and response date, the usage files that followed within a week.

    A stream-stream outer join requires a watermark, which would drop late rows and delay the latest
    responses. Instead, both streams are deduplicated into an event table, and each micro-batch recomputes
    the join for only the affected responses, using the events from a week before to a week after.
    """

    name = "stream_response_followup"

    def __init__(self, inputs: Inputs, root: str):
        super().__init__(inputs, root)
        schema = "utility string, account string, response_date date, usage_date date, usage_files bigint"
        key_cols = [*ACCOUNT_KEY, "response_date"]
        self._follow_ups = KeyedTable(
            self.spark, f"{self.folder}/response_followup", key_cols, schema
        )
        schema = "utility string, account string, usage_path string, file_date date"
        self._sightings = Table(
            self.spark, f"{self.folder}/sightings", schema, partition_by=["file_date"]
        )

    def changes(self) -> DataFrame:
        usage_df = self.inputs.stream("usage_reads").selectExpr(
            *ACCOUNT_KEY, "file_date", "path AS usage_path"
        )
        responses_df = self.inputs.stream("account_responses").select(
            *ACCOUNT_KEY, "file_date"
        )
        events_df = usage_df.unionByName(responses_df, allowMissingColumns=True)
        return deduplicate_stream(
            normalize_feed_accounts(events_df, self.inputs["utility_profiles"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = write_batch(
            self._sightings,
            batch_df.hint("rebalance", "file_date"),
            batch_tag(batch_id),
        )
        offsets = [
            timedelta(days) for days in range(-FOLLOW_UP_DAYS, FOLLOW_UP_DAYS + 1)
        ]
        window_dates = {
            day + offset
            for (day,) in new_events_df.select("file_date").distinct().collect()
            for offset in offsets
        }
        window_events_df = self._sightings.read().filter(
            F.col("file_date").isin(sorted(window_dates))
        )

        # Explode each event into the response dates it could follow, turning the range join into an equi-join.
        key_cols = self._follow_ups.key
        candidate_date = F.explode(
            F.sequence(F.date_sub("file_date", FOLLOW_UP_DAYS), "file_date")
        )
        affected_keys_df = new_events_df.select(
            *ACCOUNT_KEY, candidate_date.alias("response_date")
        ).distinct()
        events_df = join_skewed(
            window_events_df,
            new_events_df.select(*ACCOUNT_KEY).distinct(),
            ACCOUNT_KEY,
            "left_semi",
        )
        aggregated_df = (
            events_df.withColumn("response_date", candidate_date)
            .groupBy(*key_cols)
            .agg(
                F.expr(
                    "min(file_date) FILTER (WHERE usage_path IS NOT NULL) AS usage_date"
                ),
                F.count_distinct("usage_path").alias("usage_files"),
                F.expr(
                    "any(usage_path IS NULL AND file_date = response_date) AS responded"
                ),
            )
        )
        follow_ups_df = (
            aggregated_df.filter("responded")
            .drop("responded")
            .join(affected_keys_df, key_cols, "left_semi")
        )
        self._follow_ups.upsert(follow_ups_df, batch_tag(batch_id))

    def result(self) -> DataFrame:
        return self._follow_ups.read()
