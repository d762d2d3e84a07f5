"""Persistent usage history, updated incrementally from batches of deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY, DELIVERY_ORDER, METER_READ_KEY
from meterloom.operators.history import get_rejected_reads, get_valid_reads
from meterloom.operators.profiles import key_feed_accounts
from meterloom.sinks.tables import KeyedTable, Table
from meterloom.toolkit.grouping import Grouping
from meterloom.toolkit.staging import run_concurrently, stage

_SCHEMA = (
    "utility string, account string, meter_no string, start_date date, end_date date, "
    "file_date date, src_rank int, path string, row_no bigint, usage double, stored_batch int, first_batch int"
)


class UsageStore:
    """Stores the latest version of each read in ``history``, and invalid rows with the reason in ``rejected``.

    The history is clustered by account, so a merge scans only the data containing the batch's accounts.
    """

    def __init__(self, spark: SparkSession, root: str, profiles: DataFrame):
        self.history = KeyedTable(
            spark,
            f"{root}/usage_history",
            METER_READ_KEY,
            _SCHEMA,
            cluster_by=ACCOUNT_KEY,
        )
        self.rejected = Table(spark, f"{root}/rejected_reads")
        self._spark = spark
        self._profiles = profiles

    def merge(
        self, deliveries: DataFrame, batch_id: int, tag: str | None = None
    ) -> DataFrame:
        """Upsert a batch of raw usage rows and return the reads that changed.

        A stored read is only replaced by one that is later in delivery order, so batches can arrive out of
        order and replays are idempotent. A replay with the same ``tag`` returns the first attempt's
        changes, in case the caller failed before processing them.
        """
        changes, _ = run_concurrently(
            self._spark,
            [
                lambda: self.history.upsert(self._changes(deliveries, batch_id), tag),
                lambda: self.rejected.append(
                    get_rejected_reads(deliveries, self._profiles), f"batch_{batch_id}"
                ),
            ],
        )
        return changes

    def _changes(self, deliveries: DataFrame, batch_id: int) -> DataFrame:
        """Find changed reads by aggregating incoming and stored versions together. Ties keep the stored version."""
        lineage_columns = {
            "was_stored": F.lit(False),
            "stored_batch": F.lit(batch_id),
            "first_batch": F.lit(batch_id),
        }
        versions = get_valid_reads(deliveries, self._profiles).withColumns(
            lineage_columns
        )
        accounts = key_feed_accounts(deliveries.select(*ACCOUNT_KEY), self._profiles)
        if self.history.exists():
            stored_reads = self.history.read_unmerged(
                matching=stage(accounts.distinct(), "batch-accounts")
            )
            versions = versions.unionByName(
                stored_reads.withColumn("was_stored", F.lit(True))
            )
            accounts = accounts.unionByName(stored_reads.select(*ACCOUNT_KEY))
        return Grouping.of(accounts, ACCOUNT_KEY).apply(_get_changed_reads, versions)


def _get_changed_reads(versions: DataFrame) -> DataFrame:
    latest_reads = versions.groupBy(*METER_READ_KEY).agg(
        F.max(F.struct(*DELIVERY_ORDER, "was_stored", "usage", "stored_batch")).alias(
            "kept"
        ),
        F.min("first_batch").alias("first_batch"),
        F.expr("min(first_batch) FILTER (WHERE was_stored) AS stored_first_batch"),
    )
    changed_reads = latest_reads.filter(
        "NOT kept.was_stored OR first_batch < stored_first_batch"
    )
    return changed_reads.select(*METER_READ_KEY, "kept.*", "first_batch").drop(
        "was_stored"
    )
