"""Shared infrastructure for streaming jobs: checkpointing, exactly-once output and state store configuration.

Utilities resend files weeks late and no delivery may be dropped, so no job uses a watermark. State
therefore grows with the number of keys, and is kept in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterloom.sinks.tables import KeyedTable, Table
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.staging import temporary_staging

_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_STORE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Starting a job temporarily overrides the session config, so jobs must start one at a time.
_query_start_lock = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs. The checkpoint and tables are stored under ``root/<name>``.

    A restarted job resumes from its checkpoint. After a failure, Spark replays the last micro-batch with
    the same batch ID. Every write is tagged with that ID, which makes replays idempotent.
    """

    name: str
    stateful = True
    # Maximum input bytes per task. None uses the session setting.
    split_bytes: int | None = None

    def __init__(self, inputs: Inputs, root: str):
        self.spark = inputs.spark
        self.inputs = inputs
        self.folder = f"{root}/{self.name}"
        self.checkpoint = f"{self.folder}/checkpoint"

    def prepare(self) -> None:
        """Write any data required before the first micro-batch. Runs on every start."""

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the job's tables. A stateful job must consume it fully, ideally only once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last written micro-batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query. ``every`` is a trigger interval such as ``"5 minutes"``; the default is ``availableNow``."""
        with temporary_staging(self.spark):
            self.prepare()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes()
            .writeStream.outputMode("update" if self.stateful else "append")
            .trigger(**trigger)
        )
        with _query_start_lock, _override_query_conf(self.spark, self.split_bytes):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self._on_batch)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the ``result``."""
        self.start().awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with temporary_staging(self.spark):
            self.store(batch_df, batch_id)


def batch_tag(batch_id: int) -> str:
    """Return the idempotency tag for a micro-batch's table writes."""
    return f"batch_{batch_id}"


def write_batch(
    table: Table, batch_df: DataFrame, tag: str, replace: bool = False
) -> DataFrame:
    """Write a stateful job's micro-batch to a table idempotently and return the stored rows.

    Spark commits state only if the whole batch is consumed, so an already written batch is sent to a noop sink.
    """
    if table.has_tag(tag):
        batch_df.write.format("noop").mode("append").save()
    write_fn = table.upsert if isinstance(table, KeyedTable) else table.append
    return table.replace(batch_df, tag) if replace else write_fn(batch_df, tag)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the micro-batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them map-side. The current timestamp is constant within a batch, so a row is new exactly when its
    first-seen and last-seen timestamps are equal.
    """
    grouped = df.withColumn("seen_at", F.current_timestamp()).groupBy(*df.columns)
    return (
        grouped.agg(F.expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _override_query_conf(
    spark: SparkSession, split_bytes: int | None
) -> Iterator[None]:
    """Temporarily set the split size and any unset state store options. A query copies the config when it starts."""
    overrides = {
        key: value
        for key, value in STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    if split_bytes:
        overrides["spark.sql.files.maxPartitionBytes"] = str(split_bytes)
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
