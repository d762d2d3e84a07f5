"""Repartition once by a coarse key so that a chain of aggregations and joins can reuse the partitioning.

An account's rows arrive contiguously and repeat most of their strings, so they compress well as long as they
stay co-located. Shuffling by a finer key, such as account and period, scatters them: every row then stores
its own copy of the account and path, in that shuffle and in all downstream files and shuffles.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.session import get_shuffle_partitions
from meterloom.toolkit.joins import ROWS_PER_SALT, join_small, materialize_small_table
from meterloom.toolkit.staging import run_concurrently, stage, stage_in_buckets

MIN_TASK_ROWS = 50_000
MAX_TASK_ROWS = 500_000


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``, exceeding the shuffle partition count only if tasks would be too large.

    AQE sizes partitions by compressed bytes, so it can give a task more repetitive rows than it can sort in memory.
    """
    return max(
        min(n_rows // MIN_TASK_ROWS + 1, get_shuffle_partitions(spark)),
        n_rows // MAX_TASK_ROWS + 1,
    )


@dataclass(frozen=True)
class Dealt:
    """A DataFrame split into ``ordinary`` groups, each within one partition, and skewed ``large`` groups, if any."""

    grouping: "Grouping"
    ordinary: DataFrame
    large: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        """The union of both parts."""
        return (
            self.ordinary
            if self.large is None
            else self.ordinary.unionByName(self.large)
        )

    def map(self, transform: Callable[..., DataFrame], *args: object) -> "Dealt":
        """Apply ``transform(df, *args)`` to both parts. It must process each group independently.

        Ordinary groups are not shuffled again if it groups by a superset of the keys or joins on the keys.
        Large groups are partially aggregated map-side and then shuffled by the transform's finer keys.
        """
        large_df = None if self.large is None else transform(self.large, *args)
        return Dealt(self.grouping, transform(self.ordinary, *args), large_df)

    def staged(self, label: str) -> "Dealt":
        """Stage both parts, bucketing the ordinary groups so that they need no shuffle when read back."""
        writes = [
            lambda: stage_in_buckets(
                self.ordinary, label, self.grouping.keys, self.grouping.n_tasks
            ),
            lambda: None if self.large is None else stage(self.large, f"large-{label}"),
        ]
        return Dealt(
            self.grouping, *run_concurrently(self.ordinary.sparkSession, writes)
        )


@dataclass(frozen=True)
class Grouping:
    """A plan for hash partitioning by ``keys`` into ``n_tasks`` partitions, excluding the skewed ``large`` groups."""

    keys: Sequence[str]
    n_tasks: int
    large: DataFrame | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], group_rows: int = ROWS_PER_SALT
    ) -> "Grouping":
        """Build a plan from the group sizes of ``df``, reading only the keys. Groups over ``group_rows`` are large."""
        group_sizes_df = df.groupBy(F.xxhash64(*keys).alias("key")).count()
        large_key = F.when(F.col("count") > group_rows, F.col("key")).alias("_large")
        totals_df = materialize_small_table(
            group_sizes_df.groupBy(large_key).agg(F.sum("count").alias("n_rows"))
        )
        ordinary_total = totals_df.filter("_large IS NULL").first()
        large_keys_df = totals_df.filter("_large IS NOT NULL")
        # Spark does not treat a single partition as hash partitioned by the keys, and would reshuffle it for a join.
        n_tasks = max(
            compute_task_count(
                df.sparkSession, ordinary_total.n_rows if ordinary_total else 0
            ),
            2,
        )
        return cls(
            keys,
            n_tasks,
            None if large_keys_df.isEmpty() else materialize_small_table(large_keys_df),
        )

    def deal(self, df: DataFrame) -> Dealt:
        """Repartition the ordinary groups. If the plan was built from other data, only load balance is affected."""
        if self.large is None:
            return Dealt(self, df.repartition(self.n_tasks, *self.keys), None)
        ordinary_df, large_df = self.split(df)
        return Dealt(self, ordinary_df.repartition(self.n_tasks, *self.keys), large_df)

    def split(self, df: DataFrame) -> list[DataFrame]:
        """Split ``df`` into ordinary and large groups. Requires the plan to have at least one large group."""
        hashed_df = df.withColumn("_large", F.xxhash64(*self.keys))
        return [
            join_small(hashed_df, self.large, ["_large"], how=how).drop("_large")
            for how in ("left_anti", "left_semi")
        ]

    def apply(
        self, transform: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Compute ``transform(df)`` using this partitioning. ``transform`` must process each group independently."""
        return self.deal(df).map(transform).rows
