"""Parquet tables with atomic writes.

Each write goes to a new subfolder that stays hidden until it is complete, and is committed by creating an
empty marker file of the same name in ``_commits``. A job that fails midway leaves the previous state
readable, and no data is ever overwritten or deleted. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterloom.toolkit.folders import (
    NO_SUCCESS_FILE_OPTIONS,
    create_marker,
    list_names,
    escape_glob,
    rename,
    size_in_bytes,
)
from meterloom.toolkit.grouping import Grouping
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import last_by

MAX_UPSERTS_BEFORE_COMPACTION = 32
# Maximum number of lookup keys to push down to the scan as a filter.
MAX_PUSHED_KEYS = 10_000
# Upserts up to this fraction of the table size are merged by join, which avoids shuffling it if they can be broadcast.
_SMALL_CHANGE_FRACTION = 0.01


class _Commit(NamedTuple):
    number: str
    mode: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return "-".join(self)


class Table:
    """A table that supports append and replace. With a ``schema``, it reads as empty before the first write.

    Filters on the ``partition_by`` columns benefit from partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schema = schema
        self._partition_by = list(partition_by)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._commits())

    def has_tag(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(commit.tag == tag for commit in self._commits())

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit."""
        return next((commit.tag for commit in reversed(self._commits())), None)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the DataFrame."""
        return self._read(self._current_commits())

    def appended_folders(self) -> str:
        """Return a glob for streaming the table's appends. Each tagged append appears once, even if retried."""
        return f"{escape_glob(self.path)}/*-append-*"

    def replace(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Replace the table's contents with ``rows`` and return them as stored. See ``append`` for ``tag``."""
        return self._write(rows, "replace", tag)

    def append(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Append ``rows`` and return them as stored.

        ``tag`` is an idempotency key: a second write with the same tag stores nothing and returns the
        rows of the first, so a retried batch is written exactly once.
        """
        return self._write(rows, "append", tag)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted subfolders, for a retention job to delete while the table is idle."""
        active_names = {
            "_commits",
            *(commit.name for commit in self._current_commits()),
        }
        return [
            f"{self.path}/{name}"
            for name in list_names(self.spark, self.path)
            if name not in active_names
        ]

    def _commits(self) -> list[_Commit]:
        return [
            _Commit(*name.split("-", 3))
            for name in list_names(self.spark, f"{self.path}/_commits")
        ]

    def _current_commits(self) -> list[_Commit]:
        """Return active commits. ``replace`` supersedes all earlier ones, ``replace<number>`` those from that number on."""
        active_commits: list[_Commit] = []
        for commit in self._commits():
            if commit.mode != "append":
                active_commits = [
                    prior
                    for prior in active_commits
                    if prior.number < commit.mode.removeprefix("replace")
                ]
            active_commits.append(commit)
        return active_commits

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        if self._schema is None and not commits:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        # Each commit is its own partition root, which Spark would otherwise reject as conflicting directory structures.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(*[f"{self.path}/{commit.name}" for commit in commits])

    def _write(self, rows: DataFrame, mode: str, tag: str | None) -> DataFrame:
        if tag is not None and not tag.isidentifier():
            raise ValueError(
                f"A tag consists of letters, digits and underscores, got {tag!r}"
            )
        rows = self._laid_out(rows)
        self._schema = self._schema or rows.schema
        commits = self._commits()
        if tagged_commits := [commit for commit in commits if commit.tag == tag]:
            return self._read(tagged_commits)
        commit = _Commit(
            f"{len(commits):010d}", mode, uuid.uuid4().hex[:12], tag or "0"
        )
        if tag and (uncommitted_attempt := self._whole_attempt_at(commit)):
            commit = uncommitted_attempt
        else:
            writer = rows.write.options(**NO_SUCCESS_FILE_OPTIONS)
            writer.parquet(
                f"{self.path}/_{commit.attempt}", partitionBy=self._partition_by or None
            )
            rename(
                self.spark,
                f"{self.path}/_{commit.attempt}",
                f"{self.path}/{commit.name}",
            )
        create_marker(self.spark, f"{self.path}/_commits/{commit.name}")
        return self._read([commit])

    def _whole_attempt_at(self, commit: _Commit) -> _Commit | None:
        """Find an earlier attempt that wrote all its data but failed before creating its commit marker.

        Streaming readers may already have consumed its rows, so it is committed rather than rewritten.
        """
        names = list_names(self.spark, self.path)
        attempts = (
            commit._replace(attempt=name.split("-")[2])
            for name in names
            if name.startswith(commit.number)
        )
        return next(
            (
                candidate
                for candidate in attempts
                if candidate.name in names and f"_{candidate.attempt}" not in names
            ),
            None,
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Hook for subclasses to repartition and sort rows before they are written."""
        return rows


class KeyedTable(Table):
    """A merge-on-read table with one row per non-null ``key``, updated by upserts.

    An upsert writes only its input rows, so its cost scales with the change rather than the table size.
    Reads return the latest version of each key. Once ``compact_after`` upserts accumulate, they are compacted.

    ``cluster_by`` lists the key columns used for lookups. The table is partitioned by the first and its
    files are sorted by a hash of all of them, so small lookups can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str | None = None,
        compact_after: int = MAX_UPSERTS_BEFORE_COMPACTION,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, _cluster int" if cluster_by and schema else schema,
            cluster_by[:1],
        )
        self._cluster_by = list(cluster_by)
        self.key = list(key)
        self._compact_after = compact_after

    def upsert(self, rows: DataFrame, tag: str | None = None) -> DataFrame:
        """Insert or replace ``rows``, which must be unique by key. See ``append`` for ``tag``."""
        commits = self._current_commits()
        if len(commits) > self._compact_after:
            self._compact(commits)
        return self.append(rows, tag)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``matching``, which must have only key columns."""
        return self._merged(self._current_commits(), matching)

    def read_unmerged(self, matching: DataFrame | None = None) -> DataFrame:
        """Like ``read``, but skip deduplication to avoid a shuffle. The result may include superseded rows."""
        return self._scan(self._current_commits(), matching).drop("_commit")

    def _write(self, rows: DataFrame, mode: str, tag: str | None) -> DataFrame:
        return super()._write(rows, mode, tag).drop("_cluster")

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        if not self._cluster_by:
            return rows
        layout_columns = [*self._partition_by, "_cluster"]
        return (
            self._with_cluster(rows)
            .hint("rebalance", *layout_columns)
            .sortWithinPartitions(*layout_columns)
        )

    def _with_cluster(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_cluster", F.hash(*self._cluster_by))

    def _compact(self, commits: Sequence[_Commit]) -> None:
        """Compact commits, skipping old ones larger than all later ones combined so large tables are rarely rewritten."""
        sizes = self._sizes(commits)
        start = 0
        while start < len(commits) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._write(
            self._merged(commits[start:], None), f"replace{commits[start].number}", None
        )

    def _sizes(self, commits: Sequence[_Commit]) -> list[int]:
        return [
            size_in_bytes(self.spark, f"{self.path}/{commit.name}")
            for commit in commits
        ]

    def _merged(
        self, commits: Sequence[_Commit], matching: DataFrame | None
    ) -> DataFrame:
        base_rows = self._scan(commits[:1], matching).drop("_commit")
        if len(commits) <= 1:
            return base_rows
        value_columns = [
            column for column in base_rows.columns if column not in self.key
        ]
        if self._cluster_by and matching is None:
            base_size, *update_sizes = self._sizes(commits)
            if sum(update_sizes) > _SMALL_CHANGE_FRACTION * base_size:
                versions = self._scan(commits, None)
                grouping = Grouping.of(versions, self._cluster_by)
                latest_values = [
                    F.max_by(column, "_commit").alias(column)
                    for column in value_columns
                ]
                merged = grouping.apply(
                    lambda df: df.groupBy(*self.key).agg(
                        F.max("_commit"), *latest_values
                    ),
                    versions,
                )
                return merged.select(*self.key, *value_columns)
        updates = self._scan(commits[1:], matching)
        latest_updates = (
            last_by(updates, self.key, ["_commit"], *value_columns)
            if len(commits) > 2
            else updates
        )
        return base_rows.join(updates, self.key, "left_anti").unionByName(
            latest_updates.drop("_commit")
        )

    def _scan(
        self, commits: Sequence[_Commit], matching: DataFrame | None
    ) -> DataFrame:
        rows = self._read(commits).withColumn(
            "_commit", _commit_number(len(self._partition_by))
        )
        if matching is not None:
            rows = join_skewed(
                self._pruned(rows, matching), matching, matching.columns, "left_semi"
            )
        return rows.drop("_cluster")

    def _pruned(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        """Add filters derived from ``matching`` for partition pruning and Parquet row group skipping."""
        if not self._cluster_by:
            return rows
        partition_values, cluster_hashes = (
            [
                value
                for (value,) in self._with_cluster(matching)
                .select(column)
                .distinct()
                .take(MAX_PUSHED_KEYS + 1)
            ]
            for column in (*self._partition_by, "_cluster")
        )
        if len(partition_values) <= MAX_PUSHED_KEYS:
            rows = rows.filter(F.col(*self._partition_by).isin(partition_values))
        if 0 < len(cluster_hashes) <= MAX_PUSHED_KEYS:
            rows = rows.filter(f"_cluster IN ({', '.join(map(str, cluster_hashes))})")
        return rows


def digest(rows: DataFrame) -> str:
    """Return an order-independent hex checksum of ``rows``, which must be distinct. It is safe to use in a tag."""
    return rows.agg(F.hex(F.bit_xor(F.xxhash64("*")))).first()[0] or "0"


def _commit_number(partition_depth: int) -> Column:
    commit_folder = F.substring_index("_metadata.file_path", "/", -2 - partition_depth)
    return F.substring_index(commit_folder, "-", 1).cast("long")
