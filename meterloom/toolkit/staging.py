"""Materialize intermediate tables once for reuse by multiple consumers.

Tables are staged as Parquet in the cluster's shared checkpoint directory. Unlike cached blocks, they
survive executor loss, downstream steps benefit from column pruning, and Spark chooses join strategies
based on their actual size.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterloom.toolkit.folders import (
    COMPRESSION_OPTIONS,
    NO_SUCCESS_FILE_OPTIONS,
    resolve_hadoop_path,
    new_shared_folder,
)

# A task that writes to more directories than this falls back to sorting its remaining rows.
_OPEN_FILES_PER_TASK = 40

_active_staging_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_in_block", default=None
)


def stage(rows: DataFrame, label: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a new staging directory and read them back, using ``spark`` if given or else their session.

    The directory is deleted when the enclosing ``temporary_staging`` block ends, or otherwise on application exit.
    """
    spark = spark or rows.sparkSession
    with _staging_folder(spark, label) as staging_dir:
        rows.write.options(**NO_SUCCESS_FILE_OPTIONS).parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def stage_in_buckets(
    rows: DataFrame, label: str, keys: Sequence[str], n_buckets: int
) -> DataFrame:
    """Like ``stage``, but bucket the result so that aggregations and joins on ``keys`` need no shuffle.

    ``rows`` should be in ``n_buckets`` partitions by those keys, so that each task writes one file. Spark reads
    bucketing metadata only from the catalog, so the files are registered as an external table until loaded.
    """
    spark = rows.sparkSession
    table_name = f"meterloom_staged_{uuid.uuid4().hex}"
    writer = (
        unsorted_writer(rows)
        .options(**NO_SUCCESS_FILE_OPTIONS, **COMPRESSION_OPTIONS)
        .bucketBy(n_buckets, *keys)
    )
    try:
        with _staging_folder(spark, label) as staging_dir:
            filesystem, hadoop_path = resolve_hadoop_path(spark, staging_dir)
            writer.saveAsTable(
                table_name,
                "parquet",
                path=filesystem.makeQualified(hadoop_path).toString(),
            )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def unsorted_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that skips the pre-write sort, for data where each task writes few buckets or partitions.

    By default Spark sorts each task's rows by bucket or partition, spilling if there are many rows. The setting
    that disables this is session-wide, so the write uses a cloned session to avoid affecting other threads.
    """
    spark = rows.sparkSession
    view_name = f"meterloom_rows_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES_PER_TASK
        )
        return cloned_session.table(view_name).write
    finally:
        spark.catalog.dropTempView(view_name)


@contextmanager
def _staging_folder(spark: SparkSession, label: str) -> Iterator[str]:
    staging_dir = new_shared_folder(spark, f"staged-{label}")
    if (staging_dirs := _active_staging_folders.get()) is not None:
        staging_dirs.append(staging_dir)
    yield staging_dir
    if staging_dirs is None:
        filesystem, hadoop_path = resolve_hadoop_path(spark, staging_dir)
        filesystem.deleteOnExit(hadoop_path)


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``stage`` created inside the block.

    Results that must outlive the block have to be written to a table before it ends.
    """
    staging_dirs: list[str] = []
    token = _active_staging_folders.set(staging_dirs)
    try:
        yield
    finally:
        _active_staging_folders.reset(token)
        for staging_dir in staging_dirs:
            filesystem, hadoop_path = resolve_hadoop_path(spark, staging_dir)
            filesystem.delete(hadoop_path, True)


class locked_cached_property(cached_property):
    """A thread-safe cached property, so that a table shared by several threads is staged only once."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", RLock()):
            return super().__get__(instance, owner)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
