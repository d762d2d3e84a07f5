"""Shared helpers that read and normalize documents for the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column
from meterloom.toolkit.folders import escape_glob
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage, temporary_staging

NUM_FOLDS = 5
MAX_BROADCAST_IDS = 1_000_000

_LOW_RESOURCE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Cast to string and replace null with the empty string."""
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``. Rows with a null id are dropped, as no result could refer to them."""
    return docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )


def exclude_ids(
    docs: DataFrame, excluded: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``excluded``.

    Up to ``max_broadcast_ids`` excluded ids are broadcast to avoid shuffling the text. More require a shuffle.
    """
    ids = stage(excluded.select("doc_id").distinct(), "unwanted-ids")
    return _filter_by_id(
        docs, F.broadcast(ids) if ids.count() <= max_broadcast_ids else ids, "left_anti"
    )


def merge_duplicate_ids(
    docs: DataFrame,
    merge_fn: Callable[[GroupedData], DataFrame],
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Replace the rows that share a ``doc_id`` with the aggregate that ``merge_fn`` computes for their group.

    Duplicates are detected from the id column alone. They are aggregated map-side first, so an id may have any
    number of rows. The other rows are not shuffled unless more than ``max_broadcast_ids`` ids are duplicated.
    Rows with a null id are dropped.
    """
    unique_docs, duplicate_docs = _split_duplicate_ids(docs, max_broadcast_ids)
    return (
        unique_docs
        if duplicate_docs is None
        else unique_docs.unionByName(merge_fn(duplicate_docs.groupBy("doc_id")))
    )


def deduplicate_with_counts(
    docs: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Deduplicate ``select_texts_with_id``, with counts in ``repeats``. Costs the same as ``merge_duplicate_ids``."""
    unique_docs, duplicate_docs = _split_duplicate_ids(
        select_texts_with_id(docs), max_broadcast_ids
    )
    unique_with_counts = unique_docs.withColumn("repeats", F.lit(1).cast("long"))
    return (
        unique_with_counts
        if duplicate_docs is None
        else unique_with_counts.union(duplicate_docs.groupBy("doc_id", "text").count())
    )


def estimate_row_bytes() -> Column:
    """Estimate a row's size in a task as the bytes of its ``text`` plus 64 bytes of overhead."""
    return F.octet_length("text").cast("long") + 64


def estimate_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of about ``partition_bytes`` are needed to hold the texts."""
    (total_bytes,) = texts.agg(F.sum(estimate_row_bytes())).first()
    return max(1, -(-(total_bytes or 0) // partition_bytes))


def assign_fold(doc_id: ColumnOrName = "doc_id") -> Column:
    """Return the document's hold-out fold, from 0 to ``NUM_FOLDS - 1``. It depends only on the id."""
    return F.crc32(as_column(doc_id).cast("string").cast("binary")) % NUM_FOLDS


def stage_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the DataFrame that ``build_fn`` returns, then delete the intermediate shuffle files and staged tables.

    While this runs, Python workers receive small Arrow batches, which leaves them more memory for processing.
    """
    outer_context = copy_context()
    previous_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_CONF}
    for name, value in _LOW_RESOURCE_CONF.items():
        spark.conf.set(name, value)
    try:
        with temporary_staging(spark):
            return outer_context.run(stage, build_fn(), label)
    finally:
        for name, value in previous_conf.items():
            spark.conf.set(name, value)


def _split_duplicate_ids(
    docs: DataFrame, max_broadcast_ids: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split into rows with a unique id and rows with a duplicated id. The latter is None if there are none."""
    docs_with_id = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = stage(
        docs_with_id.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .drop("count"),
        "repeated-ids",
    )
    if not (num_ids := duplicate_ids.count()):
        return docs_with_id, None
    if num_ids <= max_broadcast_ids:
        duplicate_ids = F.broadcast(duplicate_ids)
    return _filter_by_id(docs, duplicate_ids, "left_anti"), _filter_by_id(
        docs, duplicate_ids, "left_semi"
    )


def _filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``, wrapping each row in a struct to avoid column name collisions in the join."""
    wrapped = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    )
    return join_skewed(wrapped, ids, ["doc_id"], how).select("row.*")
