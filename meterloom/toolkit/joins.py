"""Broadcast joins against small lookup tables, and skew-aware joins for hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column
from meterloom.session import get_shuffle_partitions
from meterloom.toolkit.staging import stage

MAX_SMALL_TABLE_ROWS = 20_000
ROWS_PER_SALT = 50_000
MAX_SALTED_KEYS = 10_000
MAX_UNSALTED_MATCHES = 10

# Salts are hashed to partitions, so many salts are needed to load all partitions evenly.
_SALTS_PER_PARTITION = 16


def materialize_small_table(
    rows: DataFrame, max_rows: int = MAX_SMALL_TABLE_ROWS
) -> DataFrame:
    """Materialize a table that is expected to be small, such as one row per utility, and check its size.

    Up to ``max_rows``, the result is a local relation, which ``join_small`` broadcasts. A larger table is
    staged in full and joined without a broadcast hint.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return stage(rows, "large-dimension")
    return rows.sparkSession.createDataFrame(arrow_table, rows.schema)


def join_small(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *columns: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``columns`` from ``lookup_df``, broadcasting it if it passed the ``materialize_small_table`` size check."""
    right_df = lookup_df.select(*keys, *columns)
    return rows.join(
        F.broadcast(right_df) if lookup_df.isLocal() else right_df, list(keys), how
    )


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on keys that may be skewed in ``rows``, in a way that lets AQE split the skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Neither holds next to an aggregation on the same keys. A
    redundant join key forces separate shuffles for the join, which restores both conditions.
    """
    extra_key = F.hash(F.col(keys[-1]).cast("string"))
    left_df = rows.withColumn("_extra_key", extra_key)
    right_df = other.withColumn("_extra_key", extra_key)
    return left_df.join(right_df, [*keys, "_extra_key"], how).drop("_extra_key")


def hot_keys(
    sizes: DataFrame,
    keys: Sequence[str],
    size: ColumnOrName,
    other_size: ColumnOrName | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return the keys worth salting and their salt counts (``_salts``), given one row per key with its ``size``.

    For a join, ``other_size`` is the key's row count on the other side, which is split into ``_other_salts``.
    The key's cross product is divided into tiles that are as square as possible, to minimize row replication.

    Only the ``MAX_SALTED_KEYS`` largest keys are returned, as hashes, which bounds the result's size in bytes.
    Any other key holds a tiny share of the rows and is left unsalted.
    """
    other_count = F.lit(1) if other_size is None else as_column(other_size)
    pair_count = as_column(size).cast("double") * other_count
    hashed_df = sizes.select(
        F.xxhash64(*keys).alias("_key"),
        pair_count.alias("pairs"),
        other_count.alias("other"),
    )
    top_keys_df = (
        hashed_df.filter(F.col("pairs") > rows_per_salt)
        .orderBy(F.desc("pairs"), "_key")
        .limit(MAX_SALTED_KEYS)
    )

    max_tiles = _SALTS_PER_PARTITION * get_shuffle_partitions(sizes.sparkSession)
    n_tiles = F.least(F.max("pairs") / rows_per_salt, F.lit(max_tiles))
    other_salts = F.ceil(
        F.least(F.max("other") / F.sqrt(F.max("pairs") / n_tiles), n_tiles)
    )
    return top_keys_df.groupBy("_key").agg(
        F.ceil(n_tiles / other_salts).alias("_salts"), other_salts.alias("_other_salts")
    )


def with_salt(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame, spread_by: Sequence[str]
) -> DataFrame:
    """Add a ``_salt`` column that evenly splits the rows of each ``hot`` key and is 0 for all other keys."""
    return _with_salt_counts(rows, keys, hot).select(
        *rows.columns, _hash_salt("_salts", spread_by).alias("_salt")
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Inner join with ``hot`` keys salted across tasks. ``spread_by`` distinguishes the ``rows`` within a key.

    Each row is assigned one salt on its own side and is replicated for every salt on the other side.
    """
    left_df = _with_salt_counts(rows, keys, hot).select(
        *rows.columns,
        _hash_salt("_salts", spread_by).alias("_salt"),
        _explode_salts("_other_salts").alias("_other"),
    )
    right_df = _with_salt_counts(other, keys, hot).select(
        *other.columns,
        _explode_salts("_salts").alias("_salt"),
        _hash_salt("_other_salts", other.columns).alias("_other"),
    )
    return left_df.join(right_df, [*keys, "_salt", "_other"]).drop("_salt", "_other")


def join_salting_only_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Equivalent to ``salted_join``, for ``rows`` that are already partitioned by the keys and cheap to scan twice.

    Only rows with ``hot`` keys are shuffled, since the rest are joined without a salt.
    """
    hot = materialize_small_table(hot)
    if hot.isEmpty():
        return rows.join(other, list(keys))

    def filter_by_hot_keys(df: DataFrame, how: str) -> DataFrame:
        return df.join(F.broadcast(hot), F.xxhash64(*keys) == F.col("_key"), how)

    unsalted_df = filter_by_hot_keys(rows, "left_anti").join(
        filter_by_hot_keys(other, "left_anti"), list(keys)
    )
    return unsalted_df.unionByName(
        salted_join(
            filter_by_hot_keys(rows, "left_semi"),
            filter_by_hot_keys(other, "left_semi"),
            keys,
            hot,
            spread_by,
        )
    )


def join_spread_rows(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Equivalent to ``salted_join``, for ``rows`` with few distinct keys that are already spread across partitions.

    Uses a broadcast join if ``other`` is small and has at most ``MAX_UNSALTED_MATCHES`` rows per key.
    """
    other = materialize_small_table(other)
    if (
        other.isLocal()
        and other.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_UNSALTED_MATCHES)
        .isEmpty()
    ):
        return rows.join(F.broadcast(other), list(keys))
    return salted_join(rows, other, keys, hot, spread_by)


def _with_salt_counts(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame
) -> DataFrame:
    return rows.join(F.broadcast(hot), F.xxhash64(*keys) == F.col("_key"), "left")


def _hash_salt(salt_count_col: str, spread_by: Sequence[str]) -> Column:
    """Return a deterministic, hash-based salt, so that a retried task sends every row to the same partition."""
    return F.when(
        F.isnotnull(salt_count_col), F.pmod(F.xxhash64(*spread_by), salt_count_col)
    ).otherwise(0)


def _explode_salts(salt_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.coalesce(salt_count_col, F.lit(1)) - 1))
