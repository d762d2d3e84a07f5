"""Order-dependent operations on groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import median_of
from meterloom.toolkit.joins import join_small, materialize_small_table
from meterloom.toolkit.staging import stage

GROUP_ROWS_PER_TASK = 100_000


def first_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Return the keys, ``order_by`` and ``columns`` of each group's first row.

    Uses an aggregation rather than a window, so each task shuffles at most one row per group.
    """
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(*order_by, *columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_by_window(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Window-based ``first_by`` for wide rows. Sorts only once if the input is already partitioned by the keys.

    Otherwise Spark also applies the limit before the shuffle, so each task still shuffles one row per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*order_by, *columns)
    )
    return (
        rows.select(*keys, *order_by, *columns, row_number.alias("_place"))
        .filter("_place = 1")
        .drop("_place")
    )


def last_by(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], *columns: str
) -> DataFrame:
    """Like ``first_by``, but return each group's last row."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order_by, *columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    task_rows: int = GROUP_ROWS_PER_TASK,
    largest_group: int | None = None,
) -> DataFrame:
    """Add the bigint ``output_col`` with each row's 1-based row number in its group, ascending by ``order_by``.

    Groups of up to ``task_rows`` rows use a plain window, and larger ones are numbered across partitions.
    Skew detection is skipped if the caller passes a ``largest_group`` size within that limit.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    if largest_group is not None and largest_group <= task_rows:
        return rows.withColumn(output_col, row_number)
    rows = stage(rows, output_col)
    large_keys_df = _find_large_groups(rows, keys, task_rows)
    if large_keys_df.isEmpty():
        return rows.withColumn(output_col, row_number)
    small_groups_df = join_small(rows, large_keys_df, keys, how="left_anti").select(
        *rows.columns, row_number.alias(output_col)
    )
    return small_groups_df.unionByName(
        _number_rows_across_partitions(
            join_small(rows, large_keys_df, keys), keys, order_by, output_col
        )
    )


def forward_fill(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    columns: Sequence[str],
    largest_group: int | None = None,
    keep_own: bool = True,
    task_rows: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Fill nulls in each of ``columns`` with the group's last non-null value at a lower ``position``.

    Positions must be integers, unique within a group. If ``keep_own`` is false, every row takes the preceding
    non-null value, even if it has its own. ``largest_group`` is the maximum group size, computed if not given.

    If it exceeds ``task_rows``, rows are filled within blocks of consecutive positions, and each block's
    last values are forward filled across blocks recursively. No window partition therefore holds more than
    ``task_rows`` rows, however sparse the positions are.
    """

    def build_fill_exprs(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(position)
        fill_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow if keep_own else -1
        )
        return {
            column: F.last(column, ignorenulls=True).over(fill_window)
            for column in columns
        }

    if largest_group is None:
        (largest_group,) = rows.groupBy(*keys).count().agg(F.max("count")).first()
    if (largest_group or 0) <= task_rows:
        return rows.withColumns(build_fill_exprs(*keys))

    block_col = f"{position}_block"
    blocks_df = rows.withColumn(
        block_col, F.shiftright(position, task_rows.bit_length() - 1)
    )
    last_values = [
        F.max_by(column, F.when(F.isnotnull(column), F.col(position))).alias(column)
        for column in columns
    ]
    last_values_df = stage(
        blocks_df.groupBy(*keys, block_col).agg(*last_values), "block-tails"
    )
    carryover_df = forward_fill(
        last_values_df, keys, block_col, columns, keep_own=False, task_rows=task_rows
    )
    return (
        blocks_df.withColumns(build_fill_exprs(*keys, block_col))
        .join(
            carryover_df.select(*keys, block_col, F.struct(*columns).alias("_carried")),
            [*keys, block_col],
            "left",
        )
        .withColumns(
            {column: F.coalesce(column, f"_carried.{column}") for column in columns}
        )
        .select(*rows.columns)
    )


def exact_median(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *extra_aggs: Column,
    task_rows: int = GROUP_ROWS_PER_TASK,
) -> DataFrame:
    """Compute the exact median of the non-null column ``value_col`` per group, along with any ``extra_aggs``.

    Groups of up to ``task_rows`` rows are collected and sorted as an array, and larger ones are ranked
    across partitions. ``rows`` is scanned more than once.
    """
    large_keys_df = _find_large_groups(rows, keys, task_rows)
    small_groups_df = join_small(rows, large_keys_df, keys, how="left_anti")
    medians_df = small_groups_df.groupBy(*keys).agg(
        median_of(F.collect_list(value_col)).alias(output_col), *extra_aggs
    )
    if large_keys_df.isEmpty():
        return medians_df
    # The tiebreaker hash lets range partitioning split a long run of equal values.
    large_groups_df = join_small(rows, large_keys_df, keys, "count").withColumn(
        "_tie", F.xxhash64(*rows.columns)
    )
    ranked_df = _number_rows_across_partitions(
        large_groups_df, keys, [value_col, "_tie"], "_rank"
    )
    middle_value = F.when(F.expr("abs(2 * _rank - count - 1) <= 1"), F.col(value_col))
    return medians_df.unionByName(
        ranked_df.groupBy(*keys).agg(F.avg(middle_value).alias(output_col), *extra_aggs)
    )


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], task_rows: int
) -> DataFrame:
    return materialize_small_table(
        rows.groupBy(*keys).count().filter(F.col("count") > task_rows)
    )


def _number_rows_across_partitions(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Range partition the rows into blocks, number each block, and offset by the group's rows in earlier blocks.

    The blocks are staged because Spark picks range boundaries by random sampling, which must happen only once.
    """
    blocks_df = stage(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_block", F.spark_partition_id()
        ),
        "blocks",
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_key = F.struct(*keys, "_block").alias("_piece")
    # Only a block's first group can start in an earlier block, so at most one offset per partition is broadcast.
    offsets_df = (
        blocks_df.groupBy(*keys, "_block")
        .count()
        .select(block_key, F.sum("count").over(preceding_window).alias("_shift"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_block").orderBy(*order_by)
    )
    return (
        blocks_df.select(*rows.columns, block_key, row_number.alias("_place"))
        .join(F.broadcast(offsets_df.filter("_shift > 0")), "_piece", "left")
        .select(
            *rows.columns,
            (F.col("_place") + F.coalesce("_shift", F.lit(0))).alias(output_col),
        )
    )
