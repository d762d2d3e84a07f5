"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard."""

from bisect import bisect_right
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.corpus import select_texts_with_id
from meterloom.session import get_shuffle_partitions
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

PAGE_BYTES = 1 << 16

_PAGES_PER_FETCH = 64
_PAGE_CACHE_SIZE = 4096
_SLOTS_PER_RUN = 100_000


def assign_shards(
    docs_df: DataFrame, num_shards: int, page_bytes: int = PAGE_BYTES
) -> DataFrame:
    """Assign each row to a shard and to a slot within that shard.

    The output columns are ``doc_id``, ``size``, ``text_crc32``, ``text_sha256``, ``shard`` and ``slot``.

    A row's size is the UTF-8 byte length of its text plus one. Identical texts form a group that is never
    split across shards. Groups are ordered by their minimum ``doc_id``, and rows within a group by ``doc_id``.
    The result minimizes the largest shard over all splits of this ordering into ``num_shards`` ranges. If an
    oversized group leaves spare capacity, it is spread across the other shards; shards are empty only if
    there are fewer groups than shards.

    Texts are read once and never shuffled, and a group may span any number of tasks.

    Null texts are treated as empty, rows with a null id are dropped, and each duplicate row gets its own
    slot. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    layout_df = stage(
        _compute_layout(docs_df).withColumn(
            "end", F.col("position") + F.col("group_size")
        ),
        "shard-layout",
    )
    cuts = _choose_cuts(layout_df, num_shards, page_bytes)
    boundary_rows = (
        layout_df.filter(F.col("position").isin(cuts))
        .select("position", "rank")
        .collect()
    )
    first_ranks = F.lit([rank for _, rank in sorted(boundary_rows)]).cast("array<long>")
    shard = (
        F.size(
            F.filter(
                F.lit(cuts).cast("array<long>"), lambda cut: cut <= F.col("position")
            )
        )
        - 1
    )
    assigned_df = layout_df.withColumn("shard", shard).withColumn(
        "slot", F.col("rank") - first_ranks[F.col("shard")]
    )
    return _explode_duplicates(
        assigned_df.select(
            "doc_id", "size", "text_crc32", "text_sha256", "shard", "slot", "repeats"
        )
    )


def write_shards(docs_df: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write ``doc_id``, ``slot`` and ``text`` as Parquet under ``output_dir/shard=N``, sorted by slot across files."""
    texts_df = (
        select_texts_with_id(docs_df)
        .withColumn("text_sha256", _text_digest())
        .dropDuplicates(["doc_id", "text_sha256"])
    )
    assigned_df = stage(
        join_skewed(
            assign_shards(docs_df, num_shards), texts_df, ["text_sha256", "doc_id"]
        ),
        "placed-texts",
    )
    assigned_df.select("shard", "slot", "doc_id", "text").orderBy(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def find_min_capacity(
    start: int,
    end: int,
    num_shards: int,
    last_cut: Callable[[int, int], int],
    lower_bound: int = 1,
) -> int:
    """Return the minimum capacity at which greedy packing fits ``start`` to ``end`` into ``num_shards`` shards.

    ``last_cut(position, stride)`` returns the last group boundary at or before a position, and ``lower_bound``
    is a known minimum for the result. The result is usually just above the mean shard size, so this runs an
    exponential search from there, followed by a binary search.
    """

    def is_feasible(capacity: int) -> bool:
        return _greedy_cuts(start, end, num_shards, capacity, last_cut)[-1] == end

    low = max(lower_bound, -(-(end - start) // num_shards)) - 1
    step = 1
    while not is_feasible(low + step):
        low, step = low + step, 4 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high


def _greedy_cuts(
    start: int,
    end: int,
    num_shards: int,
    capacity: int,
    last_cut: Callable[[int, int], int],
) -> list[int]:
    """Return ``start`` followed by the end positions of up to ``num_shards`` greedily packed shards."""
    cuts = [start]
    while len(cuts) <= num_shards and cuts[-1] < end:
        cut = (
            end
            if cuts[-1] + capacity >= end
            else last_cut(cuts[-1] + capacity, capacity)
        )
        if cut == cuts[-1]:
            break
        cuts.append(cut)
    return cuts


def _choose_cuts(layout_df: DataFrame, num_shards: int, page_bytes: int) -> list[int]:
    """Return the start position of each shard."""
    groups_df = layout_df.filter(F.isnotnull("group_size"))
    total_bytes, max_group_size = groups_df.agg(
        F.sum("group_size"), F.max("group_size")
    ).first()
    if total_bytes is None:
        return []
    last_cut = _GroupBoundaries(groups_df, page_bytes).last_cut

    def find_cuts(
        start: int, end: int, num_splits: int, lower_bound: int = 1
    ) -> list[int]:
        return _greedy_cuts(
            start,
            end,
            num_splits,
            find_min_capacity(start, end, num_splits, last_cut, lower_bound),
            last_cut,
        )

    cuts = find_cuts(0, total_bytes, num_shards, max_group_size)
    if len(cuts) > num_shards:
        return cuts[:-1]
    # Safe to collect: fewer than ``num_shards`` groups can exceed the mean shard size.
    large_groups = dict(
        groups_df.filter(F.col("group_size") > total_bytes // num_shards)
        .select("position", "group_size")
        .collect()
    )
    return _split_into_spare_shards(cuts, large_groups, num_shards, find_cuts)


def _split_into_spare_shards(
    cuts: list[int],
    large_groups: dict[int, int],
    num_shards: int,
    find_cuts: Callable[[int, int, int], list[int]],
) -> list[int]:
    """Fill unused shards by isolating ``large_groups`` first and then splitting the largest ranges.

    Adding a cut never increases the size of a shard.
    """
    bounds = set(cuts)
    for position in sorted(
        large_groups, key=lambda start: (-large_groups[start], start)
    ):
        for bound in (position, position + large_groups[position]):
            if len(bounds) <= num_shards:
                bounds.add(bound)

    unsplittable_spans = {
        (position, position + size) for position, size in large_groups.items()
    }
    while (num_spare_shards := num_shards + 1 - len(bounds)) > 0:
        sorted_bounds = sorted(bounds)
        shards_per_span = {
            span: 1
            for span in zip(sorted_bounds, sorted_bounds[1:])
            if span not in unsplittable_spans
        }
        if not shards_per_span:
            break
        for _ in range(num_spare_shards):
            shards_per_span[
                max(
                    shards_per_span,
                    key=lambda span: (span[1] - span[0]) / shards_per_span[span],
                )
            ] += 1
        for span, count in shards_per_span.items():
            if count > 1:
                inner_cuts = find_cuts(*span, count)[1:-1]
                bounds.update(inner_cuts)
                if not inner_cuts:
                    unsplittable_spans.add(span)
    return sorted(bounds)[:-1]


class _GroupBoundaries:
    """Paged, cached lookup of group boundaries in the staged table.

    Every group is at least one byte, so a page holds at most ``page_bytes`` boundaries. The table is sorted
    by position, so Parquet min/max statistics let each fetch skip nearly all of it.
    """

    def __init__(self, groups_df: DataFrame, page_bytes: int):
        self._groups = groups_df
        self._page_bytes = page_bytes
        self._pages: dict[int, np.ndarray] = {}

    def last_cut(self, position: int, stride: int) -> int:
        """Return the start of the group containing ``position``.

        ``stride`` is the expected distance between subsequent lookups and is used to prefetch pages.
        """
        page = position // self._page_bytes
        if page not in self._pages:
            prefetch_pages = {
                (position + step * stride) // self._page_bytes
                for step in range(_PAGES_PER_FETCH // 2)
            }
            self._fetch(
                prefetch_pages | {prefetch_page - 1 for prefetch_page in prefetch_pages}
            )
        starts = self._pages[page]
        return int(starts[bisect_right(starts, position) - 1])

    def _fetch(self, pages: set[int]) -> None:
        if len(self._pages) > _PAGE_CACHE_SIZE:
            self._pages.clear()
        size = self._page_bytes
        overlap_filter = " OR ".join(
            f"(position < {(page + 1) * size} AND end > {page * size})"
            for page in sorted(pages)
        )
        starts = (
            self._groups.filter(overlap_filter)
            .select("position")
            .toArrow()
            .sort_by("position")["position"]
            .to_numpy()
        )
        for page in pages:
            first, end = starts.searchsorted(
                [page * size, (page + 1) * size - 1], side="right"
            )
            self._pages[page] = starts[max(first - 1, 0) : end]


def _explode_duplicates(df: DataFrame) -> DataFrame:
    """Expand each row into ``repeats`` rows with consecutive slots, starting at the row's own slot.

    Large repeat counts are split into runs so that the work is distributed across tasks.
    """
    duplicates_df = df.filter("repeats > 1").withColumn(
        "last", F.col("slot") + F.col("repeats") - 1
    )
    runs_df = duplicates_df.withColumn(
        "slot", F.explode(F.sequence("slot", "last", F.lit(_SLOTS_PER_RUN)))
    )
    repartitioned_df = runs_df.repartition(
        get_shuffle_partitions(df.sparkSession), "shard", "slot"
    )
    slots = F.explode(
        F.sequence("slot", F.least(F.col("slot") + _SLOTS_PER_RUN - 1, "last"))
    )
    return (
        df.filter("repeats = 1")
        .unionByName(repartitioned_df.withColumn("slot", slots).drop("last"))
        .drop("repeats")
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _compute_layout(docs_df: DataFrame) -> DataFrame:
    """Return each distinct row with its byte offset (``position``) and row offset (``rank``) in shard order.

    ``group_size`` is set only on the first row of each group.
    """
    metadata_df = select_texts_with_id(docs_df).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        _text_digest().alias("text_sha256"),
    )
    distinct_df = stage(
        metadata_df.groupBy(*metadata_df.columns).agg(F.count("*").alias("repeats")),
        "shard-rows",
    )
    row_bytes = F.col("size") * F.col("repeats")
    groups_df = distinct_df.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), F.sum(row_bytes).alias("group_size")
    )

    # Range partitioning picks its boundaries by random sampling, so stage the blocks to sample only once.
    sort_cols = ["first_id", "text_sha256", "doc_id"]
    partitioned_df = join_skewed(
        distinct_df, groups_df, ["text_sha256"]
    ).repartitionByRange(*sort_cols)
    blocks_df = stage(
        partitioned_df.withColumn("block", F.spark_partition_id()), "shard-blocks"
    )
    block_sizes = (
        blocks_df.groupBy("block").agg(F.sum(row_bytes), F.sum("repeats")).collect()
    )
    offsets, position, rank = [], 0, 0
    for block, block_bytes, block_rows in sorted(block_sizes):
        offsets.append((block, position, rank))
        position = position + block_bytes
        rank = rank + block_rows
    block_offsets_df = docs_df.sparkSession.createDataFrame(
        offsets, "block int, bytes_before long, rows_before long"
    )

    running_window = (
        Window.partitionBy("block")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return blocks_df.join(F.broadcast(block_offsets_df), "block").select(
        *distinct_df.columns,
        (
            F.col("bytes_before") + F.sum(row_bytes).over(running_window) - row_bytes
        ).alias("position"),
        (
            F.col("rows_before")
            + F.sum("repeats").over(running_window)
            - F.col("repeats")
        ).alias("rank"),
        F.when(F.col("doc_id") == F.col("first_id"), F.col("group_size")).alias(
            "group_size"
        ),
    )
