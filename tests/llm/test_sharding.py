import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom.llm.sharding import assign_shards, find_min_capacity, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_documents, text
from tests.support import to_sorted_rows


def brute_force_min_max_partition_size(sizes: list[int], num_partitions: int) -> int:
    """Return the minimum size of the largest contiguous partition by recursively trying every split point."""

    @cache
    def solve(start: int, remaining: int) -> int:
        if remaining == 1 or start == len(sizes):
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:split]), solve(split, remaining - 1))
            for split in range(start + 1, len(sizes) + 1)
        )

    return solve(0, num_partitions)


@given(st.lists(st.integers(1, 500), min_size=1, max_size=14), st.integers(1, 6))
def test_min_capacity_matches_brute_force(sizes, num_shards):
    bounds = list(accumulate(sizes, initial=0))
    actual = find_min_capacity(
        0,
        bounds[-1],
        num_shards,
        lambda position, _: bounds[bisect_right(bounds, position) - 1],
    )
    assert actual == brute_force_min_max_partition_size(sizes, num_shards)


BASELINE_ROWS = [(doc_id, text(doc_id % 45, 5 + doc_id % 45)) for doc_id in range(60)]
SKEWED_ROWS = [
    (doc_id, text(0, 40) if doc_id % 3 == 1 else text(doc_id, 20))
    for doc_id in range(90)
]


@pytest.mark.parametrize(
    "rows",
    [BASELINE_ROWS, SKEWED_ROWS, EDGE_CASE_ROWS],
    ids=["plain", "hot group", "odd rows"],
)
def test_shards_are_contiguous_optimal_and_colocate_duplicate_texts(spark, rows):
    groups = defaultdict(list)
    for doc_id, content in sorted(
        (doc_id, (content or "").encode())
        for doc_id, content in rows
        if doc_id is not None
    ):
        groups[content].append((doc_id, len(content) + 1, zlib.crc32(content)))
    result = assign_shards(make_documents(spark, rows), 6, page_bytes=512)
    assignments = sorted(
        to_sorted_rows(result, "shard", "slot", "doc_id", "size", "text_crc32")
    )
    assert [row[2:] for row in assignments] == [
        member for members in groups.values() for member in members
    ]

    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for shard, slot, _, size, _ in assignments:
        slots_by_shard[shard].append(slot)
        shard_sizes[shard] += size
    assert list(slots_by_shard) == list(range(min(6, len(groups))))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert len({(shard, checksum) for shard, *_, checksum in assignments}) == len(
        groups
    )
    group_sizes = [len(members) * members[0][1] for members in groups.values()]
    assert max(shard_sizes.values()) == brute_force_min_max_partition_size(
        group_sizes, 6
    )


def test_heavily_duplicated_row_is_numbered_across_multiple_partitions(spark):
    num_duplicates = 450_001
    result = assign_shards(
        spark.range(num_duplicates).selectExpr("1 AS doc_id", "'a' AS text"), 2
    )
    assignments = result.select("slot", F.spark_partition_id().alias("task")).toArrow()
    assert sorted(assignments["slot"].to_pylist()) == list(range(num_duplicates))
    assert len(assignments["task"].unique()) > 1


def test_written_shards_include_document_text(spark, tmp_path):
    write_shards(
        make_documents(
            spark, [(1, "aaaa"), (2, "bbbbbbbbb"), (3, "aaaa"), (3, "aaaa")]
        ),
        str(tmp_path / "out"),
        2,
    )
    actual = to_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")), "shard", "slot", "doc_id", "text"
    )
    assert actual == [
        (0, 0, 1, "aaaa"),
        (0, 1, 3, "aaaa"),
        (0, 2, 3, "aaaa"),
        (1, 0, 2, "bbbbbbbbb"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 4).isEmpty()
