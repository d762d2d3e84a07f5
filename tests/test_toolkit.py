"""Test the skew-resistant utilities against naive implementations, using low thresholds to cover every code path."""

import random
import statistics
import time
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterloom.toolkit.folders import new_shared_folder
from meterloom.toolkit.graphs import connected_components, resolve_roots
from meterloom.toolkit.joins import (
    hot_keys,
    join_small,
    join_skewed,
    salted_join,
    materialize_small_table,
)
from meterloom.toolkit.ordering import exact_median, forward_fill, number_rows
from meterloom.toolkit.staging import (
    locked_cached_property,
    run_concurrently,
    stage,
    temporary_staging,
)
from tests.support import assert_rows_equal, get_final_plan, frame


@pytest.fixture
def many_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    ids = spark.range(0, 30_000, 1, 8)
    return ids.selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS text"
    )


@pytest.mark.parametrize(
    ("gaps", "task_rows"),
    [([1], 8), ([1, 2, 500], 64), ([1, 2**50], 64), ([1, 2**50], 2**16)],
)
@pytest.mark.parametrize("keep_own", [True, False])
def test_forward_fill_matches_window_function(spark, gaps, task_rows, keep_own):
    rng, position, rows = random.Random(1), -200, []
    for i in range(400):
        position += rng.choice(gaps)
        rows.append(
            (
                rng.choice("ab"),
                position,
                i if i == 20 else None,
                rng.choice([None, None, i]),
            )
        )
    df = frame(
        spark, "key string, position bigint, rare int, common int", rows
    ).repartition(5)
    window = (
        Window.partitionBy("key")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0 if keep_own else -1)
    )
    expected = df.withColumns(
        {name: F.last(name, True).over(window) for name in ("rare", "common")}
    )
    filled = forward_fill(
        df,
        ["key"],
        "position",
        ["rare", "common"],
        keep_own=keep_own,
        task_rows=task_rows,
    )
    assert_rows_equal(filled, expected)


@pytest.mark.parametrize("task_rows", [1, 100, 100_000])
def test_number_rows_matches_window_function(skewed, many_partitions, task_rows):
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("text"))
    )
    assert_rows_equal(number_rows(skewed, ["key"], ["text"], "n", task_rows), expected)


def test_exact_median_of_small_and_large_groups(spark, many_partitions):
    rng = random.Random(2)
    sizes = (1, 2, 9, 400, 501)
    groups = {
        size: [float(rng.choice([5, rng.randrange(-50, 50)])) for _ in range(size)]
        for size in sizes
    }
    groups[0] = [float(value) for value in range(300)]
    df = frame(
        spark,
        "key int, value double",
        [(key, value) for key, values in groups.items() for value in values],
    )
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_rows_equal(
        exact_median(df, ["key"], "value", "median", task_rows=10), expected
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, skewed, many_partitions, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    right = spark.range(1500).selectExpr("id % 900 AS key", "id AS other")
    hot_keys_df = hot_keys(
        skewed.groupBy("key").count(), ["key"], "count", rows_per_salt=200
    )
    joined = salted_join(skewed, right, ["key"], hot_keys_df, ["id"])
    assert_rows_equal(joined, skewed.join(right, "key"))
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_salted_join_salts_each_side_in_proportion_to_row_count(
    spark, many_partitions, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    counts = frame(
        spark,
        "key int, n int, m int",
        [(1, 3_000, 1), (2, 2, 1_000), (3, 100, 100), (4, 3, 3), (5, 0, 500)],
    )
    hot_keys_df = hot_keys(counts, ["key"], "n", "m", rows_per_salt=100)
    assert_rows_equal(
        hot_keys_df.select("_salts", "_other_salts"), [(30, 1), (1, 20), (10, 10)]
    )

    left, right = (
        counts.filter(f"{n} > 0").selectExpr(
            "key", f"explode(sequence(1, {n})) AS {n}_row"
        )
        for n in "nm"
    )
    joined = salted_join(left, right, ["key"], hot_keys_df, ["n_row"])
    assert_rows_equal(joined, left.join(right, "key"))
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_join_skewed_enables_aqe_skew_join_adjacent_to_aggregations(skewed, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    counts = skewed.groupBy("key").count()

    def get_aggregation_plan(joined) -> str:
        return get_final_plan(joined.groupBy("key").agg(F.max("text"), F.max("count")))

    assert "skew=true" not in get_aggregation_plan(skewed.join(counts, "key"))
    assert "skew=true" in get_aggregation_plan(join_skewed(skewed, counts, ["key"]))


def test_join_small_broadcasts_only_within_row_limit(spark, skewed, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS value")
    for max_rows, expect_broadcast in ((50, True), (49, False)):
        joined = join_small(
            skewed, materialize_small_table(lookup_df, max_rows), ["key"], "value"
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined)) == expect_broadcast
        assert_rows_equal(joined, skewed.join(lookup_df, "key"))


def test_connected_components_of_long_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [("a", *pair) for pair in zip(chain, chain[1:])] + [
        ("b", 500, node) for node in range(200)
    ]
    edges += [("c", rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    components = {}
    for scope, *nodes in edges:
        merged = set().union(*(components.get((scope, node), {node}) for node in nodes))
        components |= {(scope, node): merged for node in merged}
    expected = [
        (scope, node, min(members))
        for (scope, node), members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(
        connected_components(
            frame(spark, "scope string, node int, other int", edges), ["scope"]
        ),
        expected,
    )


def test_resolve_roots_of_deep_and_wide_trees(spark):
    rng = random.Random(4)
    parents = dict.fromkeys((0, 150, 151)) | {node: node - 1 for node in range(1, 150)}
    parents |= {node: rng.randrange(node) for node in range(152, 300)}
    root_and_depth = defaultdict(tuple)
    for node, parent in parents.items():
        root_and_depth[node] = (
            (node, 0)
            if parent is None
            else (root_and_depth[parent][0], root_and_depth[parent][1] + 1)
        )
    expected = [
        (node, parent, *root_and_depth[node]) for node, parent in parents.items()
    ]
    assert_rows_equal(
        resolve_roots(frame(spark, "node int, parent int", parents.items())), expected
    )


def test_temporary_staging_removes_only_tables_staged_in_context(spark):
    def get_staging_dir(df) -> Path:
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    outer_dir = get_staging_dir(stage(spark.range(3), "outside"))
    with temporary_staging(spark):
        inner_dirs = [
            get_staging_dir(df)
            for df in run_concurrently(
                spark, [lambda: stage(spark.range(3), "inside")] * 2
            )
        ]
        assert all(path.exists() for path in inner_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in inner_dirs)


def test_locked_cached_property_computes_once_across_threads(spark):
    class SlowCounter:
        calls = 0

        @locked_cached_property
        def value(self) -> int:
            self.calls += 1
            time.sleep(0.2)
            return self.calls

    counter = SlowCounter()
    assert run_concurrently(spark, [lambda: counter.value] * 4) == [1] * 4


def test_new_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_session(conf: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert new_shared_folder(
        make_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/m")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(make_session({}), "x")
