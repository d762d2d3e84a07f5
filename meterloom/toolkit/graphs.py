"""Graph algorithms that resolve paths of any length in few iterations. Each iteration is staged to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

_HOPS_PER_PASS = 3


def connected_components(
    undirected_edges_df: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each node to the minimum node of its component, given undirected edges between ``node`` and ``other``.

    The result has ``node`` and ``root`` columns and omits the roots themselves. Nodes are connected only
    within equal values of ``partition_keys``. The algorithm alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), using aggregations and
    skew-aware joins so that a node's neighbours never have to be collected in one task.
    """
    partition_keys = list(partition_keys)

    def get_min_neighbour(edges_df: DataFrame, node_alias: str) -> DataFrame:
        return edges_df.groupBy(*partition_keys, F.col("node").alias(node_alias)).agg(
            F.min("root").alias("least")
        )

    def is_star_forest(edges_df: DataFrame) -> bool:
        endpoints_df = edges_df.select(
            *partition_keys, F.posexplode(F.array("node", "root")).alias("side", "end")
        )
        return (
            endpoints_df.groupBy(*partition_keys, "end")
            .agg(F.expr("min(side) = 0 AND count(*) > 1 AS open"))
            .filter("open")
            .isEmpty()
        )

    oriented_df = undirected_edges_df.selectExpr(
        *partition_keys, "greatest(node, other) AS node", "least(node, other) AS root"
    )
    edges_df = stage(oriented_df.filter("node != root").distinct(), "edges")
    while not is_star_forest(edges_df):
        large_star_df = join_skewed(
            edges_df,
            get_min_neighbour(edges_df, "root"),
            [*partition_keys, "root"],
            "left",
        ).selectExpr(*partition_keys, "node", "coalesce(least, root) AS root")
        small_star_df = join_skewed(
            large_star_df,
            get_min_neighbour(large_star_df, "node"),
            [*partition_keys, "node"],
        ).selectExpr(
            *partition_keys, "IF(root = least, node, root) AS node", "least AS root"
        )
        edges_df = stage(small_star_df.distinct(), "edges")
    return edges_df


def resolve_roots(
    forest_df: DataFrame, partition_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``root`` and ``depth`` to a forest with one row per ``node`` and its ``parent`` (null for roots).

    Uses pointer jumping: each iteration follows the previous iteration's pointers, which multiplies the
    distance covered, so the number of iterations is logarithmic in the depth.
    """
    state_df = forest_df.selectExpr(
        "*",
        "coalesce(parent, node) AS root",
        "int(parent IS NOT NULL) AS depth",
        "parent IS NULL AS arrived",
    )
    state_df = stage(state_df, "ancestors")
    while not state_df.filter("NOT arrived").isEmpty():
        pointers_df = state_df.select(
            *partition_keys,
            F.struct("root", "depth", "arrived").alias("ahead"),
            F.col("node").alias("root")
        )
        for _ in range(_HOPS_PER_PASS):
            state_df = join_skewed(
                state_df, pointers_df, [*partition_keys, "root"]
            ).selectExpr(
                *forest_df.columns,
                "ahead.root",
                "depth + ahead.depth AS depth",
                "ahead.arrived"
            )
        state_df = stage(state_df, "ancestors")
    return state_df.drop("arrived")
