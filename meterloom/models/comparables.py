"""Approximate nearest-neighbour search over the load shapes of accounts in the same utility.

Each utility is recursively partitioned into Voronoi cells around randomly sampled pivot accounts until every
cell is small. An account first searches its own cell, then probes every other cell whose boundary is close
enough for it to contain a significantly nearer neighbour, so the error bound holds at any scale. Because the
partitioning adapts to the data, neither dense clusters nor many identical shapes can overload a task.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY
from meterloom.models.load_shapes import shape_distance
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.staging import stage

DISTANCE_TOLERANCE = 0.25
CELL_SIZE = 4_096

_MAX_PIVOTS = 16
_ROWS_PER_BLOCK = 512
_PROBES_PER_TASK = 50_000
_CELL_KEY = ["utility", "cell"]
_POINT_COLUMNS = [*ACCOUNT_KEY, "shape", "cell"]
_NEIGHBOR_SCHEMA = "utility string, account string, neighbor string, distance double"


def find_nearest_shapes(
    shapes: DataFrame,
    k: int = 3,
    slack: float = DISTANCE_TOLERANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return up to ``k`` rows per account, with the rank (``place``), ``neighbor`` and exact ``distance`` to it.

    For every account and rank, that distance is at most ``1 + slack`` times the distance to the true neighbour
    of that rank. A lower ``slack`` probes more cells, and 0 makes the search exact.
    """
    points, levels = _partition_into_cells(
        shapes.withColumn("cell", F.lit(0).cast("long")), cell_size
    )

    # Replicate a few of the utility's accounts to every cell, so that even an isolated outlier finds k neighbours.
    rank = F.row_number().over(Window.partitionBy("utility").orderBy("account"))
    fallbacks = shapes.withColumn("place", rank).where(F.col("place") <= k + 1)
    candidates = points.union(
        join_skewed(
            points.select(*_CELL_KEY).distinct(), fallbacks, ["utility"]
        ).select(*_POINT_COLUMNS)
    )
    neighbors = _search_neighbors(points, candidates, _CELL_KEY, k)
    if levels:
        neighbors = stage(neighbors, "neighbours-in-cell")
        radii = neighbors.groupBy(*ACCOUNT_KEY).agg(
            (F.max("distance") / (1 + slack)).alias("reach")
        )
        neighbors = neighbors.union(
            _search_probe_cells(
                _find_probe_cells(points.join(radii, ACCOUNT_KEY), levels), points, k
            )
        )

    deduplicated = neighbors.groupBy(*ACCOUNT_KEY, "neighbor").agg(
        F.min("distance").alias("distance")
    )
    rank = F.row_number().over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("distance", "neighbor")
    )
    return deduplicated.select(
        *ACCOUNT_KEY, rank.alias("place"), "neighbor", "distance"
    ).where(F.col("place") <= k)


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points assigned to their leaf cells, and the ``pivots`` of the cells split at each level."""
    leaves, levels = [], []
    while True:
        oversized = stage(
            points.groupBy(*_CELL_KEY).count().where(F.col("count") > cell_size),
            "oversized-cells",
        )
        leaves.append(
            join_skewed(points, oversized, _CELL_KEY, "left_anti").select(
                *_POINT_COLUMNS
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, leaves), levels
        sample_rank = F.row_number().over(
            Window.partitionBy(*_CELL_KEY).orderBy(
                F.xxhash64("cell", "account"), "account"
            )
        )
        pivots = (
            join_skewed(points, oversized, _CELL_KEY)
            .withColumn("draw", sample_rank)
            .where(
                (F.col("draw") <= _MAX_PIVOTS)
                & (F.col("draw") <= 3 * F.col("count") / cell_size)
            )
            .groupBy(*_CELL_KEY)
            .agg(
                F.collect_list(
                    F.struct("shape", F.xxhash64("cell", "draw").alias("cell"))
                ).alias("pivots")
            )
        )
        levels.append(stage(pivots, "shape-pivots"))
        reassigned = join_skewed(points, levels[-1], _CELL_KEY).withColumn(
            "cell", _nearest_pivot()["cell"]
        )
        points = stage(reassigned.select(*_POINT_COLUMNS), "shape-cells")


def _nearest_pivot() -> Column:
    """Return the pivot nearest to ``shape``, breaking ties by hash."""
    candidates = F.transform(
        "pivots",
        lambda pivot: F.struct(
            shape_distance("shape", pivot["shape"]),
            F.xxhash64("account", pivot["cell"]),
            pivot.alias("pivot"),
        ),
    )
    return F.array_min(candidates)["pivot"]


def _find_probe_cells(points: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per point for every other leaf cell that may lie within its search radius (``reach``)."""

    def is_within_radius(pivot: Column) -> Column:
        """Check the distance to the hyperplane bisecting this pivot and the nearest one, which bounds the pivot's cell."""
        squared_distance_diff = (
            shape_distance("shape", pivot["shape"]) ** 2
            - shape_distance("shape", "nearest") ** 2
        )
        return squared_distance_diff <= 2 * F.col("reach") * shape_distance(
            "nearest", pivot["shape"]
        )

    points = points.where("reach > 0").withColumns(
        {"home": F.col("cell"), "cell": F.lit(0).cast("long")}
    )
    for pivots in levels:
        with_pivots = join_skewed(points, pivots, _CELL_KEY, "left").withColumn(
            "nearest", _nearest_pivot()["shape"]
        )
        next_cells = F.coalesce(
            F.filter("pivots", is_within_radius)["cell"], F.array("cell")
        )
        points = with_pivots.withColumn("cell", F.explode(next_cells)).select(
            *points.columns
        )
    return points.where("cell != home").select(*_POINT_COLUMNS)


def _search_probe_cells(probes: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Search the probed cells, salting those with many probes to spread them across tasks."""
    probes = stage(probes, "shape-guests")
    salt_counts = probes.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / _PROBES_PER_TASK).alias("shifts")
    )
    queries = join_skewed(probes, salt_counts, _CELL_KEY).withColumn(
        "shift", F.pmod(F.xxhash64("account"), "shifts")
    )
    candidates = join_skewed(points, salt_counts, _CELL_KEY).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("shifts") - 1))
    )
    return _search_neighbors(queries, candidates, [*_CELL_KEY, "shift"], k)


def _search_neighbors(
    queries: DataFrame, candidates: DataFrame, group_cols: list[str], k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates in the same group for each query point, excluding the point itself."""

    def search(points: pd.DataFrame) -> pd.DataFrame:
        return _search_group(
            points[points["asks"]],
            points[~points["asks"]].drop_duplicates("account"),
            k,
        )

    combined = queries.withColumn("asks", F.lit(True)).unionByName(
        candidates.withColumn("asks", F.lit(False))
    )
    return combined.groupBy(*group_cols).applyInPandas(search, _NEIGHBOR_SCHEMA)


def _search_group(
    queries: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    candidates = candidates.sort_values("account")
    query_shapes = np.stack(queries["shape"].to_numpy())
    shapes = np.stack(candidates["shape"].to_numpy())
    # Take k + 1 neighbours, because a point may match itself.
    n_nearest = min(k + 1, len(candidates))
    centroid = shapes.mean(axis=0)
    half_squared_norms = ((shapes - centroid) ** 2).sum(axis=1) / 2
    nearest = np.empty((len(queries), n_nearest), dtype=int)
    for start in range(0, len(queries), _ROWS_PER_BLOCK):
        block = slice(start, start + _ROWS_PER_BLOCK)
        distance_scores = (
            half_squared_norms
            - (query_shapes[block] - centroid) @ (shapes - centroid).T
        )
        nearest[block] = np.argpartition(distance_scores, n_nearest - 1, axis=1)[
            :, :n_nearest
        ]
    query_idx = np.repeat(np.arange(len(queries)), n_nearest)
    neighbor_idx = nearest.ravel()
    pairs = (
        queries[ACCOUNT_KEY]
        .iloc[query_idx]
        .assign(
            neighbor=candidates["account"].to_numpy()[neighbor_idx],
            distance=np.linalg.norm(
                query_shapes[query_idx] - shapes[neighbor_idx], axis=1
            ),
        )
    )
    neighbors = pairs[pairs["account"] != pairs["neighbor"]]
    return neighbors.sort_values(["distance", "neighbor"]).groupby("account").head(k)
