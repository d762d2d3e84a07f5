"""Seasonal load shapes: each account's typical year as twelve monthly shares that sum to one."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName
from meterloom.keys import ACCOUNT_KEY
from meterloom.operators.summaries import MONTH_COLUMNS, typical_year_wide
from meterloom.toolkit.joins import join_small, materialize_small_table
from meterloom.toolkit.staging import run_concurrently, stage


def build_load_shapes(profile: DataFrame) -> DataFrame:
    """Compute and stage the ``shape`` of every account with positive usage in all twelve months."""
    accounts = typical_year_wide(profile.filter("typical_use > 0")).dropna(
        subset=MONTH_COLUMNS
    )
    shares = ", ".join(f"{month} / annual" for month in MONTH_COLUMNS)
    with_totals = accounts.withColumn("annual", F.expr(" + ".join(MONTH_COLUMNS)))
    return stage(
        with_totals.selectExpr(*ACCOUNT_KEY, f"array({shares}) AS shape"), "load-shapes"
    )


def shape_distance(shape: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Euclidean distance between two shapes."""
    squared_diffs = F.zip_with(shape, other, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def cluster_shapes(
    shapes: DataFrame, n_clusters: int = 6, restarts: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Cluster shapes with k-means, keeping the lowest-cost model from several seeded restarts.

    Returns the accounts, with ``cluster_no``, ``cluster_size`` and the ``distance`` to their cluster's
    centroid, and the clusters with their ``mean_shape``.
    """
    points = shapes.withColumn("features", array_to_vector(F.col("shape")))
    # MLlib fails if initialization finds fewer than k distinct points. Each initialization step finds at least one.
    k = shapes.select("shape").distinct().limit(n_clusters).count()
    if k < 2:
        labelled = shapes.withColumn("cluster_no", F.lit(0))
    else:
        fit_tasks = [
            partial(
                KMeans(
                    k=k,
                    initSteps=k - 1,
                    seed=seed,
                    tol=1e-3,
                    predictionCol="cluster_no",
                ).fit,
                points,
            )
            for seed in range(restarts)
        ]
        best_model = min(
            run_concurrently(shapes.sparkSession, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        labelled = best_model.transform(points)
    mean_shape = F.array(
        *[F.avg(F.col("shape")[month]) for month in range(len(MONTH_COLUMNS))]
    )
    clusters = materialize_small_table(
        labelled.groupBy("cluster_no").agg(
            F.count("*").alias("cluster_size"), mean_shape.alias("mean_shape")
        )
    )
    accounts = join_small(
        labelled, clusters, ["cluster_no"], "cluster_size", "mean_shape"
    ).select(
        *ACCOUNT_KEY,
        "cluster_no",
        "cluster_size",
        shape_distance("shape", "mean_shape").alias("distance"),
    )
    return accounts, clusters
