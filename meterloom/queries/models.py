"""Queries that fit, persist and evaluate the models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.analytics.load import compute_yearly_growth
from meterloom.keys import ACCOUNT_KEY
from meterloom.models.comparables import DISTANCE_TOLERANCE, find_nearest_shapes
from meterloom.models.forecast import (
    backtest_forecast,
    fit_forecast,
    compute_mean_errors,
)
from meterloom.models.gap_fill import fill_typical_year
from meterloom.models.load_shapes import cluster_shapes, build_load_shapes
from meterloom.models.not_back_risk import (
    area_under_roc,
    fit_scorecard,
    build_risk_examples,
    with_risk_score,
)
from meterloom.operators.history import filter_fully_covered_months
from meterloom.queries.common import (
    DEFAULT_SETTINGS,
    load_all_submissions,
    load_monthly_history,
    load_normalized_feed,
    output_folder,
    build_pricing_run,
)
from meterloom.settings import RunSettings
from meterloom.sinks.tables import Table
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.staging import stage, temporary_staging

logger = logging.getLogger(__name__)


def typical_year_gap_fill(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's typical year, imputing missing months from its usage level and its utility's seasonality."""
    return fill_typical_year(
        build_pricing_run(spark, data_dir, settings).calendar_profile
    )


def similar_load_shapes(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    slack: float = DISTANCE_TOLERANCE,
) -> DataFrame:
    """For each account with a complete typical year, find its three nearest neighbours by load shape within its utility.

    Each match is at most ``slack`` farther away than the true neighbour of the same rank; 0 makes the search exact.
    """
    return find_nearest_shapes(
        build_load_shapes(
            build_pricing_run(spark, data_dir, settings).calendar_profile
        ),
        slack=slack,
    )


def load_shape_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Assign accounts to at most six clusters by seasonal load shape, and write the centroids to ``shape_clusters``."""
    assignments, centroids = cluster_shapes(
        build_load_shapes(build_pricing_run(spark, data_dir, settings).calendar_profile)
    )
    Table(spark, f"{output_folder(spark, output_root)}/shape_clusters").replace(
        centroids
    )
    return assignments


def account_usage_trend(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each account's seasonally adjusted yearly growth in daily usage."""
    return compute_yearly_growth(load_monthly_history(Inputs(spark, data_dir), store))


def monthly_usage_forecast(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    held_out_from: date = date(2023, 7, 1),
    store: str | None = None,
) -> DataFrame:
    """Fit a forecast on the fully covered months before ``held_out_from``, and backtest it on the later ones.

    Writes the tables ``forecast_model``, ``forecast_backtest`` and ``forecast_errors``.
    """
    root = output_folder(spark, output_root)
    with temporary_staging(spark):
        full_months = stage(
            filter_fully_covered_months(
                load_monthly_history(Inputs(spark, data_dir), store)
            ),
            "full-months",
        )
        is_holdout = F.col("attr") >= held_out_from
        model = Table(spark, f"{root}/forecast_model").replace(
            fit_forecast(full_months.filter(~is_holdout))
        )
        results = Table(spark, f"{root}/forecast_backtest").replace(
            backtest_forecast(model, full_months.filter(is_holdout))
        )
    _write_and_log_metrics(compute_mean_errors(results), f"{root}/forecast_errors")
    return results


def not_back_risk(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    held_out_from: date = date(2024, 3, 11),
) -> DataFrame:
    """Predict the risk that an account never receives usage data.

    Trains on the accounts submitted before ``held_out_from`` and scores the rest.
    Writes the tables ``risk_scorecard``, ``risk_scores`` and ``risk_accuracy``.
    """
    inputs = Inputs(spark, data_dir)
    root = output_folder(spark, output_root)
    with temporary_staging(spark):
        raw_df = inputs["submissions"]
        profiles = inputs["utility_profiles"]
        clean_df = stage(load_all_submissions(inputs), "submissions")
        examples = stage(
            build_risk_examples(
                raw_df, clean_df, load_normalized_feed(inputs, "usage_reads"), profiles
            ),
            "risk-examples",
        )
        is_holdout = F.col("day_submitted") >= held_out_from
        scorecard = Table(spark, f"{root}/risk_scorecard").replace(
            fit_scorecard(examples.filter(~is_holdout))
        )
        scored = with_risk_score(examples.filter(is_holdout), scorecard).select(
            *ACCOUNT_KEY, "day_submitted", "never_back", "risk"
        )
        scores = Table(spark, f"{root}/risk_scores").replace(scored)
    _write_and_log_metrics(area_under_roc(scores), f"{root}/risk_accuracy")
    return scores


def _write_and_log_metrics(metrics: DataFrame, path: str) -> None:
    logger.info(
        "%s: %s",
        path,
        Table(metrics.sparkSession, path).replace(metrics).first().asDict(),
    )
