"""Defaults and helpers shared by the queries."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterloom.keys import ACCOUNT_KEY, DELIVERY_ORDER, METER_READ_KEY
from meterloom.operators.history import (
    latest_versions,
    monthly_history,
    get_valid_reads,
)
from meterloom.operators.profiles import normalize_feed_accounts
from meterloom.operators.submissions import clean_submissions
from meterloom.plans.pricing_run import PricingRun
from meterloom.settings import RunSettings
from meterloom.sinks.usage_store import UsageStore
from meterloom.sources.inputs import InputError, Inputs
from meterloom.toolkit.folders import new_shared_folder
from meterloom.toolkit.grouping import Grouping

logger = logging.getLogger(__name__)

DEFAULT_SETTINGS = RunSettings(lookback_days=60, run_date=date(2024, 4, 2))


def build_pricing_run(
    spark: SparkSession, data_dir: str, settings: RunSettings
) -> PricingRun:
    """Build a pricing run over all utilities in ``data_dir``."""
    return PricingRun(Inputs(spark, data_dir), settings)


def output_folder(spark: SparkSession, output_root: str | None) -> str:
    """Return ``output_root`` if given, otherwise a new folder whose path is logged."""
    if output_root:
        return str(output_root)
    folder = new_shared_folder(spark, "output")
    logger.warning(
        "No output root was given, so tables and reports are stored in %s", folder
    )
    return folder


def load_all_submissions(inputs: Inputs) -> DataFrame:
    """Load the cleaned submissions, without a lookback filter."""
    return clean_submissions(inputs["submissions"], inputs["utility_profiles"])


def load_normalized_feed(inputs: Inputs, table: str) -> DataFrame:
    """Load all feed rows that have an account, with normalized account keys and no lookback filter."""
    return normalize_feed_accounts(inputs[table], inputs["utility_profiles"])


def get_usage_account_grouping(inputs: Inputs) -> Grouping:
    """Return the ``Grouping`` that partitions the full usage feed by account."""
    return Grouping.of(load_normalized_feed(inputs, "usage_reads"), ACCOUNT_KEY)


def load_clean_history(inputs: Inputs, store_root: str | None = None) -> DataFrame:
    """Load the latest version of each valid read, from the raw rows or the usage store at ``store_root``."""
    if store_root:
        history = UsageStore(
            inputs.spark, str(store_root), inputs["utility_profiles"]
        ).history
        if not history.exists():
            raise InputError(f"There is no usage store at {store_root}")
        return history.read().select(*METER_READ_KEY, *DELIVERY_ORDER, "usage")
    valid_reads = get_valid_reads(inputs["usage_reads"], inputs["utility_profiles"])
    return get_usage_account_grouping(inputs).apply(latest_versions, valid_reads)


def load_monthly_history(inputs: Inputs, store_root: str | None = None) -> DataFrame:
    """Aggregate the result of ``load_clean_history`` by month. On raw rows, both steps share one shuffle."""
    if store_root:
        return monthly_history(load_clean_history(inputs, store_root))
    valid_reads = get_valid_reads(inputs["usage_reads"], inputs["utility_profiles"])
    return get_usage_account_grouping(inputs).apply(
        lambda reads: monthly_history(latest_versions(reads)), valid_reads
    )
