"""Portfolio queries: RFP and broker volumes, and the relationships between them."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.analytics import volumes
from meterloom.analytics.brokers import resolve_firms
from meterloom.analytics.rfp_links import RfpLinks
from meterloom.operators.submissions import normalize_submissions
from meterloom.queries.common import (
    DEFAULT_SETTINGS,
    load_all_submissions,
    build_pricing_run,
)
from meterloom.settings import RunSettings
from meterloom.sources.inputs import Inputs
from meterloom.sources.snapshots import load_snapshots


def rfp_typical_year(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the volume to price for each RFP: its typical usage per month and each month's share of the year."""
    return volumes.compute_rfp_typical_year(
        build_pricing_run(spark, data_dir, settings).calendar_profile
    )


def rfp_top_accounts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each RFP's top five accounts by typical yearly usage, with their share of its volume."""
    return volumes.get_top_accounts(
        build_pricing_run(spark, data_dir, settings).calendar_profile
    )


def rfp_snapshot_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each recent RFP's capacity tags from the latest snapshot, and count the accounts without a tag."""
    run = build_pricing_run(spark, data_dir, settings)
    snapshot, _ = load_snapshots(run.inputs)
    return volumes.compute_rfp_capacity(run.submissions, snapshot, run.profiles)


def broker_rollup(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up accounts, missing accounts and yearly volume by utility and broker, with subtotals and a grand total."""
    run = build_pricing_run(spark, data_dir, settings)
    return volumes.compute_broker_totals(run.accounts, run.calendar_profile)


def broker_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each broker name variant in the cleaned submissions to its canonical firm."""
    inputs = Inputs(spark, data_dir)
    return resolve_firms(
        normalize_submissions(inputs["submissions"], inputs["utility_profiles"]),
        load_all_submissions(inputs),
    )


def rfp_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group RFPs into connected components, linked directly or transitively by shared accounts."""
    return RfpLinks(load_all_submissions(Inputs(spark, data_dir))).overlap_groups()


def rfp_rebid_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each RFP through its chain of rebids back to the original RFP."""
    return RfpLinks(load_all_submissions(Inputs(spark, data_dir))).rebid_lineage()


def similar_rfps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of RFPs that share at least half of their accounts, such as one deal submitted by two brokers."""
    return RfpLinks(load_all_submissions(Inputs(spark, data_dir))).similar_pairs()
