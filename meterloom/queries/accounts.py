"""Queries for account status and for following up on Not Back accounts."""

from pyspark.sql import DataFrame, SparkSession

from meterloom.analytics import follow_up, rejections
from meterloom.keys import RFP_KEY
from meterloom.operators.submissions import normalize_submissions
from meterloom.queries.common import (
    DEFAULT_SETTINGS,
    load_all_submissions,
    load_normalized_feed,
    build_pricing_run,
)
from meterloom.settings import RunSettings
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.ordering import number_rows


def account_status(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Label each recently submitted account as Back or Not Back, and add the utility's first response."""
    return build_pricing_run(spark, data_dir, settings).account_status


def rfp_completeness(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return recent RFPs numbered in sheet order, with counts of accounts, missing accounts and reads."""
    rfps = number_rows(
        build_pricing_run(spark, data_dir, settings).completeness,
        ["utility"],
        ["first_row"],
        "rfp_no",
    )
    return rfps.select(*RFP_KEY, "rfp_no", "n_accounts", "not_back", "joined_reads")


def account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every account in the inputs as delivered, answered only, silent or unsolicited."""
    inputs = Inputs(spark, data_dir)
    submissions = normalize_submissions(
        inputs["submissions"], inputs["utility_profiles"]
    )
    return follow_up.reconcile_accounts(
        submissions,
        load_normalized_feed(inputs, "usage_reads"),
        load_normalized_feed(inputs, "account_responses"),
    )


def resubmitted_accounts(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find accounts submitted more than once in the lookback window. Reports count their usage multiple times."""
    return follow_up.find_resubmissions(
        build_pricing_run(spark, data_dir, settings).submissions
    )


def account_typo_matches(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fuzzy-match Not Back accounts to delivered but unmatched accounts that differ by a single typo."""
    run = build_pricing_run(spark, data_dir, settings)
    return follow_up.find_typo_matches(run.submissions, run.read_amounts)


def not_back_reasons(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the reasons given for Not Back accounts, per utility."""
    return follow_up.rank_reasons(
        build_pricing_run(spark, data_dir, settings).account_status
    )


def rejection_reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct rejection reason with its assigned topic and that topic's frequency."""
    return rejections.assign_topics(
        rejections.count_rejection_reasons(Inputs(spark, data_dir)["account_responses"])
    )


def usage_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first response and usage file following each dated submission, and the turnaround in days."""
    inputs = Inputs(spark, data_dir)
    reads = load_normalized_feed(inputs, "usage_reads")
    responses = load_normalized_feed(inputs, "account_responses")
    return follow_up.compute_turnaround(load_all_submissions(inputs), reads, responses)


def backlog_by_day(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count received, fulfilled and open submissions for each day of a utility's lookback window."""
    run = build_pricing_run(spark, data_dir, settings)
    days = run.lookback.days().selectExpr("utility", "file_date AS on_date")
    return follow_up.compute_backlog(
        load_all_submissions(run.inputs),
        load_normalized_feed(run.inputs, "usage_reads"),
        days,
    )
