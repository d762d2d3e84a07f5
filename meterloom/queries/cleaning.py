"""Queries that clean raw rows into the submissions and reads used by a pricing run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.dates import parse_date
from meterloom.keys import ACCOUNT_KEY
from meterloom.operators.profiles import key_feed_accounts, key_typed_accounts
from meterloom.operators.submissions import (
    FORWARD_FILL_COLUMNS,
    get_first_submissions,
    list_rfps,
    compute_sheet_stats,
)
from meterloom.operators.usage import READ_DETAIL_COLUMNS
from meterloom.queries.common import (
    DEFAULT_SETTINGS,
    load_all_submissions,
    build_pricing_run,
)
from meterloom.settings import RunSettings
from meterloom.sources.inputs import FEED_TABLES, Inputs
from meterloom.toolkit.ordering import number_rows

_READ_COLUMNS = ["account", "from_date", "to_date", "usage", *READ_DETAIL_COLUMNS]


def account_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw account value in the three inputs, with its normalized join key and row count."""
    inputs = Inputs(spark, data_dir)
    crosswalks = []
    for source in ("submissions", *FEED_TABLES):
        raw_account_counts = (
            inputs[source].filter("account IS NOT NULL").groupBy(*ACCOUNT_KEY).count()
        )
        normalize_accounts = (
            key_feed_accounts if source in FEED_TABLES else key_typed_accounts
        )
        normalized_df = normalize_accounts(
            raw_account_counts.withColumn("raw_account", F.col("account")),
            inputs["utility_profiles"],
        )
        labelled_df = normalized_df.withColumn("source", F.lit(source))
        crosswalks.append(
            labelled_df.selectExpr(
                "utility", "source", "raw_account", "account", "count AS n_rows"
            )
        )
    return reduce(DataFrame.unionByName, crosswalks)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the submissions and usage feed, with its parsed date and row count."""
    inputs = Inputs(spark, data_dir)
    submission_dates = inputs["submissions"].unpivot(
        [], ["day_submitted"], "field", "raw_text"
    )
    billing_dates = inputs["usage_reads"].unpivot(
        [], ["from_date", "to_date"], "field", "raw_text"
    )
    date_counts = (
        submission_dates.unionByName(billing_dates)
        .filter("raw_text IS NOT NULL")
        .groupBy("field", "raw_text")
        .count()
    )
    return date_counts.select(
        "field",
        "raw_text",
        parse_date("raw_text").alias("parsed"),
        F.col("count").alias("n_rows"),
    )


def submissions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions with accounts and names normalized, and date, RFP and broker forward-filled."""
    return load_all_submissions(Inputs(spark, data_dir))


def latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each utility's latest submission date, which anchors its lookback window."""
    inputs = Inputs(spark, data_dir)
    return compute_sheet_stats(
        inputs["submissions"], inputs["utility_profiles"]
    ).select("utility", "latest_day")


def submission_lookback(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the cleaned submissions within the lookback window of their utility's latest submission."""
    return build_pricing_run(spark, data_dir, settings).submissions


def first_submission(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's first submission within the lookback window."""
    first_submissions = get_first_submissions(
        build_pricing_run(spark, data_dir, settings).submissions
    )
    return first_submissions.select(*ACCOUNT_KEY, "row_no", *FORWARD_FILL_COLUMNS)


def rfp_list(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the RFPs that a run covers, numbered in sheet order, without reading any feed."""
    rfps = list_rfps(build_pricing_run(spark, data_dir, settings).submissions)
    return number_rows(rfps, ["utility"], ["first_row"], "rfp_no")


def file_date_window(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the feed file dates that a run reads for each utility."""
    return build_pricing_run(spark, data_dir, settings).lookback.days()


def usage_dedup(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate the reads in the lookback window, keeping the first delivery of each.

    The result has a single usage column, an LDC code and a normalized account key.
    """
    reads = build_pricing_run(spark, data_dir, settings).reads
    return reads.select(
        "utility", "path", "row_no", "src_rank", "file_date", *_READ_COLUMNS
    )


def usage_by_rfp(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each read to every recent submission of its account, producing the reports' raw usage sheet."""
    reads = build_pricing_run(spark, data_dir, settings).usage_by_rfp
    return reads.select(
        "utility",
        "path",
        "row_no",
        "submission_row",
        *_READ_COLUMNS,
        "rfp_name",
        "broker"
    )
