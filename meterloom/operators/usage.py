"""Normalize, deduplicate and join the usage feed (EDI 867) for a pricing run."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.amounts import first_finite
from meterloom.functions.text import account_key
from meterloom.keys import ACCOUNT_KEY, READING_ORDER
from meterloom.operators.profiles import key_feed_accounts, with_profile
from meterloom.toolkit.joins import hot_keys, salted_join
from meterloom.toolkit.ordering import first_by_window

# Deduplication key for reads, compared on the raw values as delivered.
RAW_READ_COLUMNS = ["utility", "account", "from_date", "to_date", "usage"]
READ_DETAIL_COLUMNS = ["ldc", "meter_no", "rate_class", "remark"]
# Optional array column holding the values of a utility's additional columns, passed through with each read.
EXTRA_CELLS_COLUMN = "further_cells"
# Preserves the raw account value once ``account`` has been replaced by its normalized key.
RAW_ACCOUNT_COLUMN = "account_spelling"


def with_usage(reads: DataFrame) -> DataFrame:
    """Add ``usage`` from ``projected_usage`` or ``total_usage``, whichever the source file provided."""
    return reads.withColumn("usage", first_finite("projected_usage", "total_usage"))


def ldc_or_default() -> Column:
    """Return the LDC code from the source file, falling back to the profile's ``ldc_code``."""
    return F.coalesce("ldc", F.col("ldc_code").cast("string"))


def keyed_reads(reads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalize account keys and add the utility's ``read_type``, which proration requires."""
    enriched_reads = with_profile(reads, profiles, "acct_len", "read_type")
    return enriched_reads.withColumn(
        "account", account_key("account", "acct_len")
    ).drop("acct_len")


def with_raw_account(reads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalize account keys, preserving the raw value in ``RAW_ACCOUNT_COLUMN``.

    This allows rows to be partitioned by account key before they are deduplicated on raw values.
    """
    if RAW_ACCOUNT_COLUMN in reads.columns:
        return reads
    return key_feed_accounts(
        reads.withColumn(RAW_ACCOUNT_COLUMN, F.col("account")), profiles
    )


def distinct_reads(reads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the account key, raw date strings, usage and ``read_type`` of each distinct read.

    This is sufficient for sums and counts, and shuffles far less data than ``first_deliveries``.
    """
    deduplicated = (
        with_usage(with_raw_account(reads, profiles))
        .select(*RAW_READ_COLUMNS, RAW_ACCOUNT_COLUMN)
        .distinct()
    )
    return with_profile(deduplicated.drop(RAW_ACCOUNT_COLUMN), profiles, "read_type")


def first_deliveries(reads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows of ``distinct_reads`` with the source position and details of each read's first delivery.

    Deduplication uses unpadded accounts and unparsed dates, so a read that is redelivered with different
    formatting or a corrected amount appears twice. ``operators.history`` does not have this limitation.
    """
    detail_columns = (
        [*READ_DETAIL_COLUMNS, EXTRA_CELLS_COLUMN]
        if EXTRA_CELLS_COLUMN in reads.columns
        else READ_DETAIL_COLUMNS
    )
    keyed_reads = with_usage(with_raw_account(reads, profiles))
    deduplicated = first_by_window(
        keyed_reads,
        [*RAW_READ_COLUMNS, RAW_ACCOUNT_COLUMN],
        READING_ORDER,
        *detail_columns
    )
    enriched_reads = with_profile(deduplicated, profiles, "ldc_code", "read_type")
    return enriched_reads.withColumn("ldc", ldc_or_default()).drop(
        RAW_ACCOUNT_COLUMN, "ldc_code"
    )


def join_reads_to_rfps(
    reads: DataFrame,
    submissions: DataFrame,
    account_counts: DataFrame,
    join_fn: Callable[..., DataFrame] = salted_join,
) -> DataFrame:
    """Join each read to every submission of its account under a named RFP.

    ``account_counts`` provides each account's ``n_reads`` and ``n_submissions``, which may be overestimates.
    Accounts with high join fan-out are salted, whether it comes from thousands of meters or of submissions.
    For staged reads, ``join_fn`` can be another join from ``toolkit.joins`` that avoids shuffling most of them.
    """
    hot_accounts = hot_keys(account_counts, ACCOUNT_KEY, "n_reads", "n_submissions")
    rfp_submissions = submissions.filter("rfp_name IS NOT NULL").select(
        *ACCOUNT_KEY, F.col("row_no").alias("submission_row"), "rfp_name", "broker"
    )
    return join_fn(
        reads, rfp_submissions, ACCOUNT_KEY, hot_accounts, spread_by=["path", "row_no"]
    )


def count_rows_per_account(reads: DataFrame, submissions: DataFrame) -> DataFrame:
    """Compute ``n_reads`` and ``n_submissions`` per normalized account key in a single shuffle."""
    combined = reads.selectExpr(*ACCOUNT_KEY, "true AS is_read").union(
        submissions.selectExpr(*ACCOUNT_KEY, "false")
    )
    return combined.groupBy(*ACCOUNT_KEY).agg(
        F.expr("count_if(is_read) AS n_reads"),
        F.expr("count_if(NOT is_read) AS n_submissions"),
    )


def count_reads_per_account(reads: DataFrame) -> DataFrame:
    """Compute ``n_reads`` per normalized account key."""
    return reads.groupBy(*ACCOUNT_KEY).agg(F.count("*").alias("n_reads"))
