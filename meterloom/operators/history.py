"""Build the clean usage history: all delivered reads, deduplicated by meter and billing period.

A pricing run double-counts reads that are redelivered with different formatting or a corrected amount.
This module deduplicates after normalization and keeps the latest delivery, so its output is the basis for
audits, load curves and models.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.dates import day_bitmask, days_spanned, days_in_month
from meterloom.functions.text import account_key
from meterloom.keys import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    DELIVERY_ORDER,
    METER_READ_KEY,
)
from meterloom.operators.profiles import with_profile
from meterloom.operators.proration import prorate, with_period
from meterloom.operators.usage import with_usage
from meterloom.toolkit.ordering import last_by

# Maps each rejection cause to its SQL condition. Order matters: the first matching cause is reported.
REJECTION_RULES = {
    "unknown_utility": "acct_len IS NULL",
    "no_account": "account IS NULL",
    "bad_date": "start_date IS NULL OR end_date IS NULL",
    "no_days": "end_date < start_date",
    "no_usage": "usage IS NULL",
}


def validate_reads(
    reads: DataFrame, profiles: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Add the usage, billing period and rejection ``cause`` to each raw row. ``cause`` is null for valid rows."""
    cause = F.coalesce(
        *[
            F.when(F.expr(condition), name)
            for name, condition in REJECTION_RULES.items()
        ]
    )
    enriched_reads = with_profile(
        with_usage(reads), profiles, "acct_len", "read_type", how="left"
    )
    return with_period(enriched_reads, date_forms).withColumn("cause", cause)


def get_valid_reads(
    reads: DataFrame, profiles: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows, keyed by account, meter and period. Duplicates are not removed."""
    key_columns = {
        "account": account_key("account", "acct_len"),
        "meter_no": F.coalesce("meter_no", F.lit("")),
    }
    valid_reads = (
        validate_reads(reads, profiles, date_forms)
        .filter("cause IS NULL")
        .withColumns(key_columns)
    )
    return valid_reads.select(*METER_READ_KEY, "usage", *DELIVERY_ORDER)


def get_rejected_reads(
    reads: DataFrame, profiles: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct invalid rows in their raw form, with the rejection ``cause``."""
    rejected_reads = validate_reads(reads, profiles, date_forms).filter(
        "cause IS NOT NULL"
    )
    return rejected_reads.select(*reads.columns, "cause").distinct()


def replay_outcomes(
    bad_date_reads: DataFrame,
    history: DataFrame,
    profiles: DataFrame,
    date_forms: Sequence[str],
) -> DataFrame:
    """Revalidate raw rows with unparseable dates, also accepting the formats in ``date_forms``.

    ``outcome`` is the rejection cause if the row is still invalid, ``recovered`` if the row is in the updated
    ``history``, and ``superseded`` otherwise.
    """
    lineage_columns = ["utility", "path", "row_no"]
    # Encode the history's row numbers as bitmasks, so each path is shuffled only once per block of 64 rows.
    block = F.shiftright("row_no", 6)
    row_bit = F.expr("shiftleft(1L, int(row_no & 63))")
    history_bitmasks = history.groupBy("utility", "path", block.alias("block")).agg(
        F.bit_or(row_bit).alias("kept_rows")
    )
    recovered_label = F.when(F.col("kept_rows").bitwiseAND(row_bit) != 0, "recovered")
    return (
        validate_reads(bad_date_reads, profiles, date_forms)
        .withColumn("block", block)
        .join(history_bitmasks, ["utility", "path", "block"], "left")
        .withColumn("account", account_key("account", "acct_len"))
        .withColumn(
            "outcome", F.coalesce("cause", recovered_label, F.lit("superseded"))
        )
        .select(
            *lineage_columns, "account", "start_date", "end_date", "usage", "outcome"
        )
    )


def latest_versions(usable: DataFrame) -> DataFrame:
    """Deduplicate valid reads, keeping the most recently delivered version of each."""
    return last_by(usable, METER_READ_KEY, DELIVERY_ORDER, "usage")


def monthly_history(history: DataFrame) -> DataFrame:
    """Aggregate usage by account and calendar month, across all meters.

    ``read_days`` counts a day once for each read that covers it, while ``covered_days`` counts distinct days.
    """
    return (
        prorate(history)
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            F.sum("prorated_use").alias("prorated_use"),
            F.sum("attr_days").alias("read_days"),
            F.bit_count(F.bit_or(day_bitmask("attr_start", "attr_days"))).alias(
                "covered_days"
            ),
        )
        .withColumn("month_days", days_in_month("attr"))
    )


def filter_fully_covered_months(months: DataFrame) -> DataFrame:
    """Filter ``monthly_history`` output to the months in which every day is covered by at least one read."""
    return months.filter("covered_days = month_days")


def coverage_spans(history: DataFrame) -> DataFrame:
    """Merge each account's overlapping and adjacent periods into contiguous spans, with the gap before each.

    Periods are pre-aggregated by start date, so the size of an account's window partition is bounded by the
    number of calendar days, regardless of how many meters it has.
    """
    periods_by_start = history.groupBy(*ACCOUNT_KEY, "start_date").agg(
        F.max("end_date").alias("end_date"), F.count("*").alias("n_reads")
    )
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("start_date")
    covered_until = F.max("end_date").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_days = F.when(F.col("uncovered") > 0, F.col("uncovered"))
    return (
        periods_by_start.withColumn(
            "uncovered", F.datediff("start_date", covered_until) - 1
        )
        .withColumn("span_no", F.count(gap_days).over(account_window))
        .groupBy(*ACCOUNT_KEY, "span_no")
        .agg(
            F.min("start_date").alias("span_start"),
            F.max("end_date").alias("span_end"),
            days_spanned(F.min("start_date"), F.max("end_date")).alias("span_days"),
            F.sum("n_reads").alias("n_reads"),
            F.max(gap_days).alias("gap_days"),
        )
        .drop("span_no")
    )
