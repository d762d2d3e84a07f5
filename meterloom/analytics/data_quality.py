"""Data quality checks on utility feeds, to catch bad amounts and date conventions before pricing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import safe_divide, total
from meterloom.keys import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    DELIVERY_ORDER,
    METER_KEY,
    METER_READ_KEY,
)
from meterloom.operators.history import REJECTION_RULES
from meterloom.operators.proration import with_daily_rate
from meterloom.operators.submissions import get_usage_attribution
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import exact_median
from meterloom.toolkit.staging import stage


def count_errors_by_file(reads: DataFrame, rejected_reads: DataFrame) -> DataFrame:
    """Count distinct rows, rejected rows by cause and reloaded rows per utility and file.

    ``rejected_reads`` comes from ``get_rejected_reads``, so rows are not validated again. Distinct row
    numbers are counted with 64-bit bitmaps, so up to 64 rows are shuffled as one.
    """
    file_key = ["utility", "path"]
    row_counts = (
        reads.groupBy(*file_key, F.shiftright("row_no", 6))
        .agg(
            F.expr("bit_count(bit_or(shiftleft(1L, int(row_no & 63)))) AS rows"),
            F.count("*").alias("loaded"),
        )
        .groupBy(*file_key)
        .agg(
            F.sum("rows").alias("n_rows"), F.expr("sum(loaded - rows) AS reloaded_rows")
        )
    )
    errors = rejected_reads.groupBy(*file_key).agg(
        *[F.count_if(F.col("cause") == cause).alias(cause) for cause in REJECTION_RULES]
    )
    return (
        row_counts.join(errors, file_key, "left")
        .fillna(0)
        .withColumn("usable", F.expr(" - ".join(["n_rows", *REJECTION_RULES])))
    )


def find_restated_reads(valid_reads: DataFrame) -> DataFrame:
    """Return reads delivered with more than one amount, with their first and last versions.

    Restatements are rare, so a cheap aggregation finds their keys and the expensive one runs only on those.
    """
    flagged = valid_reads.groupBy(*METER_READ_KEY).agg(
        F.expr("min(usage) < max(usage) AS restated")
    )
    restated_keys = stage(flagged.filter("restated").drop("restated"), "restated-reads")
    version = F.struct(*DELIVERY_ORDER, "usage")
    first, last = F.min(version), F.max(version)
    return (
        join_skewed(valid_reads, restated_keys, METER_READ_KEY, "left_semi")
        .groupBy(*METER_READ_KEY)
        .agg(
            F.count_distinct("usage").alias("n_amounts"),
            F.count_distinct("path").alias("n_files"),
            first["usage"].alias("first_usage"),
            last["usage"].alias("last_usage"),
            first["file_date"].alias("first_file_date"),
            last["file_date"].alias("last_file_date"),
        )
    )


def compute_usage_inflation(
    reported_months: DataFrame, clean_months: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Compare each account's reported usage with the clean history for the same months."""
    clean_use = clean_months.select(
        *ACCOUNT_MONTH_KEY, F.col("prorated_use").alias("clean_use")
    )
    reported_use = reported_months.select(
        *ACCOUNT_MONTH_KEY, "prorated_use", F.lit(True).alias("is_reported")
    )
    # Months per account are bounded, so union and shuffle once by account. A join would partition by month too.
    totals = (
        reported_use.unionByName(clean_use, allowMissingColumns=True)
        .repartition(*ACCOUNT_KEY)
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("prorated_use", "clean_use", "is_reported")
            )
        )
        .filter("is_reported")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.sum("prorated_use").alias("reported_use"),
            total("clean_use").alias("clean_use"),
        )
    )
    accounts = get_usage_attribution(submissions).join(totals, ACCOUNT_KEY)
    return accounts.withColumn("inflation", safe_divide("reported_use", "clean_use"))


def compute_day_count_errors(account_months: DataFrame) -> DataFrame:
    """Count, per utility and month, how often the read-day check disagrees with actual full-month coverage."""
    is_covered = F.expr("covered_days = month_days")
    passes_check = F.expr("read_days = month_days")
    return account_months.groupBy("utility", "attr").agg(
        F.count("*").alias("n_accounts"),
        F.count_if(is_covered & passes_check).alias("sound"),
        F.count_if(is_covered & ~passes_check).alias("overlapped"),
        F.count_if(~is_covered & passes_check).alias("hidden_gap"),
        F.count_if(~is_covered & ~passes_check).alias("incomplete"),
        total(F.when(is_covered & ~passes_check, F.col("prorated_use"))).alias(
            "overlapped_use"
        ),
    )


def check_read_types(valid_reads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Suggest a ``read_type`` per utility from the gaps and overlaps between each meter's consecutive periods.

    Reads may contain duplicates, so they are first reduced to distinct end dates per meter and start date.
    This bounds both the sets and the window partitions by the number of calendar days. Reads with the same
    start date are paired with each other; such a pair is a one-day overlap only if the shorter read lasts
    one day.
    """
    end_dates = valid_reads.groupBy(*METER_KEY, "start_date").agg(
        F.collect_set("end_date").alias("ends")
    )
    periods = end_dates.selectExpr(
        *METER_KEY,
        "start_date",
        "size(ends) AS n_reads",
        "array_min(ends) AS first_end",
        "array_max(ends) AS last_end"
    )
    previous_end = F.lag("last_end").over(
        Window.partitionBy(*METER_KEY).orderBy("start_date")
    )
    pair_counts = (
        periods.withColumn("step", F.datediff("start_date", previous_end))
        .groupBy("utility")
        .agg(
            F.expr("count(step) + sum(n_reads - 1) AS n_pairs"),
            F.expr("count_if(step = 1) AS abutting"),
            F.expr(
                "count_if(step = 0) + count_if(n_reads > 1 AND first_end = start_date) AS one_day_overlaps"
            ),
            F.expr("count_if(step = 2) AS one_day_gaps"),
        )
    )
    correction = F.expr(
        "int(2 * one_day_overlaps > n_pairs) - int(2 * one_day_gaps > n_pairs)"
    )
    utilities = (
        profiles.select("utility", "read_type")
        .join(pair_counts, "utility", "left")
        .fillna(0)
    )
    return utilities.withColumn("suggested_read_type", F.col("read_type") + correction)


def compute_usage_spikes(history: DataFrame) -> DataFrame:
    """Compare each meter's peak daily rate with its exact median daily rate."""
    rates = stage(
        with_daily_rate(history).select(*METER_KEY, "start_date", "daily_use"),
        "daily-rates",
    )
    peak_aggs = [
        F.count("*").alias("n_reads"),
        F.max("daily_use").alias("peak_daily"),
        F.expr("min_by(start_date, struct(-daily_use, start_date)) AS peak_start"),
    ]
    meter_stats = exact_median(
        rates, METER_KEY, "daily_use", "median_daily", *peak_aggs
    )
    spike_ratio = safe_divide("peak_daily", "median_daily").alias("spike_ratio")
    return meter_stats.select(
        *METER_KEY, "n_reads", "median_daily", "peak_daily", "peak_start", spike_ratio
    )
