"""Control totals that reconcile the feed with the reports, accounting for all delivered rows and usage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.amounts import total
from meterloom.functions.dates import days_in_month
from meterloom.keys import ACCOUNT_KEY
from meterloom.operators.lookback import Lookback
from meterloom.operators.profiles import with_profile
from meterloom.operators.proration import period_rejection_cause, with_period
from meterloom.operators.submissions import get_usage_attribution
from meterloom.operators.summaries import monthly_usage
from meterloom.operators.usage import RAW_READ_COLUMNS, keyed_reads, with_usage
from meterloom.toolkit.joins import join_small, join_skewed
from meterloom.toolkit.staging import stage

_TOTAL_COLUMNS = ("n_rows", "delivered_use", "reported_use", "complete_use")


def compute_control_totals(
    reads: DataFrame, submissions: DataFrame, profiles: DataFrame, lookback: Lookback
) -> DataFrame:
    """Aggregate row counts, delivered usage and reported usage of the raw ``reads`` by utility and outcome.

    The outcome (``fate``) is the first match among ``unknown_utility``, ``outside_window``, ``duplicate``,
    ``no_rfp``, ``bad_date``, ``no_days`` and ``prorated``. ``reported_use`` is the contribution to the monthly
    history, which counts a row once per submission, and ``complete_use`` is the contribution to complete months.
    """
    date_formats = lookback.settings.date_forms
    read_counts = stage(
        _count_duplicate_reads(reads, profiles, lookback), "counted-reads"
    )
    in_window = read_counts.filter("fate IS NULL")
    duplicates = in_window.filter("n_rows > 1").selectExpr(
        "utility",
        "'duplicate' AS fate",
        "usage * (n_rows - 1) AS delivered_use",
        "n_rows - 1 AS n_rows",
    )

    distinct_reads = keyed_reads(in_window.select(*RAW_READ_COLUMNS), profiles)
    attributed = with_period(
        join_skewed(
            distinct_reads, get_usage_attribution(submissions), ACCOUNT_KEY, "left"
        ),
        date_formats,
    )
    outcome = F.coalesce(
        F.when(F.isnull("rfp_name"), "no_rfp"),
        period_rejection_cause(),
        F.lit("prorated"),
    )
    classified = attributed.withColumns(
        {"fate": outcome, "n_rows": F.lit(1), "delivered_use": F.col("usage")}
    )

    is_complete = F.col("attr_days_sum") == days_in_month("attr")
    reported = monthly_usage(distinct_reads, submissions, date_formats).select(
        "utility",
        F.lit("prorated").alias("fate"),
        F.col("prorated_use").alias("reported_use"),
        F.when(is_complete, F.col("prorated_use")).alias("complete_use"),
    )
    dfs = [read_counts.filter("fate IS NOT NULL"), duplicates, classified, reported]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy("utility", "fate").agg(
        *[total(name).alias(name) for name in _TOTAL_COLUMNS]
    )


def _count_duplicate_reads(
    reads: DataFrame, profiles: DataFrame, lookback: Lookback
) -> DataFrame:
    """Count rows in a single scan: per distinct read inside the window, and per utility and ``fate`` otherwise."""
    profiled = with_profile(with_usage(reads), profiles, "acct_len", how="left")
    windowed = join_small(
        profiled, lookback.windows(), ["utility"], "first_day", "last_day", how="left"
    )
    outcome = (
        F.when(F.isnull("acct_len"), "unknown_utility")
        .when(F.col("file_date").between(F.col("first_day"), F.col("last_day")), None)
        .otherwise("outside_window")
    )
    read_cols = [
        F.when(F.isnull("fate"), F.col(name)).alias(name)
        for name in RAW_READ_COLUMNS
        if name != "utility"
    ]
    grouped = windowed.withColumn("fate", outcome).groupBy(
        "utility", "fate", *read_cols
    )
    return grouped.agg(
        F.count("*").alias("n_rows"), F.sum("usage").alias("delivered_use")
    )
