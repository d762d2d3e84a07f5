"""Queries for the cleaned usage history, and the audits and statistics derived from it.

Queries that accept ``store`` can read the history that ``usage_store_merge`` maintains under that root
instead of cleaning all raw rows again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.analytics import data_quality, feed_statistics, load
from meterloom.functions.dates import SERIAL_FORMAT, utc_midnight
from meterloom.keys import METER_READ_KEY
from meterloom.operators import history
from meterloom.queries.common import (
    DEFAULT_SETTINGS,
    load_clean_history,
    load_monthly_history,
    load_normalized_feed,
    output_folder,
    build_pricing_run,
    get_usage_account_grouping,
)
from meterloom.settings import RunSettings
from meterloom.sinks.tables import Table
from meterloom.sinks.usage_store import UsageStore
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.staging import run_concurrently, stage, temporary_staging

DEFAULT_BATCH_STARTS = (date(2024, 3, 1), date(2024, 4, 1))
DEFAULT_REPLAY_FORMATS = ("M/d/yy", "M/d/yyyy H:mm", SERIAL_FORMAT)


def usage_history(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return all delivered reads, deduplicated by meter and period, keeping the latest amount.

    Invalid rows are written to the ``quarantine`` table with their rejection cause.
    """
    inputs = Inputs(spark, data_dir)
    _write_quarantine(inputs, output_root)
    return load_clean_history(inputs).select(*METER_READ_KEY, "usage", "file_date")


def monthly_history(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Write and return each account's usage per calendar month, without double counting."""
    monthly_df = load_monthly_history(Inputs(spark, data_dir), store)
    return Table(spark, f"{output_folder(spark, output_root)}/monthly_history").replace(
        monthly_df
    )


def usage_store_merge(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    batch_starts: Sequence[date] = DEFAULT_BATCH_STARTS,
    batches: Sequence[int] = (1, 2, 3, 2),
) -> DataFrame:
    """Upsert delivered reads into the usage store batch by batch, and return the stored history.

    Batch 1 contains the rows received before the first date in ``batch_starts``, and each of those dates
    starts the next batch. ``batches`` sets the merge order; the default ends by replaying a batch.
    """
    inputs = Inputs(spark, data_dir)
    usage_store = UsageStore(
        spark, output_folder(spark, output_root), inputs["utility_profiles"]
    )
    bounds = [utc_midnight(day) for day in (date.min, *batch_starts, date.max)]
    for batch_id in batches:
        in_batch = (F.col("received_at") >= bounds[batch_id - 1]) & (
            F.col("received_at") < bounds[batch_id]
        )
        with temporary_staging(spark):
            usage_store.merge(inputs["usage_reads"].filter(in_batch), batch_id)
    return usage_store.history.read().select(
        *METER_READ_KEY, "usage", "file_date", "first_batch", "stored_batch"
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    date_forms: Sequence[str] = DEFAULT_REPLAY_FORMATS,
) -> DataFrame:
    """Retry rows with unparseable dates using the extra formats in ``date_forms``, and return each row's outcome.

    Overwrites the tables ``usage_history`` and ``monthly_history`` (now including the recovered reads),
    ``quarantine`` (the rows that are still invalid) and ``replay_outcomes``.
    """
    inputs = Inputs(spark, data_dir)
    root = output_folder(spark, output_root)
    reads = inputs["usage_reads"]
    profiles = inputs["utility_profiles"]

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return Table(spark, f"{root}/{name}").replace(df)

    with temporary_staging(spark):
        by_account = get_usage_account_grouping(inputs)
        latest = by_account.apply(
            history.latest_versions,
            history.get_valid_reads(reads, profiles, date_forms),
        )
        rejected = history.get_rejected_reads(reads, profiles)
        latest, rejected = run_concurrently(
            spark,
            [
                lambda: write_table("usage_history", latest),
                lambda: stage(rejected, "faulty"),
            ],
        )
        outcomes = history.replay_outcomes(
            rejected.filter("cause = 'bad_date'"), latest, profiles, date_forms
        )
        write_tasks = [
            lambda: write_table("replay_outcomes", outcomes),
            lambda: write_table(
                "monthly_history", by_account.apply(history.monthly_history, latest)
            ),
            lambda: write_table(
                "quarantine",
                history.get_rejected_reads(
                    rejected.drop("cause"), profiles, date_forms
                ),
            ),
        ]
        return run_concurrently(spark, write_tasks)[0]


def usage_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reads that a utility redelivered with a different amount."""
    inputs = Inputs(spark, data_dir)
    return data_quality.find_restated_reads(
        history.get_valid_reads(inputs["usage_reads"], inputs["utility_profiles"])
    )


def usage_inflation_audit(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    store: str | None = None,
) -> DataFrame:
    """Measure how much resubmissions, reformatted duplicates and corrections inflate each account's reported usage."""
    run = build_pricing_run(spark, data_dir, settings)
    return data_quality.compute_usage_inflation(
        run.monthly_usage, load_monthly_history(run.inputs, store), run.submissions
    )


def feed_quality_by_file(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Count the invalid rows in each loaded usage file by cause, and write those rows to the ``quarantine`` table."""
    inputs = Inputs(spark, data_dir)
    return data_quality.count_errors_by_file(
        inputs["usage_reads"], _write_quarantine(inputs, output_root)
    )


def coverage_spans(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each account's contiguous spans of history, and the gaps that must be requested again."""
    return history.coverage_spans(load_clean_history(Inputs(spark, data_dir), store))


def complete_month_audit(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Measure how often the day-count check accepts a month with a gap or rejects a fully covered one."""
    return data_quality.compute_day_count_errors(
        load_monthly_history(Inputs(spark, data_dir), store)
    )


def read_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each utility's configured end-date convention against its actual billing period boundaries."""
    inputs = Inputs(spark, data_dir)
    profiles = inputs["utility_profiles"]
    return data_quality.check_read_types(
        history.get_valid_reads(inputs["usage_reads"], profiles), profiles
    )


def usage_spikes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compare each meter's maximum daily rate with its median to detect misread amounts."""
    return data_quality.compute_usage_spikes(
        load_clean_history(Inputs(spark, data_dir), store)
    )


def utility_daily_load(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each utility's daily load curve, with read and account counts per day."""
    return load.compute_daily_load(load_clean_history(Inputs(spark, data_dir), store))


def trailing_year_usage(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each account's rolling twelve-month usage, with a year-over-year comparison for each month."""
    return load.compute_trailing_year_usage(
        load_monthly_history(Inputs(spark, data_dir), store)
    )


def approx_accounts_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts with usage, by utility and week and in total."""
    return feed_statistics.estimate_delivered_accounts(
        load_normalized_feed(Inputs(spark, data_dir), "usage_reads")
    )


def approx_daily_use_quantiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Estimate daily usage percentiles by utility and month of the year, for sizing accounts."""
    return feed_statistics.estimate_daily_usage_quantiles(
        load_clean_history(Inputs(spark, data_dir), store)
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: summary accounts with at least 0.2% of all usage rows, which bloat any report they are in."""
    return feed_statistics.find_heavy_hitter_accounts(
        load_normalized_feed(Inputs(spark, data_dir), "usage_reads")
    )


def _write_quarantine(inputs: Inputs, output_root: str | None) -> DataFrame:
    rejected = history.get_rejected_reads(
        inputs["usage_reads"], inputs["utility_profiles"]
    )
    return Table(
        inputs.spark, f"{output_folder(inputs.spark, output_root)}/quarantine"
    ).replace(rejected)
