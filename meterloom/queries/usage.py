"""Queries that prorate a run's reads into calendar months and summarize them."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.analytics.control_totals import compute_control_totals
from meterloom.keys import ACCOUNT_KEY, JOINED_READ_KEY, RFP_KEY
from meterloom.operators import summaries
from meterloom.operators.proration import (
    get_dated_reads,
    prorate,
    with_daily_rate,
    with_month_ends,
)
from meterloom.operators.usage import with_usage
from meterloom.queries.common import DEFAULT_SETTINGS, output_folder, build_pricing_run
from meterloom.settings import RunSettings
from meterloom.sinks.tables import Table
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.ordering import number_rows
from meterloom.toolkit.staging import run_concurrently, temporary_staging


def period_daily_rate(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Return the inclusive period, day count and daily rate of each joined read with parseable dates.

    Joined reads with an unparseable date are written to the ``undated_reads`` table.
    """
    run = build_pricing_run(spark, data_dir, settings)
    # Build this before entering temporary_staging: cleaning a large sheet stages a table that the result still reads.
    joined_reads = run.usage_by_rfp
    with temporary_staging(spark):
        undated_reads = run.unprorated_reads.filter("cause = 'bad_date'").drop("cause")
        Table(spark, f"{output_folder(spark, output_root)}/undated_reads").replace(
            undated_reads
        )
    return with_daily_rate(get_dated_reads(joined_reads, settings.date_forms)).select(
        *JOINED_READ_KEY,
        "account",
        "rfp_name",
        "usage",
        "start_date",
        "end_date",
        "mtr_days",
        "daily_use",
    )


def period_prorate(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Prorate each joined read across the calendar months it overlaps, in proportion to days."""
    prorated = prorate(
        get_dated_reads(
            build_pricing_run(spark, data_dir, settings).usage_by_rfp,
            settings.date_forms,
        )
    )
    attr_month = F.month("attr").alias("attr_month")
    return prorated.select(
        *JOINED_READ_KEY,
        "attr",
        "account",
        "rfp_name",
        attr_month,
        "attr_days",
        "prorated_use",
    )


def month_end_list(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each dated read with a comma-separated list of month-ends, from its start through the day after its end."""
    reads = with_month_ends(
        get_dated_reads(
            build_pricing_run(spark, data_dir, settings).reads, settings.date_forms
        )
    )
    month_ends_csv = F.array_join(F.col("month_ends").cast("array<string>"), ",").alias(
        "month_ends"
    )
    return reads.select(
        "utility",
        "path",
        "row_no",
        "account",
        month_ends_csv,
        F.size("month_ends").alias("n_months"),
    )


def monthly_usage(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each recently submitted account's usage per calendar month."""
    return build_pricing_run(spark, data_dir, settings).monthly_usage


def calendar_profile(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's typical year: usage per month of the year, aggregated across all years."""
    return build_pricing_run(spark, data_dir, settings).calendar_profile


def cal_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the typical year pivoted to one column per month, with each account's row number in its report."""
    run = build_pricing_run(spark, data_dir, settings)
    numbered = number_rows(
        run.cal_summary,
        RFP_KEY,
        ["account"],
        "sheet_row",
        largest_group=run.lookback.longest_sheet,
    )
    return numbered.select(
        *ACCOUNT_KEY, "rfp_name", "sheet_row", *summaries.MONTH_COLUMNS
    )


def tab_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each RFP's grid of accounts by month-end in long format, with one row per cell."""
    run = build_pricing_run(spark, data_dir, settings)
    return summaries.build_history_grid(run.monthly_usage, run.lookback.longest_sheet)


def rfp_active_months(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the month-ends for which each RFP has usage, with their 1-based column positions in its grid."""
    active_months = summaries.collect_active_months(
        build_pricing_run(spark, data_dir, settings).monthly_usage
    )
    return active_months.select(*RFP_KEY, F.posexplode("months")).selectExpr(
        *RFP_KEY, "col AS attr", "pos + 1 AS month_col"
    )


def ts_summary(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's monthly time series, limited to months with a complete day count."""
    return build_pricing_run(spark, data_dir, settings).ts_summary


def rfp_monthly_rollup(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum each RFP's usage per calendar month over its complete account-months."""
    return summaries.compute_rfp_monthly_totals(
        build_pricing_run(spark, data_dir, settings).ts_summary
    )


def usage_summaries(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = DEFAULT_SETTINGS,
    output_root: str | None = None,
) -> DataFrame:
    """Write the typical year (cal), monthly history (tab) and complete months (ts), and return their union.

    A rerun overwrites the three tables and ``unprorated_reads``, which holds the joined reads not allocated to any month.
    """
    root = output_folder(spark, output_root)
    run = build_pricing_run(spark, data_dir, settings)
    write_tasks = [
        lambda: _write_summaries(run.monthly_usage, root),
        lambda: Table(spark, f"{root}/unprorated_reads").replace(run.unprorated_reads),
    ]
    with temporary_staging(spark):
        return run_concurrently(spark, write_tasks)[0]


def prorate_own_reads(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    label: str = "rate_class",
    date_forms: Sequence[str] = (),
) -> DataFrame:
    """Summarize all rows of ``usage_reads`` as is, labelled by the ``label`` column and without joining submissions.

    Writes the three summaries as in ``usage_summaries``, and returns their union.
    """
    inputs = Inputs(spark, data_dir)
    reads = with_usage(inputs["usage_reads"]).withColumn("rfp_name", F.col(label))
    monthly_df = summaries.prorate_labelled_reads(
        reads, inputs["utility_profiles"], date_forms
    )
    return _write_summaries(
        monthly_df, output_folder(spark, output_root)
    ).withColumnRenamed("rfp_name", "label")


def run_control_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile all delivered rows and their usage, by the step that dropped them or the summaries that include them."""
    run = build_pricing_run(spark, data_dir, settings)
    return compute_control_totals(
        run.inputs["usage_reads"], run.submissions, run.profiles, run.lookback
    )


def _write_summaries(monthly_df: DataFrame, root: str) -> DataFrame:
    def write_summary(summary_name: str, df: DataFrame) -> DataFrame:
        return Table(monthly_df.sparkSession, f"{root}/{summary_name}_summary").replace(
            df
        )

    cal, tab, ts = summaries.Summaries.of(write_summary("tab", monthly_df))
    cal, ts = run_concurrently(
        monthly_df.sparkSession,
        [partial(write_summary, "cal", cal), partial(write_summary, "ts", ts)],
    )

    def to_long_format(
        summary_name: str, df: DataFrame, period_expr: str, amount_col: str
    ) -> DataFrame:
        key_exprs = [
            f"'{summary_name}' AS summary",
            *ACCOUNT_KEY,
            f"{period_expr} AS period",
        ]
        return df.selectExpr(
            *key_exprs, "rfp_name", "attr_days_sum", f"{amount_col} AS amount"
        )

    summary_dfs = [
        to_long_format("cal", cal, "lpad(string(attr_month), 2, '0')", "typical_use"),
        to_long_format("tab", tab, "string(attr)", "prorated_use"),
        to_long_format("ts", ts, "string(attr)", "prorated_use"),
    ]
    return reduce(DataFrame.unionByName, summary_dfs)
