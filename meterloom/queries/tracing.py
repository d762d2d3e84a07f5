"""Queries that expose individual pipeline steps, for tracing how a report value was derived."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.analytics import sheet_review
from meterloom.functions import dates
from meterloom.functions.amounts import first_finite
from meterloom.functions.text import strip_space, tidy_rfp_name
from meterloom.keys import (
    ACCOUNT_KEY,
    ACCOUNT_MONTH_KEY,
    JOINED_READ_KEY,
    READING_ORDER,
    RFP_KEY,
)
from meterloom.operators.decisions import parse_report_listing, with_report_paths
from meterloom.operators.profiles import with_profile
from meterloom.operators.proration import get_dated_reads, split_by_month
from meterloom.operators.submissions import select_account_rows
from meterloom.operators.usage import ldc_or_default, with_usage
from meterloom.queries.common import DEFAULT_SETTINGS, build_pricing_run
from meterloom.settings import RunSettings
from meterloom.sources.inputs import FEED_TABLES, Inputs
from meterloom.toolkit.ordering import number_rows


def utility_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each utility's rows in the three inputs and join its profile settings, which are null if it has no profile."""
    inputs = Inputs(spark, data_dir)
    sources = [
        inputs[name].select("utility", F.lit(name).alias("source"))
        for name in ("submissions", *FEED_TABLES)
    ]
    counts = (
        reduce(DataFrame.unionByName, sources)
        .groupBy("utility", "source")
        .agg(F.count("*").alias("n_rows"))
    )
    return with_profile(
        counts,
        inputs["utility_profiles"],
        "acct_len",
        "ldc_code",
        "read_type",
        how="left",
    )


def submission_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submission rows that have an account, with the raw values of the four columns that a run uses."""
    return select_account_rows(Inputs(spark, data_dir)["submissions"])


def sanitize_rfp_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw RFP name to the sanitized name used in reports, exposing name collisions."""
    named_rows = select_account_rows(Inputs(spark, data_dir)["submissions"]).filter(
        "rfp_name IS NOT NULL"
    )
    name_counts = named_rows.groupBy(
        "utility", F.col("rfp_name").alias("typed_name")
    ).agg(F.count("*").alias("n_rows"))
    return name_counts.withColumn("rfp_name", tidy_rfp_name("typed_name"))


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account, RFP and broker cells that contain hidden whitespace, with their stripped values."""
    account_rows = select_account_rows(Inputs(spark, data_dir)["submissions"])
    cells = account_rows.unpivot(
        ["utility", "row_no"], ["account", "rfp_name", "broker"], "field", "typed"
    )
    return cells.withColumn("stripped", strip_space("typed")).filter(
        "stripped != typed"
    )


def submission_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned submission with the source rows from which its date, RFP and broker were forward-filled."""
    inputs = Inputs(spark, data_dir)
    return sheet_review.trace_cell_sources(
        inputs["submissions"], inputs["utility_profiles"]
    )


def submission_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions with an unparseable date, and the forward-filled date that a run uses instead."""
    inputs = Inputs(spark, data_dir)
    return sheet_review.find_forward_filled_dates(
        inputs["submissions"], inputs["utility_profiles"]
    )


def submission_warnings(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find sheet cells that silently corrupt a run's results, such as dropped RFP headings and future dates."""
    inputs = Inputs(spark, data_dir)
    return sheet_review.find_sheet_warnings(
        inputs["submissions"], inputs["utility_profiles"], settings
    )


def usage_column_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and sum usage per usage file and the ``header`` that supplied the amount (null if none did)."""
    reads = with_usage(Inputs(spark, data_dir)["usage_reads"])
    has_projected_usage = first_finite("projected_usage").isNotNull()
    header = (
        F.when(has_projected_usage, "ProjectedUsage")
        .when(F.isnotnull("usage"), "TotalUsage")
        .alias("header")
    )
    return reads.groupBy("utility", "path", header).agg(
        F.count("*").alias("n_rows"), F.sum("usage").alias("usage")
    )


def usage_default_ldc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage rows by utility and resolved LDC code, including how many fell back to the profile default."""
    inputs = Inputs(spark, data_dir)
    return (
        with_profile(inputs["usage_reads"], inputs["utility_profiles"], "ldc_code")
        .select(
            "utility", F.isnull("ldc").alias("defaulted"), ldc_or_default().alias("ldc")
        )
        .groupBy("utility", "ldc")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("defaulted").alias("defaulted_rows"),
        )
    )


def valid_periods(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the joined reads eligible for proration, with both dates parsed as the utility reported them."""
    periods = get_dated_reads(
        build_pricing_run(spark, data_dir, settings).usage_by_rfp, settings.date_forms
    )
    reported_date_exprs = [
        "start_date AS from_date",
        "date_add(end_date, read_type) AS to_date",
    ]
    return periods.selectExpr(
        *JOINED_READ_KEY, "rfp_name", "account", *reported_date_exprs, "usage"
    )


def period_month_explode(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Explode each distinct read into one row per calendar month it overlaps, with its first and last day in that month."""
    read_months = split_by_month(
        get_dated_reads(
            build_pricing_run(spark, data_dir, settings).reads, settings.date_forms
        )
    )
    date_range_exprs = ["attr_start AS first_day", "least(end_date, attr) AS last_day"]
    return read_months.selectExpr(
        "utility", "path", "row_no", "account", "attr", *date_range_exprs
    )


def month_boundaries(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each utility's billing cycles: read counts by start date, with the previous and current month-ends."""
    reads = get_dated_reads(
        build_pricing_run(spark, data_dir, settings).read_amounts, settings.date_forms
    )
    start_date_counts = reads.groupBy("utility", "start_date").agg(
        F.count("*").alias("n_reads")
    )
    month_end_cols = {
        "previous_month_end": dates.previous_month_end("start_date"),
        "month_end": F.last_day("start_date"),
    }
    return start_date_counts.withColumns(month_end_cols)


def month_lengths(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account-month's day count, actual length (for the completeness check) and standard length (for scaling)."""
    return build_pricing_run(spark, data_dir, settings).monthly_usage.select(
        *ACCOUNT_MONTH_KEY,
        "attr_days_sum",
        dates.days_in_month("attr").alias("month_days"),
        dates.standard_month_length(F.month("attr")).alias("standard_days"),
    )


def account_status_reasons(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """For each account with responses, return the first one, which its report shows, and whether the last one differs."""
    run = build_pricing_run(spark, data_dir, settings)
    response = F.struct(
        *READING_ORDER, F.struct("description", "reason").alias("answer")
    )
    first_last_df = run.responses.groupBy(*ACCOUNT_KEY).agg(
        F.min(response).alias("shown"), F.max(response).alias("last")
    )
    is_superseded = F.expr("shown.answer != last.answer AS superseded")
    return run.accounts.join(first_last_df, ACCOUNT_KEY).select(
        *ACCOUNT_KEY, "status", "shown.path", "shown.answer.*", is_superseded
    )


def report_row_order(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each account's row number in its RFP's status sheet, which follows the order of the submission sheet."""
    accounts = build_pricing_run(spark, data_dir, settings).accounts.filter(
        "rfp_name IS NOT NULL"
    )
    return number_rows(
        accounts.select(*RFP_KEY, "account", "row_no", "status"),
        RFP_KEY,
        ["row_no"],
        "sheet_row",
    )


def report_file_name(
    spark: SparkSession, data_dir: str, settings: RunSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each recent RFP's report path for its current number of missing accounts, whether or not a report is due."""
    run = build_pricing_run(spark, data_dir, settings)
    return with_report_paths(run.rfps, run.profiles, settings.quarter).select(
        *RFP_KEY, "not_back", "report_path"
    )


def quarter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each utility's issued reports by the quarter they are filed under and the quarter they were last modified in."""
    inputs = Inputs(spark, data_dir)
    modified_quarter = dates.quarter_label(dates.utc_day("modified_at")).alias(
        "saved_in"
    )
    reports = parse_report_listing(
        inputs["published_reports"], inputs["utility_profiles"]
    )
    return reports.groupBy("utility", "quarter", modified_quarter).agg(
        F.count("*").alias("n_reports")
    )
