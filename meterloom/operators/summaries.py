"""Compute the usage summaries for a report: monthly history, typical year and complete months."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.amounts import total
from meterloom.functions.dates import month_index, days_in_month, standard_month_length
from meterloom.keys import ACCOUNT_KEY, ACCOUNT_MONTH_KEY, RFP_KEY
from meterloom.operators.profiles import with_profile
from meterloom.operators.proration import get_dated_reads, prorate
from meterloom.operators.submissions import get_usage_attribution
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import number_rows
from meterloom.toolkit.staging import stage

MONTH_COLUMNS = [f"m{month:02d}" for month in range(1, 13)]

_LABELLED_READ_COLUMNS = [*ACCOUNT_KEY, "from_date", "to_date", "usage", "rfp_name"]


class Summaries(NamedTuple):
    """The typical year (``cal``), monthly history (``tab``) and complete months (``ts``) for one set of reads."""

    cal: DataFrame
    tab: DataFrame
    ts: DataFrame

    @classmethod
    def of(cls, monthly: DataFrame) -> "Summaries":
        """Derive all three summaries from the monthly history. Materialize it first, since each summary reads it."""
        return cls(pool_years(monthly), monthly, filter_complete_months(monthly))


def prorate_labelled_reads(
    reads: DataFrame, conventions: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly history from caller-supplied reads, without submissions.

    ``reads`` has ``utility``, ``account``, ``from_date``, ``to_date``, ``usage`` and an arbitrary label in
    ``rfp_name``. ``conventions`` has each utility's ``read_type``. Rows with an account are used as is, without
    deduplication. Each month gets the minimum label of the reads that overlap it. Pass the result to
    ``Summaries.of`` for the other summaries.
    """
    enriched_reads = with_profile(
        reads.filter("account IS NOT NULL").select(*_LABELLED_READ_COLUMNS),
        conventions,
        "read_type",
    )
    return (
        prorate(get_dated_reads(enriched_reads, date_forms))
        .groupBy(*ACCOUNT_MONTH_KEY)
        .agg(
            F.min("rfp_name").alias("rfp_name"),
            F.sum("attr_days").alias("attr_days_sum"),
            total("prorated_use").alias("prorated_use"),
        )
    )


def monthly_usage(
    reads: DataFrame, submissions: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Aggregate days and usage by submitted account and calendar month, from deduplicated ``reads``.

    An account submitted k times is counted k times, under the RFP whose name sorts first. Its reads are
    prorated once and the totals multiplied by k, so the join sees one row per account and month and avoids
    skew from hot accounts. A read with null usage contributes days but no usage.
    """
    return _compute_attributed_totals(reads, submissions, F.col("attr"), date_forms)


def calendar_profile(
    reads: DataFrame, submissions: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Compute the typical year: average daily usage per month number over all years, scaled to a standard month."""
    return _with_typical_use(
        _compute_attributed_totals(
            reads, submissions, F.month("attr").alias("attr_month"), date_forms
        )
    )


def pool_years(monthly: DataFrame) -> DataFrame:
    """Compute the same result as ``calendar_profile`` from existing ``monthly_usage`` output."""
    month_totals = monthly.groupBy(
        *ACCOUNT_KEY, F.month("attr").alias("attr_month")
    ).agg(
        F.min("rfp_name").alias("rfp_name"),
        F.sum("attr_days_sum").alias("attr_days_sum"),
        F.sum("prorated_use").alias("prorated_use"),
    )
    return _with_typical_use(month_totals)


def month_numbers(monthly: DataFrame) -> DataFrame:
    """Collect the distinct ``month_numbers`` across each utility's accounts, in ascending order."""
    distinct_months = monthly.select(
        "utility", F.month("attr").alias("number")
    ).distinct()
    return distinct_months.groupBy("utility").agg(
        F.sort_array(F.collect_list("number")).alias("month_numbers")
    )


def compute_month_numbers_from_reads(
    reads: DataFrame, submissions: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Compute ``month_numbers`` without prorating, by combining the reads' month bitmasks per account and utility.

    ``reads`` must have normalized account keys.
    """
    n_months = F.least(
        month_index("end_date") - month_index("start_date") + 1, F.lit(12)
    )
    periods = (
        get_dated_reads(reads, date_forms)
        .filter("start_date <= end_date")
        .withColumn("n_months", n_months)
    )
    month_bitmask = F.expr(
        "bit_or(shiftleft(shiftleft(1, n_months) - 1, month(start_date) - 1)) AS bits"
    )
    accounts = (
        periods.groupBy(*ACCOUNT_KEY)
        .agg(month_bitmask)
        .join(get_usage_attribution(submissions), ACCOUNT_KEY, "left_semi")
    )
    months_expr = "filter(sequence(1, 12), month -> getbit(bits | shiftright(bits, 12), month - 1) = 1) AS month_numbers"
    return (
        accounts.groupBy("utility")
        .agg(F.bit_or("bits").alias("bits"))
        .selectExpr("utility", months_expr)
    )


def typical_year_wide(profile: DataFrame) -> DataFrame:
    """Pivot the typical year to one row per account. Columns ``m01`` to ``m12`` are null for months with no data."""
    month_aggs = [
        F.expr(f"max(typical_use) FILTER (WHERE attr_month = {month}) AS {column}")
        for month, column in enumerate(MONTH_COLUMNS, start=1)
    ]
    return profile.groupBy(*ACCOUNT_KEY, "rfp_name").agg(*month_aggs)


def compute_annual_usage(profile: DataFrame) -> DataFrame:
    """Compute each account's typical ``annual_use``, summed over the ``n_months`` months that have data."""
    return profile.groupBy(*ACCOUNT_KEY, "rfp_name").agg(
        F.count("*").cast("int").alias("n_months"),
        F.sum("typical_use").alias("annual_use"),
    )


def filter_complete_months(monthly: DataFrame) -> DataFrame:
    """Keep the months whose attributed day count equals the number of days in the month.

    Only the count is checked: overlapping reads fail, but a gap offset by an equally long overlap passes.
    """
    month_days = days_in_month("attr").alias("month_days")
    months = monthly.select(
        *ACCOUNT_MONTH_KEY, "rfp_name", "attr_days_sum", month_days, "prorated_use"
    )
    return months.filter("attr_days_sum = month_days")


def compute_account_totals(monthly: DataFrame) -> DataFrame:
    """Compute each account's number of ``months`` and ``full_months``, and its ``total_use`` across all months."""
    return monthly.groupBy(*ACCOUNT_KEY, "rfp_name").agg(
        F.count("*").alias("months"),
        F.sum("prorated_use").alias("total_use"),
        F.count_if(F.col("attr_days_sum") == days_in_month("attr")).alias(
            "full_months"
        ),
    )


def compute_rfp_monthly_totals(months: DataFrame) -> DataFrame:
    """Aggregate usage by RFP and month, with counts of the contributing month-ends and accounts."""
    return months.groupBy(*RFP_KEY, "attr").agg(
        F.sum("prorated_use").alias("prorated_use"),
        F.count("attr").alias("attr_count"),
        F.count("account").alias("acct_count"),
    )


def build_history_maps(monthly: DataFrame) -> DataFrame:
    """Return one row per account with a ``history`` map of month-end to usage, bounded to one entry per month."""
    history_map = F.map_from_entries(F.collect_list(F.struct("attr", "prorated_use")))
    return monthly.groupBy(*ACCOUNT_KEY, "rfp_name").agg(history_map.alias("history"))


def collect_active_months(monthly: DataFrame) -> DataFrame:
    """Collect the distinct month-ends across each RFP's accounts into ``months``, in ascending order."""
    distinct_months = monthly.select(*RFP_KEY, "attr").distinct()
    return distinct_months.groupBy(*RFP_KEY).agg(
        F.sort_array(F.collect_list("attr")).alias("months")
    )


def build_history_grid(
    monthly: DataFrame, max_rfp_accounts: int | None = None
) -> DataFrame:
    """Build each RFP's grid of accounts by active months, with one row per cell and nulls for missing months.

    The month columns vary by RFP, so the grid stays in long format until a workbook is written.
    ``max_rfp_accounts`` is an upper bound on the number of accounts in any RFP, if known.
    """
    history_maps = stage(build_history_maps(monthly), "history-lines")
    active_months = collect_active_months(
        history_maps.select(*RFP_KEY, F.explode(F.map_keys("history")).alias("attr"))
    )
    numbered_rows = number_rows(
        history_maps, RFP_KEY, ["account"], "sheet_row", largest_group=max_rfp_accounts
    )
    cells = join_skewed(numbered_rows, active_months, RFP_KEY).select(
        "*", F.posexplode("months").alias("index", "attr")
    )
    return cells.selectExpr(
        *RFP_KEY,
        "account",
        "attr",
        "sheet_row",
        "index + 1 AS month_col",
        "history[attr] AS prorated_use",
    )


def _compute_attributed_totals(
    reads: DataFrame, submissions: DataFrame, period: Column, date_forms: Sequence[str]
) -> DataFrame:
    totals = (
        prorate(get_dated_reads(reads, date_forms))
        .groupBy(*ACCOUNT_KEY, period)
        .agg(F.sum("attr_days").alias("days"), total("prorated_use").alias("use"))
    )
    return totals.join(get_usage_attribution(submissions), ACCOUNT_KEY).selectExpr(
        "* EXCEPT (days, use, n_submissions)",
        "days * n_submissions AS attr_days_sum",
        "use * n_submissions AS prorated_use",
    )


def _with_typical_use(month_totals: DataFrame) -> DataFrame:
    daily_use = F.col("prorated_use") / F.col("attr_days_sum")
    rate_columns = {
        "daily_use": daily_use,
        "typical_use": daily_use * standard_month_length("attr_month"),
    }
    return month_totals.withColumns(rate_columns).drop("prorated_use")
