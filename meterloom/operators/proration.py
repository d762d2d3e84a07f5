"""Prorate billing periods with arbitrary start and end dates across calendar months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.dates import (
    days_spanned,
    month_ends,
    month_offsets,
    parse_date,
)


def with_period(reads: DataFrame, date_forms: Sequence[str] = ()) -> DataFrame:
    """Add each read's inclusive ``start_date`` and ``end_date``, which are null if unparseable.

    ``read_type`` is the number of days to subtract from the end date: 1 if the utility's end dates are exclusive.
    ``date_forms`` lists additional date formats to accept.
    """
    period = F.struct(
        parse_date("from_date", date_forms).alias("start_date"),
        F.date_sub(parse_date("to_date", date_forms), "read_type").alias("end_date"),
    )
    # With a plain projection, Spark would duplicate the parsing expression in every downstream filter on these dates.
    return reads.select("*", F.inline(F.array(period)))


def get_dated_reads(reads: DataFrame, date_forms: Sequence[str] = ()) -> DataFrame:
    """Add the billing period and keep only the reads where both dates parse."""
    return with_period(reads, date_forms).filter(
        "start_date IS NOT NULL AND end_date IS NOT NULL"
    )


def period_rejection_cause() -> Column:
    """Return the reason a period cannot be prorated (``bad_date`` or ``no_days``), or null if it is valid."""
    return F.expr(
        "CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date' "
        "WHEN end_date < start_date THEN 'no_days' END"
    )


def get_unproratable_reads(
    reads: DataFrame, date_forms: Sequence[str] = ()
) -> DataFrame:
    """Return the reads that cannot be prorated, with the rejection ``cause``."""
    validated_reads = with_period(reads, date_forms).select(
        *reads.columns, period_rejection_cause().alias("cause")
    )
    return validated_reads.filter("cause IS NOT NULL")


def with_daily_rate(periods: DataFrame) -> DataFrame:
    """Add each period's length as ``mtr_days`` and its ``daily_use``, which is null for an empty period."""
    periods_with_days = periods.withColumn(
        "mtr_days", days_spanned("start_date", "end_date")
    )
    return periods_with_days.withColumn("daily_use", F.try_divide("usage", "mtr_days"))


def split_by_month(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per calendar month that it overlaps, without a shuffle.

    ``attr`` is the month-end date. The overlap starts on ``attr_start`` and is ``attr_days`` days long.
    """
    return (
        periods.filter("start_date <= end_date")
        .select(
            "*",
            F.explode(month_offsets("start_date", "end_date")).alias("month_offset"),
        )
        .selectExpr(
            *periods.columns,
            "last_day(add_months(start_date, month_offset)) AS attr",
            "IF(month_offset = 0, start_date, trunc(attr, 'month')) AS attr_start",
            "datediff(least(end_date, attr), attr_start) + 1 AS attr_days",
        )
    )


def prorate(periods: DataFrame) -> DataFrame:
    """Apply ``split_by_month`` and allocate usage to each month in proportion to its days, as ``prorated_use``."""
    months = split_by_month(with_daily_rate(periods))
    return months.withColumn("prorated_use", F.col("attr_days") * F.col("daily_use"))


def with_month_ends(periods: DataFrame) -> DataFrame:
    """Add ``month_ends``, the month-end dates from the period's start through the day after its stated end date."""
    day_after_end = F.date_add("end_date", F.col("read_type") + 1)
    return periods.withColumn("month_ends", month_ends("start_date", day_after_end))
