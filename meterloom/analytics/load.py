"""Time series analytics on the clean usage history: daily load curves, trailing-year usage and growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import safe_divide
from meterloom.functions.dates import day_bitmask, month_index
from meterloom.keys import ACCOUNT_KEY, ACCOUNT_MONTH_KEY
from meterloom.operators.history import filter_fully_covered_months
from meterloom.operators.proration import prorate


def compute_daily_load(history: DataFrame) -> DataFrame:
    """Return the read count, distinct account count and usage per utility and day.

    Exploding reads into days would multiply the row count by about 30. Instead, each read's days in a
    month are encoded as a bitmask. A single pass sums the reads that share a mask and ORs each account's
    masks together; only each month's distinct masks are then exploded.
    """
    read_months = prorate(history).select(
        *ACCOUNT_MONTH_KEY,
        "daily_use",
        day_bitmask("attr_start", "attr_days").alias("days"),
    )
    by_mask = ["utility", "attr", "mask"]
    by_account = ["utility", "attr", "account"]
    totals = (
        read_months.withColumn("mask", F.col("days"))
        .groupingSets([by_mask, by_account], "utility", "attr", "mask", "account")
        .agg(
            F.bit_or("days").alias("days"),
            F.count("*").alias("n_reads"),
            F.sum("daily_use").alias("daily_use"),
        )
    )
    mask_totals = totals.groupBy("utility", "attr", "days").agg(
        F.expr("sum(n_reads) FILTER (WHERE account IS NULL) AS n_reads"),
        F.count("account").alias("n_accounts"),
        F.expr("sum(daily_use) FILTER (WHERE account IS NULL) AS daily_use"),
    )
    return (
        mask_totals.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter("bit_get(days, bit) = 1")
        .groupBy(
            "utility", F.date_add(F.trunc("attr", "month"), "bit").alias("load_date")
        )
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_reads", "n_accounts", "daily_use")
            ]
        )
    )


def compute_trailing_year_usage(account_months: DataFrame) -> DataFrame:
    """Return trailing 12-calendar-month usage and a year-over-year comparison for each account-month."""
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month_index")
    trailing_window = account_window.rangeBetween(-11, 0)
    year_ago_window = account_window.rangeBetween(-12, -12)
    indexed = account_months.withColumns(
        {
            "month_index": month_index("attr"),
            "full": F.expr("covered_days = month_days"),
        }
    )
    prior_use = F.max("prorated_use").over(year_ago_window)
    is_comparable = F.col("full") & F.max("full").over(year_ago_window)
    return indexed.select(
        *ACCOUNT_MONTH_KEY,
        "prorated_use",
        F.sum("prorated_use").over(trailing_window).alias("trailing_use"),
        F.sum("covered_days").over(trailing_window).alias("trailing_days"),
        (F.count_if("full").over(trailing_window) == 12).alias("full_year"),
        prior_use.alias("prior_use"),
        F.when(is_comparable, safe_divide("prorated_use", prior_use)).alias(
            "yoy_ratio"
        ),
    )


def compute_yearly_growth(account_months: DataFrame) -> DataFrame:
    """Estimate each account's seasonally adjusted yearly growth in daily usage.

    Fits a least squares model with an intercept per month of year and a shared slope over years. The slope
    is the pooled within-month covariance divided by the pooled variance, so it takes only two aggregations.
    """
    observations = filter_fully_covered_months(account_months).selectExpr(
        *ACCOUNT_KEY,
        "month(attr) AS month",
        "year(attr) AS year",
        "prorated_use / month_days AS daily",
    )
    month_stats = observations.groupBy(*ACCOUNT_KEY, "month").agg(
        F.count("*").alias("n"),
        F.sum("daily").alias("daily"),
        F.regr_sxx("daily", "year").alias("sxx"),
        F.regr_sxy("daily", "year").alias("sxy"),
    )
    fits = month_stats.groupBy(*ACCOUNT_KEY).agg(
        F.sum("n").alias("n_months"),
        F.expr("sum(daily) / sum(n) AS mean_daily"),
        safe_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
    )
    return (
        fits.filter("slope IS NOT NULL")
        .withColumn("growth_factor", 1 + safe_divide("slope", "mean_daily"))
        .drop("slope")
    )
