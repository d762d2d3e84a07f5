"""Monthly usage forecasts from each account's own seasonality, with its utility's seasonality as a prior.

The model is a table with twelve daily rates per account. It relies on medians throughout, because
usage histories contain misreads that are many times too large.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import median_of, safe_divide
from meterloom.keys import ACCOUNT_KEY, ACCOUNT_MONTH_KEY
from meterloom.toolkit.joins import join_small, materialize_small_table

MIN_TRAINING_MONTHS = 12
# Each account's contribution to a seasonal index is clipped to between 0 and this, to limit the effect of misreads.
MAX_SEASONAL_INDEX = 3.0


def fit_forecast(months: DataFrame) -> DataFrame:
    """Fit the forecast model on fully covered account-months. ``months`` is scanned twice.

    Each account with at least twelve such months gets ``mean_daily``, the flat baseline, and ``daily_rates``
    for January to December. A month's rate is the median of its observed rates, each counted twice, and one
    prior: the account's median rate times its utility's seasonal index. The prior fills unobserved months and
    breaks the tie when two years disagree. Accounts whose median rate is not positive have no meaningful
    seasonality and are excluded from the index.
    """
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    observations = months.selectExpr(
        "*", "month(attr) AS month", "prorated_use / month_days AS daily"
    )
    with_level = observations.withColumn(
        "level", median_of(F.collect_list("daily").over(account_window))
    )
    clipped_ratio = F.least(
        F.greatest(safe_divide("daily", "level"), F.lit(0.0)), F.lit(MAX_SEASONAL_INDEX)
    )
    seasonal_indices = materialize_small_table(
        with_level.groupBy("utility", "month")
        .agg(F.avg(F.when(F.col("level") > 0, clipped_ratio)).alias("index"))
        .groupBy("utility")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "index"))).alias(
                "season"
            )
        )
    )
    histories = observations.groupBy(*ACCOUNT_KEY).agg(
        F.expr("sum(prorated_use) / sum(month_days) AS mean_daily"),
        F.collect_list(F.struct("month", "daily")).alias("seen"),
    )
    eligible = histories.filter(F.size("seen") >= MIN_TRAINING_MONTHS).withColumn(
        "level", median_of("seen.daily")
    )

    def build_rate_samples(month: Column) -> Column:
        observed_rates = F.filter(
            "seen", lambda observation: observation["month"] == month
        )["daily"]
        prior = F.col("level") * F.coalesce(
            F.try_element_at("season", month), F.lit(1.0)
        )
        return F.concat(F.flatten(F.array_repeat(observed_rates, 2)), F.array(prior))

    rates = F.transform(
        F.transform(F.sequence(F.lit(1), F.lit(12)), build_rate_samples), median_of
    ).alias("daily_rates")
    return join_small(eligible, seasonal_indices, ["utility"], "season").select(
        *ACCOUNT_KEY, "mean_daily", rates
    )


def backtest_forecast(model: DataFrame, months: DataFrame) -> DataFrame:
    """Return actual, baseline and forecast usage for the held-out ``months`` of accounts in the model."""
    return months.join(model, ACCOUNT_KEY).selectExpr(
        *ACCOUNT_MONTH_KEY,
        "prorated_use AS actual_use",
        "mean_daily * month_days AS baseline_use",
        "daily_rates[month(attr) - 1] * month_days AS forecast_use",
    )


def compute_mean_errors(results: DataFrame) -> DataFrame:
    """Return one row with the mean of ``|estimate - actual| / (|estimate| + |actual|)`` for forecast and baseline."""
    errors = [
        F.expr(
            f"avg(coalesce(try_divide(abs({name}_use - actual_use), abs({name}_use) + abs(actual_use)), 0))"
        ).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return results.agg(F.count("*").alias("n_rows"), *errors)
