"""Single-pass usage feed statistics for capacity planning and monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY
from meterloom.operators.proration import with_daily_rate

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# Limits the relative rank error of approximate percentiles to 1 / 2,000.
_PERCENTILE_ACCURACY = 2_000


def estimate_delivered_accounts(reads: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct account keys by utility and week, with all subtotals.

    Builds one HyperLogLog sketch per utility and week. Subtotals merge the sketches, so the input rows
    are not rescanned or expanded.
    """
    week_start = F.date_sub("file_date", F.weekday("file_date")).alias("week_start")
    weekly_sketches = reads.groupBy("utility", week_start).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*ACCOUNT_KEY), _HLL_BITS).alias("sketch"),
    )
    totals = weekly_sketches.cube("utility", "week_start").agg(
        F.expr(
            "array('utility_week', 'utility', 'week', 'all')[int(grouping_id())] AS grain"
        ),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_accounts"),
    )
    return totals.select("grain", "utility", "week_start", "n_rows", "approx_accounts")


def estimate_daily_usage_quantiles(
    history: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Return approximate percentiles of daily usage by utility and the month of year in which a read starts."""
    estimates = F.percentile_approx(
        "daily_use", [pct / 100 for pct in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        with_daily_rate(history)
        .groupBy("utility", F.month("start_date").alias("start_month"))
        .agg(
            F.count("*").alias("n_reads"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("by_percent"),
        )
        .select("*", F.explode("by_percent").alias("pct", "daily_use"))
        .select("utility", "start_month", "pct", "n_reads", "daily_use")
    )


def find_heavy_hitter_accounts(reads: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the account keys that make up at least ``min_share`` of all rows.

    Counts are exact. An account's rows are clustered within a file, so partial aggregation is effective,
    and unlike a frequent-items sketch this needs no final merge on a single task.
    """
    total_rows = reads.agg(F.count("*")).scalar()
    counts = (
        reads.groupBy(*ACCOUNT_KEY)
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("total_rows", total_rows)
    )
    return counts.filter(F.try_divide("approx_rows", "total_rows") >= min_share)
