"""Usage volumes for pricing, aggregated by RFP, account and broker."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import safe_divide, total
from meterloom.keys import ACCOUNT_KEY, RFP_KEY
from meterloom.operators.profiles import normalize_feed_accounts
from meterloom.operators.status import NOT_BACK
from meterloom.operators.summaries import compute_annual_usage
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import last_by
from meterloom.toolkit.staging import stage


def compute_rfp_typical_year(profile: DataFrame) -> DataFrame:
    """Compute each RFP's typical usage per month of the year, and each month's share of annual usage."""
    return (
        profile.groupBy(*RFP_KEY, "attr_month")
        .agg(
            F.count("*").alias("n_accounts"), F.sum("typical_use").alias("typical_use")
        )
        .withColumn(
            "annual_use", F.sum("typical_use").over(Window.partitionBy(*RFP_KEY))
        )
        .withColumn("share", safe_divide("typical_use", "annual_use"))
    )


def get_top_accounts(profile: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each RFP's top accounts by typical annual usage, with their share of the RFP's total.

    Spark also applies the ``row_number`` limit before the shuffle, so even a very large RFP shuffles only
    a few rows per task.
    """
    accounts = stage(compute_annual_usage(profile), "annual-usage")
    rank = F.row_number().over(
        Window.partitionBy(*RFP_KEY).orderBy(F.desc("annual_use"), "account")
    )
    top_accounts = accounts.withColumn("place", rank).filter(F.col("place") <= top_n)
    volumes = accounts.groupBy(*RFP_KEY).agg(F.sum("annual_use").alias("volume"))
    share = safe_divide("annual_use", "volume").alias("share")
    return top_accounts.join(volumes, RFP_KEY).select(
        *RFP_KEY, "place", "account", "n_months", "annual_use", share
    )


def compute_broker_totals(accounts: DataFrame, profile: DataFrame) -> DataFrame:
    """Aggregate accounts, missing accounts, RFPs and annual volume by utility and broker, with all subtotals."""
    by_rfp = (
        accounts.join(
            compute_annual_usage(profile).select(*ACCOUNT_KEY, "annual_use"),
            ACCOUNT_KEY,
            "left",
        )
        .groupBy("utility", "broker", "rfp_name")
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if(F.col("status") == NOT_BACK).alias("not_back"),
            F.sum("annual_use").alias("annual_use"),
        )
        .withColumn("rfp", F.when(F.isnotnull("rfp_name"), F.struct(*RFP_KEY)))
    )
    totals = by_rfp.cube("utility", "broker").agg(
        F.expr(
            "array('utility_broker', 'utility', 'broker', 'all')[int(grouping_id())] AS grain"
        ),
        F.sum("n_accounts").alias("n_accounts"),
        F.sum("not_back").alias("not_back"),
        F.count_distinct("rfp").alias("n_rfps"),
        total("annual_use").alias("annual_use"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def compute_rfp_capacity(
    submissions: DataFrame, snapshot: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Sum capacity tags per RFP, using each account's latest tagged row in an accepted snapshot."""
    tagged = normalize_feed_accounts(
        snapshot.filter("file_ok AND capacity_tag IS NOT NULL"), profiles
    )
    latest_tags = last_by(tagged, ACCOUNT_KEY, ["date_key", "line_no"], "capacity_tag")
    rfp_accounts = (
        submissions.filter("rfp_name IS NOT NULL")
        .select(*RFP_KEY, "account")
        .distinct()
    )
    return (
        join_skewed(rfp_accounts, latest_tags, ACCOUNT_KEY, "left")
        .groupBy(*RFP_KEY)
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_if(F.isnull("capacity_tag")).alias("untagged"),
            total("capacity_tag").alias("capacity_total"),
        )
    )
