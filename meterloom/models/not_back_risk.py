"""Predict, at submission time, whether usage data will never be returned for an account.

The model is a scorecard: a base log-odds plus one weight each for the account's utility, broker firm and
account number format (naive Bayes, smoothed towards the base rate). It is fitted with a single aggregation,
and its weights show the pricing desk why an account was flagged.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.analytics.brokers import resolve_firms
from meterloom.functions.text import strip_space
from meterloom.keys import ACCOUNT_KEY
from meterloom.operators.profiles import with_profile
from meterloom.operators.submissions import get_first_submissions, normalize_submissions
from meterloom.toolkit.joins import join_skewed

FEATURES = ("utility", "firm", "number_format")

_BASE_FEATURE = "base"
# Smoothing strength: with this many examples, a value's observed rate has the same weight as the base rate.
_PRIOR_EXAMPLES = 25


def build_risk_examples(
    raw_submissions: DataFrame,
    cleaned_submissions: DataFrame,
    reads: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return each account's first dated submission with the ``FEATURES`` and the ``never_back`` label.

    ``reads`` must have normalized account keys and is used only to derive the label.
    """
    account_text = strip_space("account")
    length_diff = F.length(account_text) - F.col("acct_len")
    number_format = (
        F.when(~account_text.rlike(r"\A\d+\z"), "not digits")
        .when(length_diff > 0, "too long")
        .when(length_diff == 0, "full length")
        .when(length_diff == -1, "one short")
        .otherwise("unpadded")
    )
    formats = with_profile(raw_submissions, profiles, "acct_len").select(
        "utility", "row_no", number_format.alias("number_format")
    )
    accounts = get_first_submissions(
        cleaned_submissions.filter("day_submitted IS NOT NULL")
    ).join(formats, ["utility", "row_no"])
    delivered_accounts = (
        reads.select(*ACCOUNT_KEY).distinct().withColumn("delivered", F.lit(True))
    )
    firms = resolve_firms(
        normalize_submissions(raw_submissions, profiles), cleaned_submissions
    ).select("broker", "firm")
    return join_skewed(
        accounts.join(delivered_accounts, ACCOUNT_KEY, "left"),
        firms,
        ["broker"],
        "left",
    ).select(
        *ACCOUNT_KEY,
        "day_submitted",
        F.coalesce("firm", F.lit("")).alias("firm"),
        "number_format",
        F.isnull("delivered").alias("never_back"),
    )


def fit_scorecard(examples: DataFrame) -> DataFrame:
    """Fit the scorecard, returning one row per ``feature`` and ``value`` with its counts and log-odds ``weight``."""
    base_rate = examples.agg(
        F.expr("(count_if(never_back) + 1) / (count(*) + 2)")
    ).scalar()
    counts = (
        examples.withColumn(_BASE_FEATURE, F.lit(""))
        .unpivot("never_back", [_BASE_FEATURE, *FEATURES], "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("n_examples"),
            F.count_if("never_back").alias("n_never_back"),
        )
        .withColumn("base_rate", base_rate)
    )
    smoothed_rate = (F.col("n_never_back") + _PRIOR_EXAMPLES * F.col("base_rate")) / (
        F.col("n_examples") + _PRIOR_EXAMPLES
    )
    base_log_odds = _log_odds(F.col("base_rate"))
    weight = F.when(F.col("feature") == _BASE_FEATURE, base_log_odds).otherwise(
        _log_odds(smoothed_rate) - base_log_odds
    )
    return counts.withColumn("weight", weight).drop("base_rate")


def with_risk_score(examples: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Add a ``risk`` score between 0 and 1. Feature values unseen in training get a weight of zero."""
    base_log_odds = (
        scorecard.filter(F.col("feature") == _BASE_FEATURE).select("weight").scalar()
    )
    scored = examples
    log_odds = F.coalesce(base_log_odds, F.lit(0.0))
    for feature in FEATURES:
        feature_rows = scorecard.filter(F.col("feature") == feature)
        weights = feature_rows.selectExpr(
            f"value AS {feature}", f"weight AS {feature}_weight"
        )
        scored = join_skewed(scored, weights, [feature], "left")
        log_odds += F.coalesce(f"{feature}_weight", F.lit(0.0))
    return scored.select(*examples.columns, (1 / (1 + F.exp(-log_odds))).alias("risk"))


def area_under_roc(scored: DataFrame) -> DataFrame:
    """Return a single row with the row count and the ROC AUC, which is null unless both classes are present.

    The AUC is the probability that a ``never_back`` account scores higher than a negative example, with
    ties counting as half.
    """
    n_rows, n_never_back = scored.agg(F.count("*"), F.count_if("never_back")).first()
    auc = None
    if 0 < n_never_back < n_rows:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
        auc = evaluator.evaluate(
            scored.selectExpr("risk", "double(never_back) AS label")
        )
    return scored.sparkSession.sql(
        "SELECT bigint(?) AS n_rows, double(?) AS area_under_roc", [n_rows, auc]
    )


def _log_odds(rate: Column) -> Column:
    return F.log(rate / (1 - rate))
