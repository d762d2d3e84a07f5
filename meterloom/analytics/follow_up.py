"""Follow-up reports on submitted accounts: reconciliation, turnaround, backlog and reasons for missing usage."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.amounts import total
from meterloom.functions.text import lower_ascii, strip_space
from meterloom.keys import ACCOUNT_KEY, RFP_KEY
from meterloom.operators.profiles import key_feed_accounts
from meterloom.operators.status import NOT_BACK
from meterloom.operators.submissions import get_first_submissions
from meterloom.operators.usage import (
    RAW_READ_COLUMNS,
    count_reads_per_account,
    with_usage,
)
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import last_by
from meterloom.toolkit.staging import stage


def reconcile_accounts(
    submissions: DataFrame, reads: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count submissions, usage files and response files per account key, and derive its ``state``."""
    submitted = submissions.select(*ACCOUNT_KEY, F.lit("submission").alias("source"))
    usage_files, response_files = (
        feed.groupBy(*ACCOUNT_KEY, "path").agg(
            F.max("file_date").alias("file_date"), F.lit(source).alias("source")
        )
        for source, feed in (("usage", reads), ("response", responses))
    )
    state = (
        F.when(F.col("n_submissions") == 0, "unsolicited")
        .when(F.col("usage_files") > 0, "delivered")
        .when(F.col("response_files") > 0, "answered_only")
        .otherwise("silent")
    )
    return (
        _union_by_name(submitted, usage_files, response_files)
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.expr("count_if(source = 'submission') AS n_submissions"),
            F.expr("count_if(source = 'usage') AS usage_files"),
            F.expr("count_if(source = 'response') AS response_files"),
            F.max("file_date").alias("last_file_date"),
        )
        .withColumn("state", state)
    )


def find_resubmissions(submissions: DataFrame) -> DataFrame:
    """Return accounts submitted more than once, flagging those with status and usage attributed to different RFPs.

    Resubmissions are rare, so a simple count finds their keys and the distinct counts run only on those.
    """
    submissions = stage(submissions, "submissions")
    resubmitted_keys = submissions.groupBy(*ACCOUNT_KEY).count().filter("count > 1")
    return (
        join_skewed(submissions, resubmitted_keys, ACCOUNT_KEY, "left_semi")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("n_submissions"),
            F.count_distinct("rfp_name").alias("n_rfps"),
            F.count_distinct("broker").alias("n_brokers"),
            F.min("day_submitted").alias("first_day"),
            F.max("day_submitted").alias("last_day"),
            F.min_by("rfp_name", "row_no").alias("status_rfp"),
            F.min("rfp_name").alias("usage_rfp"),
        )
        .withColumn("credit_differs", F.expr("status_rfp IS DISTINCT FROM usage_rfp"))
    )


def find_typo_matches(submissions: DataFrame, reads: DataFrame) -> DataFrame:
    """Match accounts missing usage to unsolicited accounts that differ by one substitution or transposition.

    Each key is exploded into signatures that ignore one position or the order of two adjacent characters.
    Two keys share a signature if and only if they match, so the join produces no false positives.
    """
    accounts = get_first_submissions(submissions).join(
        count_reads_per_account(reads), ACCOUNT_KEY, "full"
    )
    unmatched = stage(
        accounts.filter("account IS NOT NULL AND (row_no IS NULL OR n_reads IS NULL)"),
        "unpaired",
    )
    signatures = _with_typo_signatures(unmatched)
    join_keys = ["utility", "slip", "position", "rest"]
    missing = signatures.filter("n_reads IS NULL").select(
        *join_keys, "account", "rfp_name"
    )
    unsolicited = signatures.filter("row_no IS NULL").selectExpr(
        *join_keys, "account AS candidate", "n_reads AS candidate_reads"
    )
    return missing.join(unsolicited, join_keys).select(
        *ACCOUNT_KEY, "candidate", "rfp_name", "slip", "candidate_reads"
    )


def rank_reasons(account_status: DataFrame) -> DataFrame:
    """Return the reasons given for Not Back accounts, with their share and rank within each utility.

    Reasons are free text and may have high cardinality. Ranks are therefore computed over the distinct
    count values, of which n accounts can produce at most about sqrt(2n).
    """
    reason = F.coalesce(
        F.nullif(lower_ascii(strip_space("reason")), F.lit("")), F.lit("(none)")
    )
    reason_counts = stage(
        account_status.filter(F.col("status") == NOT_BACK)
        .groupBy("utility", reason.alias("reason"))
        .agg(
            F.count("*").alias("n_accounts"),
            F.count_distinct("rfp_name").alias("n_rfps"),
        ),
        "reasons",
    )
    utility_window = Window.partitionBy("utility")
    ranks = (
        reason_counts.groupBy("utility", "n_accounts")
        .count()
        .select(
            "utility",
            "n_accounts",
            (
                F.col("n_accounts")
                / F.sum(F.col("n_accounts") * F.col("count")).over(utility_window)
            ).alias("share"),
            (
                F.sum("count").over(utility_window.orderBy(F.desc("n_accounts")))
                - F.col("count")
                + 1
            ).alias("reason_rank"),
        )
    )
    return join_skewed(reason_counts, ranks, ["utility", "n_accounts"]).select(
        *reason_counts.columns, "share", "reason_rank"
    )


def find_next_deliveries(submissions: DataFrame, **feeds: DataFrame) -> DataFrame:
    """Return ``n_submissions`` and each feed's first file date on or after ``day_submitted``, per account and day.

    This is a forward as-of join. Submissions and feed rows with normalized account keys are unioned into a
    timeline with one row per account and day. This bounds each window partition by the number of calendar
    days and avoids a many-to-many join.
    """
    requests = submissions.filter("day_submitted IS NOT NULL").selectExpr(
        *ACCOUNT_KEY, "day_submitted AS day", "1 AS asked"
    )
    deliveries = [
        feed.selectExpr(*ACCOUNT_KEY, "file_date AS day", f"file_date AS {name}")
        for name, feed in feeds.items()
    ]
    timeline = (
        _union_by_name(requests, *deliveries)
        .groupBy(*ACCOUNT_KEY, "day")
        .agg(
            F.count("asked").alias("n_submissions"),
            *[F.min(name).alias(name) for name in feeds],
        )
    )
    lookahead_window = Window.partitionBy(*ACCOUNT_KEY).orderBy(F.desc("day"))
    next_deliveries = timeline.withColumns(
        {name: F.min(name).over(lookahead_window) for name in feeds}
    )
    return next_deliveries.filter("n_submissions > 0").withColumnRenamed(
        "day", "day_submitted"
    )


def compute_turnaround(
    submissions: DataFrame, reads: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return each dated submission with its next response and usage dates, and the days until usage arrived."""
    deliveries = find_next_deliveries(
        submissions, response_date=responses, usage_date=reads
    )
    return join_skewed(submissions, deliveries, [*ACCOUNT_KEY, "day_submitted"]).select(
        "utility",
        "row_no",
        "account",
        "day_submitted",
        "response_date",
        "usage_date",
        F.datediff("usage_date", "day_submitted").alias("wait_days"),
    )


def compute_backlog(
    submissions: DataFrame, reads: DataFrame, report_dates: DataFrame
) -> DataFrame:
    """Count received, fulfilled and open submissions for each row of ``report_dates`` (``utility``, ``on_date``)."""
    events = find_next_deliveries(submissions, usage_date=reads).selectExpr(
        "utility",
        "stack(2, day_submitted, n_submissions, 0L, usage_date, 0L, n_submissions) AS (on_date, submitted, served)",
    )
    daily_counts = (
        _union_by_name(
            events.filter("on_date IS NOT NULL"),
            report_dates.withColumn("wanted", F.lit(True)),
        )
        .groupBy("utility", "on_date")
        .agg(
            total("submitted").alias("submitted"),
            total("served").alias("served"),
            F.max("wanted").alias("wanted"),
        )
    )
    cumulative_window = Window.partitionBy("utility").orderBy("on_date")
    open_count = F.sum(F.col("submitted") - F.col("served")).over(cumulative_window)
    return (
        daily_counts.withColumn("still_open", open_count)
        .filter("wanted")
        .drop("wanted")
    )


def find_stale_reports(
    issued_reports: DataFrame,
    submissions: DataFrame,
    reads: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Return each RFP's latest issued report and the number of its accounts with new reads since then.

    A redelivered duplicate in the raw ``reads`` does not count as new, but a corrected amount does. A
    report whose RFP is missing from ``submissions`` gets an account count of zero.
    """
    latest_reports = last_by(
        issued_reports, RFP_KEY, ["modified_at", "path"], "not_back"
    ).selectExpr(
        *RFP_KEY,
        "path AS report_path",
        "modified_at AS issued_at",
        "not_back = 0 AS complete",
    )
    first_seen = (
        with_usage(reads)
        .groupBy(*RAW_READ_COLUMNS)
        .agg(F.min("received_at").alias("received_at"))
    )
    last_updates = (
        key_feed_accounts(first_seen, profiles)
        .groupBy(*ACCOUNT_KEY)
        .agg(F.max("received_at").alias("last_news_at"))
    )
    report_accounts = join_skewed(
        submissions.select(*RFP_KEY, "account").distinct(), latest_reports, RFP_KEY
    )
    changes = (
        join_skewed(report_accounts, last_updates, ACCOUNT_KEY, "left")
        .groupBy(*RFP_KEY)
        .agg(
            F.count("*").alias("n_accounts"),
            F.expr("count_if(last_news_at > issued_at) AS changed_accounts"),
            F.max("last_news_at").alias("last_news_at"),
        )
    )
    return latest_reports.join(changes, RFP_KEY, "left").fillna(
        0, ["n_accounts", "changed_accounts"]
    )


def _with_typo_signatures(accounts: DataFrame) -> DataFrame:
    """Emit signatures (``rest``) per key ``position``: with that character deleted, and sorted with the next one."""
    key = F.col("account")
    position = F.col("position")
    chars = F.substring(key, position, 1), F.substring(key, position + 1, 1)
    signatures = {
        "substitution": F.overlay(key, F.lit(""), position, 1),
        "swap": F.when(
            position < F.length(key),
            F.overlay(key, F.concat(F.least(*chars), F.greatest(*chars)), position),
        ),
    }
    exploded = accounts.withColumn(
        "position", F.explode(F.sequence(F.lit(1), F.length(key)))
    )
    return exploded.withColumns(signatures).unpivot(
        exploded.columns, list(signatures), "slip", "rest"
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
