"""Determine which submitted accounts have received usage data and how complete each RFP is."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY, READING_ORDER, RFP_KEY
from meterloom.operators.submissions import get_first_submissions
from meterloom.operators.usage import count_reads_per_account
from meterloom.toolkit.joins import join_skewed
from meterloom.toolkit.ordering import first_by

BACK = "Back"
NOT_BACK = "Not Back"


def status_label(has_usage: Column) -> Column:
    """Return ``Back`` where ``has_usage`` is true and ``Not Back`` where it is false or null."""
    return F.when(has_usage, BACK).otherwise(NOT_BACK)


def label_account_status(submissions: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the output of ``get_first_submissions`` with each account's ``n_reads`` and ``status``.

    ``reads`` must have normalized account keys. Any read, even an invalid one, marks an account as ``Back``.
    """
    accounts = get_first_submissions(submissions).join(
        count_reads_per_account(reads), ACCOUNT_KEY, "left"
    )
    n_reads = F.coalesce("n_reads", F.lit(0))
    return accounts.withColumns(
        {"n_reads": n_reads, "status": status_label(n_reads > 0)}
    )


def with_first_response(accounts: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``description`` and ``reason`` from each account's first response (EDI 814), if any.

    ``responses`` must have normalized account keys.
    """
    first_responses = first_by(
        responses, ACCOUNT_KEY, READING_ORDER, "description", "reason"
    )
    return accounts.join(first_responses.drop(*READING_ORDER), ACCOUNT_KEY, "left")


def compute_rfp_completeness(submissions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute ``first_row``, ``n_submissions``, ``n_accounts``, ``not_back`` and ``joined_reads`` per named RFP.

    ``accounts`` is the output of ``label_account_status``. An account is counted only under its first
    submission, but its reads are counted under every submission. Reads are pre-aggregated to counts, which
    avoids a many-to-many join with submissions.
    """
    read_counts = accounts.selectExpr(*ACCOUNT_KEY, "row_no AS account_row", "n_reads")
    return (
        join_skewed(
            submissions.filter("rfp_name IS NOT NULL"), read_counts, ACCOUNT_KEY
        )
        .groupBy(*RFP_KEY)
        .agg(
            F.expr("min(row_no) AS first_row"),
            F.expr("count(*) AS n_submissions"),
            F.expr("count_if(row_no = account_row) AS n_accounts"),
            F.expr("count_if(row_no = account_row AND n_reads = 0) AS not_back"),
            F.expr("sum(n_reads) AS joined_reads"),
        )
    )
