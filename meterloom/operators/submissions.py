"""Clean and aggregate the pricing desk's manually maintained submission sheets, which list accounts by RFP."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.dates import parse_date
from meterloom.functions.text import strip_space, tidy_rfp_name
from meterloom.keys import ACCOUNT_KEY, RFP_KEY
from meterloom.operators.profiles import key_typed_accounts, with_profile
from meterloom.toolkit.joins import materialize_small_table
from meterloom.toolkit.ordering import forward_fill

# The pricing desk enters these only on an RFP's first row; blank cells inherit the value above.
FORWARD_FILL_COLUMNS = ["day_submitted", "rfp_name", "broker"]


def select_account_rows(submissions: DataFrame) -> DataFrame:
    """Select the raw values of the four sheet columns that a run uses, dropping blank and heading rows."""
    return submissions.filter("account IS NOT NULL").select(
        "utility", "row_no", "account", *FORWARD_FILL_COLUMNS
    )


def compute_sheet_stats(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each utility's latest submission date (``latest_day``) and number of account rows (``n_rows``).

    Forward filling introduces no new dates, so this runs on the raw sheets and shuffles only partial aggregates.
    """
    sheet_stats = (
        select_account_rows(submissions)
        .groupBy("utility")
        .agg(
            F.max(parse_date("day_submitted")).alias("latest_day"),
            F.count("*").alias("n_rows"),
        )
    )
    return materialize_small_table(with_profile(sheet_stats, profiles))


def normalize_submissions(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows that have an account, with account keys and names normalized and the date parsed."""
    return key_typed_accounts(select_account_rows(submissions), profiles).select(
        "utility",
        "row_no",
        "account",
        parse_date("day_submitted").alias("day_submitted"),
        tidy_rfp_name("rfp_name").alias("rfp_name"),
        strip_space("broker").alias("broker"),
    )


def clean_submissions(
    submissions: DataFrame, profiles: DataFrame, max_sheet_rows: int | None = None
) -> DataFrame:
    """Normalize the sheets, then forward-fill the submission date, RFP name and broker independently.

    Rows without an account are dropped first, so headings never propagate to the rows below. An unparseable
    date is treated as blank, whereas a name that normalizes to an empty string counts as a value.
    ``max_sheet_rows`` is the largest row count of any utility, if known.
    """
    normalized = normalize_submissions(submissions, profiles)
    return forward_fill(
        normalized, ["utility"], "row_no", FORWARD_FILL_COLUMNS, max_sheet_rows
    )


def get_first_submissions(submissions: DataFrame) -> DataFrame:
    """Return each account's first submission in sheet order, with its ``n_submissions``.

    The first submission determines which RFP the account's status is reported under.
    """
    first_values = [
        F.min_by(column, "row_no").alias(column) for column in FORWARD_FILL_COLUMNS
    ]
    return submissions.groupBy(*ACCOUNT_KEY).agg(
        F.min("row_no").alias("row_no"),
        *first_values,
        F.count("*").alias("n_submissions")
    )


def list_rfps(submissions: DataFrame) -> DataFrame:
    """Return the named RFPs in the cleaned submissions, with the ``first_row`` on which each appears."""
    return (
        submissions.filter("rfp_name IS NOT NULL")
        .groupBy(*RFP_KEY)
        .agg(F.min("row_no").alias("first_row"))
    )


def get_usage_attribution(submissions: DataFrame) -> DataFrame:
    """Return each account's ``n_submissions`` under named RFPs and the RFP that its usage is attributed to."""
    return (
        submissions.filter("rfp_name IS NOT NULL")
        .groupBy(*ACCOUNT_KEY)
        .agg(F.min("rfp_name").alias("rfp_name"), F.count("*").alias("n_submissions"))
    )
