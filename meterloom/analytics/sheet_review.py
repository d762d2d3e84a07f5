"""Data quality checks for hand-maintained submission sheets: what a run silently fixes, forward-fills or ignores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.dates import parse_date
from meterloom.functions.text import strip_space, tidy_rfp_name
from meterloom.operators.profiles import with_profile
from meterloom.operators.submissions import (
    FORWARD_FILL_COLUMNS,
    select_account_rows,
    normalize_submissions,
)
from meterloom.settings import RunSettings
from meterloom.toolkit.ordering import forward_fill


def trace_cell_sources(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the cleaned submissions with the source row number of each date, RFP and broker value."""
    source_rows = {
        f"{column}_row": F.when(F.isnotnull(column), F.col("row_no"))
        for column in FORWARD_FILL_COLUMNS
    }
    normalized = normalize_submissions(submissions, profiles).withColumns(source_rows)
    return forward_fill(
        normalized, ["utility"], "row_no", [*FORWARD_FILL_COLUMNS, *source_rows]
    )


def find_forward_filled_dates(submissions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the rows whose ``typed_day`` cannot be parsed, with their forward-filled ``day_submitted``."""
    dated_rows = with_profile(select_account_rows(submissions), profiles).filter(
        "day_submitted IS NOT NULL"
    )
    raw_dates = dated_rows.selectExpr("utility", "row_no", "day_submitted AS typed_day")
    parsed = raw_dates.withColumn("day_submitted", parse_date("typed_day"))
    return forward_fill(parsed, ["utility"], "row_no", ["day_submitted"]).filter(
        parse_date("typed_day").isNull()
    )


def find_sheet_warnings(
    submissions: DataFrame, profiles: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the cells that the pricing desk should correct, each with a ``warning`` and its raw ``typed`` value.

    ``lost_heading``: an RFP is named on a row without an account, so its accounts are assigned to the previous RFP.
    ``future_day``: a date after the run date shifts the utility's entire lookback window.
    ``blank_name``: a punctuation-only name produces a report with an empty name.
    ``not_a_number``, ``too_long``: the utility is unlikely to recognize the account number.
    """
    account = strip_space("account")
    has_account = F.isnotnull("account")
    checks = [
        ("lost_heading", "rfp_name", ~has_account & F.isnotnull("rfp_name")),
        (
            "future_day",
            "day_submitted",
            has_account & (parse_date("day_submitted") > settings.dated().run_date),
        ),
        ("blank_name", "rfp_name", has_account & (tidy_rfp_name("rfp_name") == "")),
        ("not_a_number", "account", ~account.rlike(r"\A\d+\z")),
        ("too_long", "account", F.length(account) > F.col("acct_len")),
    ]
    findings = [
        F.when(
            condition,
            F.struct(F.lit(warning).alias("warning"), F.col(column).alias("typed")),
        )
        for warning, column, condition in checks
    ]
    rows = with_profile(submissions, profiles, "acct_len").select(
        "utility", "row_no", F.inline(F.array(*findings))
    )
    return rows.filter("warning IS NOT NULL")
