"""Read the pricing desk's submission workbooks, which contain one sheet per utility."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.sources.workbooks import (
    UNREADABLE,
    get_cell,
    decode_sheets,
    get_sheet_log,
    get_sheet_rows,
    rebalance_files,
)
from meterloom.toolkit.joins import (
    MAX_SMALL_TABLE_ROWS,
    join_skewed,
    materialize_small_table,
)
from meterloom.toolkit.ordering import number_rows

# Required headers of a submission sheet, mapped to their output column names.
SUBMISSION_HEADERS = {
    "AccountNumber": "account",
    "Day Submitted": "day_submitted",
    "RFP Name": "rfp_name",
    "Broker": "broker",
}

_ROW_NUMBERS_PER_WORKBOOK = 1 << 24


def decode_master_workbooks(
    workbooks_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Run ``decode_sheets`` on every sheet named after a utility, and rename ``sheet`` to ``utility``."""
    sheet_names = profiles_df.agg(F.collect_list("utility")).scalar()
    files_df = rebalance_files(workbooks_df.select("path", "content"))
    return decode_sheets(
        files_df, sheet_names, only=list(SUBMISSION_HEADERS)
    ).withColumnRenamed("sheet", "utility")


def extract_submission_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the cell text of rows with a value in any required column, from sheets that have all four columns."""
    columns = [
        get_cell(header).alias(name) for header, name in SUBMISSION_HEADERS.items()
    ]
    rows_df = get_sheet_rows(decoded_df).select("path", "utility", "row_no", *columns)
    return rows_df.filter(F.coalesce(*SUBMISSION_HEADERS.values()).isNotNull())


def find_workbook_errors(decoded_df: DataFrame) -> DataFrame:
    """Return the unreadable workbooks and the sheets that are missing a required column."""
    log_df = get_sheet_log(decoded_df)
    unreadable_df = log_df.filter(F.col("outcome") == UNREADABLE).select(
        "path", F.col("outcome").alias("problem")
    )
    missing_headers_df = log_df.filter(F.size(_missing_headers()) > 0).select(
        "path",
        "utility",
        F.concat(F.lit("lacks "), F.array_join(_missing_headers(), ", ")).alias(
            "problem"
        ),
    )
    return missing_headers_df.unionByName(
        unreadable_df.distinct(), allowMissingColumns=True
    )


def concat_submission_sheets(rows_df: DataFrame) -> DataFrame:
    """Combine sheet rows into the ``submissions`` schema, with ``row_no`` increasing across workbooks in path order."""
    sheets_df = materialize_small_table(rows_df.select("utility", "path").distinct())
    max_group_size = MAX_SMALL_TABLE_ROWS if sheets_df.isLocal() else None
    numbered_sheets_df = number_rows(
        sheets_df, ["utility"], ["path"], "book_no", largest_group=max_group_size
    )
    row_no = F.col("book_no") * _ROW_NUMBERS_PER_WORKBOOK + F.col("row_no")
    return join_skewed(rows_df, numbered_sheets_df, ["utility", "path"]).select(
        "utility", row_no.alias("row_no"), *SUBMISSION_HEADERS.values()
    )


def _missing_headers() -> Column:
    return F.array_except(F.lit(list(SUBMISSION_HEADERS)), "header")
