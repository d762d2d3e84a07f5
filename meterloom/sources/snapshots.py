"""Read account snapshots: CSV exports of each account's capacity tag (peak demand)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.functions.amounts import parse_decimal
from meterloom.functions.dates import date_key, parse_date
from meterloom.functions.paths import parent_folder
from meterloom.sources.inputs import Inputs
from meterloom.toolkit.joins import join_small, materialize_small_table

_SNAPSHOT_SCHEMA = (
    "row_id string, account string, date string, capacity_tag string, site string"
)
_CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}


def load_snapshots(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    """Return the parsed rows of each utility's latest snapshot, and which of those files were rejected."""
    latest_files_df = get_latest_snapshot_files(
        inputs["snapshot_files"], inputs["utility_profiles"]
    )
    rejected_df = find_rejected_snapshots(inputs["snapshot_lines"], latest_files_df)
    return (
        parse_snapshot_rows(inputs["snapshot_lines"], latest_files_df, rejected_df),
        rejected_df,
    )


def get_latest_snapshot_files(files_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Return the latest CSV file directly under each utility's snapshot folder. Utilities may share a folder."""
    latest_per_folder_df = (
        files_df.filter(F.col("path").contains("/") & F.col("path").endswith(".csv"))
        .groupBy(parent_folder("path").alias("snapshot_folder"))
        .agg(F.max(F.struct("modified_at", "path")).alias("file"))
    )
    latest_files_df = join_small(
        latest_per_folder_df, profiles_df, ["snapshot_folder"], "utility"
    )
    return materialize_small_table(
        latest_files_df.select("utility", "file.path", "file.modified_at")
    )


def find_rejected_snapshots(
    lines_df: DataFrame, latest_files_df: DataFrame
) -> DataFrame:
    """Return the latest files that contain unparseable dates, with the count and the first invalid line number."""
    invalid_df = _parse(lines_df, latest_files_df).filter(
        F.isnotnull("date") & parse_date("date").isNull()
    )
    return materialize_small_table(
        invalid_df.groupBy("utility", "path").agg(
            F.count("*").alias("bad_dates"), F.min("line_no").alias("first_bad_line")
        )
    )


def parse_snapshot_rows(
    lines_df: DataFrame, latest_files_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Parse the lines of the latest files into columns. ``file_ok`` is false for every row of a rejected file."""
    return join_small(
        _parse(lines_df, latest_files_df),
        rejected_df,
        ["utility"],
        "bad_dates",
        how="left",
    ).select(
        "utility",
        "path",
        "line_no",
        "row_id",
        "account",
        date_key(parse_date("date")).alias("date_key"),
        parse_decimal("capacity_tag").alias("capacity_tag"),
        "site",
        F.isnull("bad_dates").alias("file_ok"),
    )


def _parse(lines_df: DataFrame, latest_files_df: DataFrame) -> DataFrame:
    # Expand the struct with a generator so from_csv runs once per line, no matter how many fields are used.
    fields = F.inline(F.array(F.from_csv("line", _SNAPSHOT_SCHEMA, _CSV_QUOTE_OPTIONS)))
    return join_small(lines_df, latest_files_df, ["path"], "utility").select(
        "utility", "path", "line_no", fields
    )
