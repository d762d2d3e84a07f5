"""Decide which reports to publish and build the ledger of published reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.paths import (
    file_name,
    parent_folder,
    partial_report_title,
    report_path,
)
from meterloom.keys import RFP_KEY
from meterloom.operators.profiles import with_profile
from meterloom.toolkit.joins import join_small, join_skewed
from meterloom.toolkit.ordering import number_rows

PUBLISH = "publish"
EXISTS = "exists"
NO_DATA = "no_data"

_QUARTER_PATTERN = r"\AQ[1-4]_\d{4}\z"
_MISSING_COUNTS_PATTERN = r"(?: - \(\d+\))+\z"
_REPORT_NAME_PATTERN = r"(?s)\A(.*?)(?: - \((\d{1,9})\))?\.xlsx\z"


def with_report_paths(rfps: DataFrame, profiles: DataFrame, quarter: str) -> DataFrame:
    """Add ``quarter``, ``complete_path``, ``partial_path`` and the applicable ``report_path`` to each RFP."""
    path_columns = {
        "quarter": F.lit(quarter),
        "complete_path": report_path("output_folder", F.lit(quarter), "rfp_name"),
        "partial_path": report_path(
            "output_folder",
            F.lit(quarter),
            partial_report_title("rfp_name", "not_back"),
        ),
    }
    rfps_with_paths = with_profile(rfps, profiles, "output_folder").withColumns(
        path_columns
    )
    return rfps_with_paths.withColumn(
        "report_path", F.expr("IF(not_back > 0, partial_path, complete_path)")
    )


def decide(
    completeness: DataFrame,
    profiles: DataFrame,
    existing_reports: DataFrame,
    quarter: str,
) -> DataFrame:
    """Add ``quarter``, ``decision`` and, for reports that are due, ``report_path`` to each RFP.

    ``completeness`` holds each RFP's ``first_row``, ``not_back`` and ``delivered_rows``. ``existing_reports``
    holds the ``path`` of every report published so far. A complete report closes its RFP for the quarter,
    while a partial report only blocks another with the same number of missing accounts. A report due for an
    RFP earlier in the sheet is treated as already published, which keeps report paths unique.
    """
    rfps = with_report_paths(completeness, profiles, quarter)
    published_paths = (
        existing_reports.filter(F.col("path").contains(f"/{quarter}/"))
        .select("path")
        .distinct()
    )
    for report_type in ("complete", "partial"):
        path_lookup = published_paths.selectExpr(
            f"path AS {report_type}_path", f"true AS {report_type}_exists"
        )
        rfps = rfps.join(path_lookup, f"{report_type}_path", "left")
    decision = (
        F.when(F.col("delivered_rows") == 0, NO_DATA)
        .when(F.col("complete_exists") | F.col("partial_exists"), EXISTS)
        .otherwise(PUBLISH)
    )
    decisions = _resolve_path_conflicts(rfps.withColumn("decision", decision))
    due_path = F.when(F.col("decision") == PUBLISH, F.col("report_path"))
    return decisions.select(
        *completeness.columns, "quarter", "decision", due_path.alias("report_path")
    )


def filter_due_reports(decisions: DataFrame) -> DataFrame:
    """Return the RFPs whose decision is ``PUBLISH``."""
    return decisions.filter(F.col("decision") == PUBLISH)


def parse_report_listing(listing: DataFrame, profiles: DataFrame) -> DataFrame:
    """Parse the utility, quarter, RFP name and missing account count from the paths in the output folders.

    Files that are not reports are dropped.
    """
    quarter_folder = parent_folder("path")
    path_parts = {
        "name": file_name("path"),
        "quarter": file_name(quarter_folder),
        "output_folder": parent_folder(quarter_folder),
    }
    files = listing.filter(quarter_folder.contains("/")).withColumns(path_parts)
    report_files = files.filter(
        F.col("quarter").rlike(_QUARTER_PATTERN)
        & F.col("name").rlike(_REPORT_NAME_PATTERN)
    )
    return join_small(report_files, profiles, ["output_folder"], "utility").select(
        "path",
        "modified_at",
        "utility",
        "quarter",
        F.regexp_extract("name", _REPORT_NAME_PATTERN, 1).alias("rfp_name"),
        F.coalesce(
            F.regexp_extract("name", _REPORT_NAME_PATTERN, 2).try_cast("long"), F.lit(0)
        ).alias("not_back"),
    )


def build_ledger_from_listing(listing: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build the report ledger from a file listing.

    ``issue_no`` orders the reports within each RFP and quarter. ``closed`` is true if any of them is complete.
    """
    reports = parse_report_listing(listing, profiles)
    group_keys = [*RFP_KEY, "quarter"]
    closed_flags = reports.groupBy(*group_keys).agg(
        (F.min("not_back") == 0).alias("closed")
    )
    ledger = join_skewed(
        number_rows(reports, group_keys, ["modified_at", "path"], "issue_no"),
        closed_flags,
        group_keys,
    )
    return ledger.select(
        "path", "utility", "quarter", "rfp_name", "not_back", "issue_no", "closed"
    )


def _resolve_path_conflicts(rfps: DataFrame) -> DataFrame:
    """Mark a due RFP as ``EXISTS`` if an earlier RFP in the sheet publishes to its complete or partial path.

    Paths can only collide between RFPs with the same base name, such as ``B`` with one missing account and
    ``B - (1)``. These groups are small and are resolved sequentially, because a skipped RFP must not block
    later ones.
    """

    def append_if_publishable(acc: Column, rfp: Column) -> Column:
        has_conflict = F.exists(
            acc,
            lambda earlier: earlier["report_path"].isin(
                rfp["complete_path"], rfp["partial_path"]
            ),
        )
        return F.when(
            (rfp["decision"] == PUBLISH) & ~has_conflict, F.array_append(acc, rfp)
        ).otherwise(acc)

    rfp_struct = F.struct("first_row", *rfps.drop("first_row").columns)
    name_groups = rfps.groupBy(
        "utility", F.regexp_replace("rfp_name", _MISSING_COUNTS_PATTERN, "")
    ).agg(F.sort_array(F.collect_list(rfp_struct)).alias("rfps"))
    winners = F.aggregate(
        "rfps",
        F.array().cast(name_groups.schema["rfps"].dataType.simpleString()),
        append_if_publishable,
    )
    resolved = name_groups.select("rfps", winners["first_row"].alias("winners")).select(
        "winners", F.inline("rfps")
    )
    is_blocked = (F.col("decision") == PUBLISH) & ~F.array_contains(
        "winners", F.col("first_row")
    )
    return resolved.withColumn(
        "decision", F.when(is_blocked, EXISTS).otherwise(F.col("decision"))
    )
