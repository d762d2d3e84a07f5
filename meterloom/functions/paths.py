"""File path parsing and report naming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions import ColumnOrName, as_column

WORKBOOK_SUFFIX = ".xlsx"


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def partial_report_title(rfp_name: ColumnOrName, n_missing: ColumnOrName) -> Column:
    """Build the title of a report with ``n_missing`` missing accounts, such as ``Acme - (2)``."""
    return F.concat(
        rfp_name, F.lit(" - ("), as_column(n_missing).cast("string"), F.lit(")")
    )


def report_path(
    output_folder: ColumnOrName, quarter: ColumnOrName, title: ColumnOrName
) -> Column:
    """Build the unescaped path that identifies a report: ``<output folder>/<quarter>/<title>.xlsx``."""
    return F.concat_ws(
        "/", output_folder, quarter, F.concat(title, F.lit(WORKBOOK_SUFFIX))
    )
