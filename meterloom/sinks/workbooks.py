"""Write one five-sheet workbook per report on the executors.

Each workbook is written by a single task, so its size must be bounded. A report that exceeds the sheet
row limit is split into multiple part files, which can be written by separate tasks.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.amounts import parse_decimal, total
from meterloom.functions.paths import (
    WORKBOOK_SUFFIX,
    parent_folder,
    partial_report_title,
)
from meterloom.keys import RFP_KEY
from meterloom.session import get_shuffle_partitions
from meterloom.sinks.sheets import SHEETS, SORT_COLUMNS, ReportSheets
from meterloom.sinks.tables import Table
from meterloom.sinks.xlsx import (
    file_exists,
    pack_workbook,
    write_file_atomically,
    render_rows,
)
from meterloom.sources.workbooks import decode_sheets
from meterloom.toolkit.folders import to_absolute_uri, resolve_arrow_path
from meterloom.toolkit.grouping import compute_task_count
from meterloom.toolkit.joins import join_small, materialize_small_table
from meterloom.toolkit.ordering import number_rows
from meterloom.toolkit.staging import stage

# XLSX allows 1,048,576 rows per sheet, including the header.
MAX_DATA_ROWS = 1_048_575

# Matches names that common file systems reject or hide, and the tilde, which is reserved for this module's suffixes.
_UNSAFE_NAME_PATTERN = (
    r'[\\/:*?"<>|~\p{Cntrl}]|\A[._]|\A\z|\A(?=(?i:con|prn|aux|nul|com\d|lpt\d)(\.|\z))'
)
_MAX_NAME_BYTES = 180

# The usage and time series sheets have many rows per account; the others have one.
_LONG_SHEETS = 2

_FILE_KEY = [*RFP_KEY, "part"]
_SHEET_ROW_COLUMNS = ["path", "sheet_no", "cells", "number_cells", "date_cells"]


class ReportWorkbooks:
    """Reads and writes the report workbooks under ``root``.

    The ``files`` table records the path of each report part. ``begun`` records the same paths before
    writing starts, to distinguish files left by an interrupted run from published reports.
    """

    def __init__(
        self, spark: SparkSession, root: str, rows_per_sheet: int = MAX_DATA_ROWS
    ):
        if not 0 < rows_per_sheet <= MAX_DATA_ROWS:
            raise ValueError(f"rows_per_sheet must lie between 1 and {MAX_DATA_ROWS}")
        schema = "utility string, rfp_name string, report_path string, part bigint, path string"
        self.files = Table(spark, f"{root}/workbook_files", schema)
        self.begun = Table(spark, f"{root}/workbooks_begun", schema)
        self._spark = spark
        self._root_uri = to_absolute_uri(spark, str(root))
        self._rows_per_sheet = rows_per_sheet

    def write(
        self, sheets: ReportSheets, reports: DataFrame, existing_reports: DataFrame
    ) -> None:
        """Write ``reports``: utility, RFP, ``not_back``, ``report_path`` and the ``longest_sheet`` row count.

        ``sheets`` must contain the rows of exactly these reports, and ``existing_reports`` has the ``path``
        of each earlier report. Existing files are not overwritten.
        """
        n_parts = F.greatest(
            F.ceil(F.col("longest_sheet") / self._rows_per_sheet), F.lit(1)
        )
        parts = _with_stem(reports, existing_reports).withColumn(
            "part", F.explode(F.sequence(F.lit(1), n_parts))
        )
        files = self.begun.append(
            parts.select(*RFP_KEY, "report_path", "part", _part_path().alias("path"))
        )

        # Only header rows carry the file path, which avoids joining it onto every data row.
        headers = sheets.headers(files).select(*_FILE_KEY, *_SHEET_ROW_COLUMNS)
        data_rows = self._assign_parts(
            sheets.bodies(),
            oversized=materialize_small_table(
                files.filter("part = 2").select(*RFP_KEY)
            ),
        )
        (n_rows,) = reports.agg(total("longest_sheet") * _LONG_SHEETS).first()
        self._write_rows(
            data_rows.unionByName(headers, allowMissingColumns=True),
            n_rows,
            sheets.options.real_dates,
        )
        self.files.append(files.join(self.files.read(), "path", "left_anti"))

    def read_files(self) -> DataFrame:
        """Return the ``files`` table with the binary ``content`` of the file at each ``path``."""
        root_uri = self._root_uri

        def load_contents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_path(root_uri)
            for batch in batches:
                for index, path in enumerate(batch["path"].to_pylist()):
                    with filesystem.open_input_stream(f"{root}/{path}") as stream:
                        yield batch.slice(index, 1).append_column(
                            "content", pa.array([stream.read()])
                        )

        files = self.files.read().repartition(
            get_shuffle_partitions(self._spark), "path"
        )
        return files.mapInArrow(
            load_contents, f"{files.schema.toDDL()}, content binary"
        )

    def outline(self) -> DataFrame:
        """Read the workbooks and return each sheet's ``header`` and ``data_rows`` count across a report's parts."""
        sheet_names = F.lit(list(SHEETS))
        return (
            decode_sheets(self.read_files(), sheet_names, "outline")
            .groupBy(
                *RFP_KEY,
                F.array_position(sheet_names, F.col("sheet"))
                .cast("int")
                .alias("sheet_no"),
                F.col("sheet").alias("sheet_name"),
                "report_path",
            )
            .agg(
                F.max(F.array_join("header", ",")).alias("header"),
                F.sum("data_rows").alias("data_rows"),
            )
        )

    def column_census(self) -> DataFrame:
        """Read the workbooks and return statistics for each non-empty column across a report's parts.

        ``n_cells`` counts the cells below the ``header``. ``date_cells`` counts native date cells, including
        the header, and is null for the usage sheet. Amount and day count columns get a ``total``; other
        columns get their minimum and maximum as ``least_text`` and ``greatest_text``.
        """
        decoded = decode_sheets(self.read_files(), F.lit(list(SHEETS)), "formats")
        cells = decoded.select(
            *RFP_KEY, "report_path", "sheet", "cells", "dates"
        ).withColumn("header", F.explode(F.coalesce(F.map_keys("cells"), "dates")))
        header = F.col("header")
        text = F.col("cells")[F.col("header")]
        in_usage_sheet = F.col("sheet") == "867 Data"
        is_label = (F.col("sheet") == "Acct_Data") | header.isin(
            "RFP_Name", "AccountNumber", "attr"
        )
        is_amount = F.when(in_usage_sheet, header == "ProjectedUsage").otherwise(
            ~is_label
        )
        column_stats = cells.groupBy(*RFP_KEY, "report_path", "sheet", "header").agg(
            F.count(text).alias("n_cells"),
            F.when(
                ~in_usage_sheet, F.count_if(F.array_contains("dates", header))
            ).alias("date_cells"),
            F.sum(F.when(is_amount, parse_decimal(text))).alias("total"),
            F.min(F.when(~is_amount, text)).alias("least_text"),
            F.max(F.when(~is_amount, text)).alias("greatest_text"),
        )
        return column_stats.filter("n_cells > 0").withColumnRenamed(
            "sheet", "sheet_name"
        )

    def _assign_parts(self, data_rows: DataFrame, oversized: DataFrame) -> DataFrame:
        """Add each row's ``part`` number. Only oversized reports need row numbering; the rest use part 1."""
        if oversized.isEmpty():
            return data_rows.withColumn("part", F.lit(1))
        # Materialize the rows so the two branches below do not each recompute the upstream shuffles.
        data_rows = stage(data_rows, "sheet-rows")
        single_part_rows = join_small(
            data_rows, oversized, RFP_KEY, how="left_anti"
        ).withColumn("part", F.lit(1))
        numbered_rows = number_rows(
            join_small(data_rows, oversized, RFP_KEY),
            [*RFP_KEY, "sheet_no"],
            list(SORT_COLUMNS),
            "part",
        )
        return single_part_rows.unionByName(
            numbered_rows.withColumn(
                "part", F.ceil(F.col("part") / self._rows_per_sheet)
            )
        )

    def _write_rows(self, rows: DataFrame, n_rows: int, has_dates: bool) -> None:
        root_uri = self._root_uri
        sheet_names = list(SHEETS)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = resolve_arrow_path(root_uri)
            for path, file_chunks in groupby(
                _render_sheet_chunks(batches), itemgetter(0)
            ):
                if not file_exists(filesystem, f"{root}/{path}"):
                    sheets = (
                        (sheet_names[sheet_no - 1], map(itemgetter(2), sheet_chunks))
                        for sheet_no, sheet_chunks in groupby(
                            file_chunks, itemgetter(1)
                        )
                    )
                    write_file_atomically(
                        filesystem, f"{root}/{path}", pack_workbook(sheets, has_dates)
                    )
                    yield pa.record_batch({"path": [path]})

        (
            rows.repartition(
                max(
                    get_shuffle_partitions(self._spark),
                    compute_task_count(self._spark, n_rows),
                ),
                *_FILE_KEY,
            )
            .sortWithinPartitions(
                F.xxhash64(*_FILE_KEY),
                *_FILE_KEY,
                "sheet_no",
                F.isnull("path"),
                *SORT_COLUMNS,
            )
            .select(*_SHEET_ROW_COLUMNS)
            .mapInArrow(write_partition, "path string")
            .write.format("noop")
            .mode("append")
            .save()
        )


def _render_sheet_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.StringArray]]:
    """Number and render each batch of sorted rows, then split it into per-sheet chunks at the header rows."""
    path, last_row_number = None, 0
    for batch in batches:
        index = np.arange(batch.num_rows)
        is_header = batch["path"].is_valid().to_numpy(zero_copy_only=False)
        row_numbers = (
            index
            + 1
            - np.maximum.accumulate(np.where(is_header, index, -last_row_number))
        )
        last_row_number = row_numbers[-1]
        cell_masks = batch["number_cells"].to_numpy(), batch["date_cells"].to_numpy()
        rendered = render_rows(batch["cells"], row_numbers, *cell_masks)
        for start, end in pairwise(
            sorted({0, *index[is_header].tolist(), batch.num_rows})
        ):
            path = batch["path"][start].as_py() or path
            yield path, batch["sheet_no"][start].as_py(), rendered[start:end]


def _with_stem(reports: DataFrame, existing_reports: DataFrame) -> DataFrame:
    """Add ``stem``, the output path without its extension.

    A report is normally stored at its ``report_path``. Unsafe or overlong names are sanitized or truncated
    and suffixed with a hash of the original name. Paths that collide case-insensitively also get the suffix.
    """
    paths = existing_reports.select("path").unionByName(
        reports.select(F.col("report_path").alias("path"))
    )
    colliding_paths = (
        paths.groupBy(F.lower("path").alias("folded")).count().filter("count > 1")
    )
    safe_name = F.regexp_replace("rfp_name", _UNSAFE_NAME_PATTERN, "-")
    is_too_long = F.octet_length(safe_name) > _MAX_NAME_BYTES
    short_name = F.when(
        is_too_long, safe_name.substr(1, _MAX_NAME_BYTES // 4)
    ).otherwise(safe_name)
    hash_suffix = F.concat(F.lit("~"), F.sha2("rfp_name", 256).substr(1, 16))
    suffix = F.when(
        (short_name != F.col("rfp_name")) | F.isnotnull("count"), hash_suffix
    ).otherwise("")
    folder = F.regexp_replace(
        parent_folder("report_path"), r"(?<![^/])\.\.(?![^/])", "--"
    )
    title = F.when(
        F.col("not_back") > 0, partial_report_title(short_name, "not_back")
    ).otherwise(short_name)
    stem = F.concat(folder, F.lit("/"), title, suffix)
    return (
        reports.withColumn("folded", F.lower("report_path"))
        .join(colliding_paths, "folded", "left")
        .select(*reports.columns, stem.alias("stem"))
    )


def _part_path() -> Column:
    part_suffix = F.when(
        F.col("part") > 1, F.format_string("~part%s", "part")
    ).otherwise("")
    return F.concat("stem", part_suffix, F.lit(WORKBOOK_SUFFIX))
