"""Decode a DataFrame of workbook files into a DataFrame of sheet rows.

Zipped workbooks are not splittable, so decoding is parallelized across files; the format caps a sheet at
about a million rows. Python only extracts cell text. The values are interpreted in Spark.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import chain
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterloom.session import get_shuffle_partitions
from meterloom.sources.xlsx import DateText, Workbook

LOADED = "loaded"
NO_SHEET = "no_sheet"
UNREADABLE = "unreadable"

DetailLevel = Literal["formats", "rows", "counts", "header", "outline"]

# Decoded rows use a few dozen times the workbook's file size in memory.
MAX_BUFFERED_FILE_BYTES = 4 << 20

_DECODED_SCHEMA = (
    "sheet string, outcome string, header array<string>, data_rows bigint, row_no bigint, "
    "cells map<string, string>, dates array<string>"
)
_ROWS_PER_BATCH = 20_000
_TASKS_PER_CORE = 4


def rebalance_files(files_df: DataFrame) -> DataFrame:
    """Repartition files if the scan would leave cores idle, since decoding costs far more than the shuffle.

    A scan of a large table already has enough partitions, so its content is not shuffled.
    """
    spark = files_df.sparkSession
    target_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    if files_df.rdd.getNumPartitions() >= target_partitions:
        return files_df
    return files_df.repartition(
        min(target_partitions, get_shuffle_partitions(spark)), "path"
    )


def decode_sheets(
    files_df: DataFrame,
    sheet_names: Column,
    detail: DetailLevel = "rows",
    only: Collection[str] = (),
) -> DataFrame:
    """Decode the sheets listed in the array column ``sheet_names`` from each file's ``content``.

    All other columns of ``files_df`` are passed through. Each file and ``sheet`` produces one log row with
    ``outcome``, ``header`` and ``data_rows``. ``detail`` controls how the data rows are handled:

    - ``rows``: emit each data row with its ``row_no`` and its ``cells`` keyed by header. For duplicate
      headers, the leftmost column is used.
    - ``formats``: like ``rows``, and ``dates`` lists the headers of date-formatted cells in each data or header row.
    - ``counts``: only count the data rows.
    - ``header``: only check the data rows for corruption.
    - ``outline``: count the data rows using a fast path that is valid for workbooks written by this library.

    A corrupt file is logged as unreadable and produces no data rows. If ``only`` lists any headers, all
    other cells are skipped, and a sheet missing one of those headers produces no data rows.
    """
    passthrough_cols = [column for column in files_df.columns if column != "content"]
    decoded_schema = StructType.fromDDL(_DECODED_SCHEMA)
    arrow_schema = to_arrow_schema(decoded_schema)

    def build_batch(
        source_batch: pa.RecordBatch, source_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        decoded_arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*records), arrow_schema)
        ]
        passthrough_arrays = (
            source_batch.select(passthrough_cols).take(source_indices).columns
        )
        return pa.RecordBatch.from_arrays(
            [*passthrough_arrays, *decoded_arrays],
            [*passthrough_cols, *arrow_schema.names],
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, records = [], []
            for index, (content, names) in enumerate(
                zip(batch["content"], batch["_sheets"])
            ):
                for record in _decode_file(
                    content.as_py(), names.as_py(), detail, only
                ):
                    source_indices.append(index)
                    records.append(record)
                    if len(records) == _ROWS_PER_BATCH:
                        yield build_batch(batch, source_indices, records)
                        source_indices, records = [], []
            if records:
                yield build_batch(batch, source_indices, records)

    return files_df.withColumn("_sheets", sheet_names).mapInArrow(
        decode_partition,
        StructType([*files_df.drop("content").schema, *decoded_schema]),
    )


def get_sheet_log(decoded_df: DataFrame) -> DataFrame:
    """Return the log rows, one per file and sheet."""
    return decoded_df.where("row_no IS NULL")


def get_sheet_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows, excluding headers and log rows."""
    return decoded_df.where("row_no IS NOT NULL")


def get_cell(header: str) -> Column:
    """Return the cell text for ``header``, or null if the cell is empty or the sheet has no such column."""
    return F.try_element_at("cells", F.lit(header))


def _decode_file(
    content: bytes, sheet_names: list[str], detail: DetailLevel, only: Collection[str]
) -> Iterable[tuple]:
    """Decode a file, validating all requested sheets before emitting rows. Files too large to buffer are read twice."""

    def iter_records(level: DetailLevel) -> Iterator[tuple]:
        return chain.from_iterable(
            _decode_sheet(workbook, sheet, level, only) for sheet in sheet_names
        )

    try:
        workbook = Workbook(content)
        if detail not in ("formats", "rows") or len(content) <= MAX_BUFFERED_FILE_BYTES:
            return list(iter_records(detail))
        list(iter_records("counts"))
        return iter_records(detail)
    except MemoryError:
        raise
    except Exception:
        # Catch broadly: the zip, deflate and XML layers each raise different exceptions on corrupt input.
        return [(sheet, UNREADABLE, None, 0, None, None, None) for sheet in sheet_names]


def _decode_sheet(
    workbook: Workbook, sheet: str, detail: DetailLevel, only: Collection[str]
) -> Iterator[tuple]:
    if sheet not in workbook.sheets:
        yield sheet, NO_SHEET, None, 0, None, None, None
        return
    rows = workbook.rows(sheet)
    row_no, header_cells = next(rows, (1, {}))
    if row_no > 1:
        rows, header_cells = chain([(row_no, header_cells)], rows), {}

    row_count = None
    if detail == "header":
        workbook.check(sheet)
    elif detail == "outline":
        row_count = workbook.count_rows(sheet) - 1
    else:
        column_by_header, row_count = {
            header_cells[column]: column
            for column in sorted(header_cells, reverse=True)
        }, 0
        emit_rows = detail != "counts" and column_by_header.keys() >= set(only)
        column_by_header = {
            name: column
            for name, column in column_by_header.items()
            if name in only or not only
        }
        for row_no, cells in rows:
            row_count += 1
            if emit_rows:
                named_cells = [
                    (name, cells[column])
                    for name, column in column_by_header.items()
                    if column in cells
                ]
                date_headers = (
                    [name for name, text in named_cells if isinstance(text, DateText)]
                    if detail == "formats"
                    else None
                )
                yield sheet, None, None, None, row_no, named_cells, date_headers
    header = [header_cells[column] for column in sorted(header_cells)]
    yield sheet, LOADED, header, row_count, None, None, [
        name for name in header if isinstance(name, DateText)
    ]
