from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from meterloom.sinks.tables import Table
from meterloom.sources.workbooks import MAX_BUFFERED_FILE_BYTES, decode_sheets
from meterloom.sources.xlsx import Workbook
from tests.support import assert_rows_equal, frame
from tests.xlsx_files import make_workbook

SUBMISSION_HEADER = ["AccountNumber", "Day Submitted", "RFP Name", "Broker"]


def test_parses_all_cell_types():
    cells = {
        '<c t="s"><v>0</v></c>': " rich text",
        '<c t="inlineStr"><is><t>a&amp;b_x000D__x005F_x0041_</t></is></c>': "a&b\r_x0041_",
        "<c><v>1234567890123456789012</v></c>": "1234567890123456789012",
        '<c s="1"><v>45306.75</v></c>': "2024-01-15",
        '<c s="2"><v>59</v></c>': "1900-02-28",
        '<c s="3"><v>45306</v></c>': "45306",
        '<c s="1"><v>99999999</v></c>': "99999999",
        '<c t="str"><f>A1</f><v>computed</v></c>': "computed",
        '<c t="d"><v>2024-01-15T10:00:00</v></c>': "2024-01-15",
        '<c t="b"><v>1</v></c>': "TRUE",
        '<c t="e"><v>#VALUE!</v></c>': None,
        '<c t="s"><v>1</v></c>': None,
        '<c s="1"/>': None,
    }
    strings = "<si><r><rPr><b/></rPr><t> rich</t></r><r><t> text</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    xml = f'<row>{"".join(cells)}</row><row r="5"><c r="AB5"><v>7</v></c><c><v>8</v></c></row><row r="6"/>'
    first_row = {
        column: text for column, text in enumerate(cells.values(), start=1) if text
    }
    assert list(Workbook(make_workbook({"S": xml}, strings)).rows("S")) == [
        (1, first_row),
        (5, {28: "7", 29: "8"}),
    ]


def test_supports_1904_date_system():
    content = make_workbook(
        {"S": '<row><c s="1"><v>1</v></c></row>'}, settings='<workbookPr date1904="1"/>'
    )
    assert list(Workbook(content).rows("S")) == [(1, {1: "1904-01-02"})]


def test_decodes_sheet_spanning_multiple_batches(spark):
    content = make_workbook({"S": [["n"], *([i] for i in range(45_000))]})
    decoded_df = decode_sheets(
        frame(spark, "path string, content binary", [("a", content)]), F.lit(["S"])
    )
    assert decoded_df.filter("int(cells['n']) = row_no - 2").count() == 45_000


def test_large_file_is_decoded_atomically(spark):
    rows_xml = f'<row><c t="str"><v>{"x" * 1_000}</v></c></row>' * 5_000
    # The last cell of the second file is deliberately corrupt.
    xml_by_path = {
        "sound": rows_xml,
        "damaged": rows_xml + '<row><c t="s"><v>9</v></c></row>',
    }
    workbooks = [(path, make_workbook({"S": xml})) for path, xml in xml_by_path.items()]
    assert all(len(content) > MAX_BUFFERED_FILE_BYTES for _, content in workbooks)
    decoded_df = decode_sheets(
        frame(spark, "path string, content binary", workbooks), F.lit(["S"])
    )
    outcomes_df = decoded_df.groupBy("path").agg(F.max("outcome"), F.count("row_no"))
    assert_rows_equal(
        outcomes_df, [("sound", "loaded", 4_999), ("damaged", "unreadable", 0)]
    )


def test_sheet_without_first_row_has_empty_header(spark):
    files_df = frame(
        spark,
        "path string, content binary",
        [("a", make_workbook({"S": [[], ["x"], ["y"]], "T": []}))],
    )
    decoded_df = decode_sheets(files_df, F.lit(["S", "T"]), "counts")
    assert_rows_equal(
        decoded_df.select("sheet", "header", "data_rows"), [("S", [], 2), ("T", [], 0)]
    )
