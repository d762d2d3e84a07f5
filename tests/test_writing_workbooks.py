import zipfile
from xml.dom import minidom

import pytest

from meterloom import Inputs, Publication, ReportArchive
from tests.support import assert_rows_equal, to_sorted_rows, write_tables
from tests.test_pricing_run import ACCOUNT_KEY, SETTINGS, write_example_tables
from tests.xlsx_files import read_workbook, sheet_to_records


def publish(spark, input_dir, output_root, **options) -> ReportArchive:
    archive = ReportArchive(spark, str(output_root), **options)
    Publication(
        Inputs(spark, input_dir), SETTINGS, archive, formats=["workbooks"]
    ).publish()
    return archive


def read_sheet_records(path) -> dict[str, list[dict]]:
    return {
        name: list(sheet_to_records(sheet).values())
        for name, sheet in read_workbook(path.read_bytes(), float).items()
    }


def test_writes_five_expected_sheets_for_example_data(spark, tmp_path):
    output_root = tmp_path / "out 100% & more"
    publish(spark, write_example_tables(tmp_path), output_root)
    report_dir = output_root / "out/U/Q2_2024"
    assert sorted(path.name for path in report_dir.iterdir()) == [
        "Acme  HQ - (1).xlsx",
        "Gamma.xlsx",
    ]

    acme = read_sheet_records(report_dir / "Acme  HQ - (1).xlsx")
    row_key = {"RFP_Name": "Acme  HQ", "AccountNumber": ACCOUNT_KEY}
    assert list(acme) == [
        "Acct_Data",
        "867 Data",
        "cal_summary",
        "tab_summary",
        "ts_data",
    ]
    statuses = [(row["Acct Status"], row.get("Reason")) for row in acme["Acct_Data"]]
    assert statuses == [("Back", None), ("Not Back", "Account not found")]
    assert [row["ProjectedUsage"] for row in acme["867 Data"]] == [
        1260,
        300,
        600,
        9,
        50,
    ]
    assert acme["cal_summary"] == [{**row_key, "1": 310, "2": 840, "3": 620}]
    monthly_usage = {
        "2023-02-28": 1260,
        "2024-01-31": 170,
        "2024-02-29": 450,
        "2024-03-31": 280,
    }
    assert acme["tab_summary"] == [{**row_key, **monthly_usage}]
    assert [(row["attr"], row["month_days"]) for row in acme["ts_data"]] == [
        ("2023-02-28", 28),
        ("2024-02-29", 29),
    ]

    gamma = read_workbook((report_dir / "Gamma.xlsx").read_bytes())
    assert list(gamma["cal_summary"][1].values())[2:] == ["1", "2", "3"]
    assert list(gamma["tab_summary"][1].values())[2:] == ["2024-01-31"]
    with zipfile.ZipFile(report_dir / "Gamma.xlsx") as archive:
        content_types = minidom.parseString(
            archive.read("[Content_Types].xml")
        ).getElementsByTagName("Override")
        parts = {
            name
            for name in archive.namelist()
            if name.startswith("xl/") and name.endswith(".xml")
        }
        assert {item.getAttribute("PartName")[1:] for item in content_types} == parts


def test_special_characters_and_wide_sheets_round_trip(spark, tmp_path):
    remark = (
        ' <a href="x">&amp;</a>\r\n\x00\x1f _x0041_ \N{GRINNING FACE} ' + "long " * 3000
    )
    reads = [
        {
            "account": "1",
            "remark": remark,
            "from_date": "1960-01-01",
            "projected_usage": 1e-7,
        }
    ]
    publish(
        spark,
        write_tables(tmp_path, submissions=[{"account": "1"}], usage_reads=reads),
        tmp_path,
    )
    workbook = read_workbook((tmp_path / "out/U/Q2_2024/A.xlsx").read_bytes(), float)
    assert sheet_to_records(workbook["867 Data"])[2]["Remark"] == remark
    header = workbook["tab_summary"][1]
    amounts = list(workbook["tab_summary"][2].values())[2:]
    boundary_headers = [header[column] for column in ("Z", "AA", "ZZ", "AAA")]
    assert boundary_headers == ["1961-12-31", "1962-01-31", "2018-04-30", "2018-05-31"]
    assert sum(amounts) == pytest.approx(1e-7)


def test_file_names_are_sanitized_and_unique(spark, tmp_path):
    names = ["plain", "Twin", "twin", "a\\b", "a*b", "a-b", "", "..", "_x", "NUL"]
    names += ["工" * 99, "工" * 98 + "x", "b - (1)", "B"]
    submissions = [
        {"account": str(i), "rfp_name": name} for i, name in enumerate(names)
    ]
    reads = [{"account": row["account"]} for row in submissions]
    input_dir = write_tables(
        tmp_path,
        submissions=[*submissions, {"account": "99", "rfp_name": "B"}],
        usage_reads=reads,
    )
    paths_by_rfp = dict(
        to_sorted_rows(
            publish(spark, input_dir, tmp_path).workbooks.files.read(),
            "rfp_name",
            "path",
        )
    )
    assert paths_by_rfp["plain"] == "out/U/Q2_2024/plain.xlsx"
    assert len({path.lower() for path in paths_by_rfp.values()}) == len(names)
    for name, path in paths_by_rfp.items():
        file_name = path.removeprefix("out/U/Q2_2024/")
        assert (
            not set(file_name) & set('\\/*"')
            and file_name[0] not in "._"
            and len(file_name.encode()) < 255
        )
        assert (
            read_sheet_records(tmp_path / path)["867 Data"][0].get("RFP_Name", "")
            == name
        )


def test_splits_report_across_files_when_row_limit_exceeded(spark, tmp_path, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    submissions = [{"account": str(i)} for i in range(25, 0, -1)] + [
        {"account": "50", "rfp_name": "Small"}
    ]
    reads = [{"account": row["account"]} for row in submissions]
    input_dir = write_tables(tmp_path, submissions=submissions, usage_reads=reads)
    archive = publish(spark, input_dir, tmp_path, rows_per_sheet=10)
    parts = [
        read_sheet_records(tmp_path / f"out/U/Q2_2024/A{suffix}.xlsx")
        for suffix in ("", "~part2", "~part3")
    ]
    keys = [f"E{i:010d}" for i in range(1, 26)]
    for sheet, order in (
        ("Acct_Data", -1),
        ("867 Data", -1),
        ("cal_summary", 1),
        ("tab_summary", 1),
        ("ts_data", 1),
    ):
        assert [len(part[sheet]) for part in parts] == [10, 10, 5]
        assert [row["AccountNumber"] for part in parts for row in part[sheet]] == keys[
            ::order
        ]
    assert_rows_equal(
        archive.workbooks.outline().select("rfp_name", "data_rows"),
        [("A", 25), ("Small", 1)] * 5,
    )


def test_does_not_overwrite_existing_file(spark, tmp_path):
    existing = tmp_path / "out/U/Q2_2024/Gamma.xlsx"
    existing.parent.mkdir(parents=True)
    existing.write_bytes(b"edited by hand")
    publish(spark, write_example_tables(tmp_path), tmp_path)
    assert existing.read_bytes() == b"edited by hand"
    assert len(list(existing.parent.iterdir())) == 2
