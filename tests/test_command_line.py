"""The command line and real folders, end to end. The files on the share are made up for the tests."""

import os
from datetime import date
from pathlib import Path

import pytest
from meterloom.cli import main
from meterloom.queries.catalog import QUERIES
from meterloom.sinks.tables import Table
from meterloom.sources.folders import load_inputs_from_folders, with_snapshot_folders
from tests.support import frame

FEED_FILE = "drop/E&W [1] 5%+/f_20240325120000.xlsx"


@pytest.fixture(autouse=True)
def keep_time_zone(spark, set_conf):
    set_conf("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))


def test_lists_queries_and_saves_query_result(spark, tiny_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    args = [
        "--data",
        tiny_dir,
        "--lookback",
        "0",
        "--run-date",
        "2024-04-02",
        "--save",
        f"{tmp_path}/result",
    ]
    assert main(["query", "submission_lookback", *args]) == 0
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert saved_df.filter("day_submitted = latest_day").count() == saved_df.count() > 0
