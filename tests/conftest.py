import os
from pathlib import Path

import pytest

from meterloom import build_session, temporary_staging
from meterloom.toolkit import staging
from tests.messy_tables import write_messy_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone far from UTC exposes any result that depends on the session time zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "6g",
        # On small tables, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def tidy_staging(spark):
    with temporary_staging(spark):
        yield


@pytest.fixture
def staged_tables(monkeypatch) -> list[str]:
    """Record the directories of the tables staged during the test, in order."""
    staging_dirs = []
    original_new_shared_folder = staging.new_shared_folder

    def spy_new_shared_folder(spark, label: str) -> str:
        staging_dirs.append(original_new_shared_folder(spark, label))
        return staging_dirs[-1]

    monkeypatch.setattr(staging, "new_shared_folder", spy_new_shared_folder)
    return staging_dirs


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_messy_tables(tmp_path_factory.mktemp("messy"))


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
