"""Test helpers for building small input tables, comparing results and inspecting query plans."""

import math
import re
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterloom.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
}

NOON = datetime(2024, 3, 25, 12, tzinfo=UTC)
_FEED_ROW_DEFAULTS = {
    "utility": "U",
    "src_rank": 0,
    "file_date": date(2024, 3, 25),
    "path": "feed",
    "received_at": NOON,
}
_DEFAULTS = {
    "utility_profiles": {
        "utility": "U",
        "acct_len": 10,
        "ldc_code": 27,
        "read_type": 0,
        "in_all": True,
        "output_folder": "out/U",
        "snapshot_folder": "snap",
    },
    "feed_patterns": {
        "utility": "U",
        "feed": "867",
        "src_rank": 0,
        "folder": "drop",
        "prefix_len": 2,
    },
    "submissions": {"utility": "U", "day_submitted": "2024-03-20", "rfp_name": "A"},
    "usage_reads": {
        **_FEED_ROW_DEFAULTS,
        "from_date": "2023-04-01",
        "to_date": "2023-04-30",
        "projected_usage": 300.0,
    },
    "account_responses": _FEED_ROW_DEFAULTS,
}


def arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(","))
        ]
    )


def frame(spark: SparkSession, ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    schema = arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, using defaults for omitted columns. The default is a single utility, ``U``."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"utility_profiles": [{}], "feed_patterns": [{}], **tables}
    for name, ddl in SCHEMAS.items():
        rows = [
            {
                "row_no": row_no,
                "line_no": row_no,
                "modified_at": NOON,
                **_DEFAULTS.get(name, {}),
                **row,
            }
            for row_no, row in enumerate(tables.get(name, []), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema(ddl)), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``. ``overrides`` replaces tables by name."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table = (
                overrides[name]
                if name in overrides
                else pq.read_table(f"{folder}/{name}.parquet")
            )
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-float columns first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that rows match in any order, with a float tolerance. ``expected`` is a table or a list of tuples."""
    if isinstance(expected, pa.Table):
        assert list(actual.schema.names) == expected.column_names
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        to_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def get_shuffles(df: DataFrame) -> list[tuple[list[str], list[str]]]:
    """Return the partition keys and output columns of each shuffle in the plan. AQE must be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    shuffles = []
    for node in nodes:
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange":
            descriptions = (
                node.outputPartitioning().toString(),
                node.output().toString(),
            )
            shuffles.append(tuple(re.findall(r"(\w+)#", text) for text in descriptions))
    return shuffles


def _sort_rows(rows) -> list[tuple]:
    rows = list(rows)
    float_mask = [
        any(isinstance(value, float) for value in column) for column in zip(*rows)
    ]

    def sort_key(row: tuple) -> tuple:
        exact = [
            repr(value)
            for value, is_float in zip(row, float_mask)
            if not is_float and not isinstance(value, datetime)
        ]
        return exact, [
            -math.inf if value is None else value
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
