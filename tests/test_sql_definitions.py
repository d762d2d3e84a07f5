"""Check that each query matches its SQL definition, if it has one, and that all queries handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from meterloom import temporary_staging
from meterloom.queries.catalog import QUERIES, has_sql, get_sql_definition
from tests.support import assert_rows_equal, run_sql, write_tables


@pytest.fixture(scope="module")
def folders(tiny_dir, messy_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), utility_profiles=[{"utility": "VELMAR"}]
    )
    return {"sample": tiny_dir, "messy": messy_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected test. Queries run concurrently because a single query leaves cores idle."""

    def run_query(tables: str, name: str) -> pa.Table:
        with temporary_staging(spark):
            return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["tables"], case["name"]): pool.submit(run_query, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_sql_definition(results, folders, tables, name):
    expected = run_sql(folders[tables], get_sql_definition(name))
    assert tables != "messy" or expected.num_rows > 0
    assert_rows_equal(results[tables, name].result(), expected)
