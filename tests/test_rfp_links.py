"""Compare the RFP jobs with all-pairs SQL on submissions with placeholder accounts, duplicates and rebid chains."""

import random

import pyarrow.parquet as pq
import pytest

from meterloom import Inputs
from meterloom.analytics.rfp_links import RfpLinks
from meterloom.queries.catalog import get_sql_definition
from meterloom.queries.common import load_all_submissions
from tests.support import assert_rows_equal, run_sql, write_tables


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rng, rfps = random.Random(5), [{"0"}]
    for i in range(1, 260):
        parent_accounts = sorted(rng.choice(rfps[-4:]))
        accounts = set(
            rng.sample(
                parent_accounts,
                rng.choice([0, 1, len(parent_accounts) - 1, len(parent_accounts)]),
            )
        )
        accounts |= {f"{i}-{j}" for j in range(rng.choice([0, 1, 1, 4]))}
        accounts |= {
            placeholder
            for placeholder in ("pending", "n/a", "tbd")
            if rng.random() < 0.15
        }
        rfps.append(accounts or {"pending"})
    rows = [
        {"rfp_name": f"R{i * 37 % 260}", "account": a}
        for i, rfp in enumerate(rfps)
        for a in sorted(rfp)
    ]
    return write_tables(
        tmp_path_factory.mktemp("links"), submissions=rows + rng.sample(rows, 50)
    )


@pytest.fixture
def links(spark, folder):
    return RfpLinks(load_all_submissions(Inputs(spark, folder)))


@pytest.mark.parametrize(
    ("common_above", "head_size"), [(1, 1), (4, 3), (32, 10), (1000, 10)]
)
def test_lineage_matches_sql_for_any_common_account_threshold(
    links, folder, common_above, head_size
):
    assert_rows_equal(
        links.rebid_lineage(common_above, head_size),
        run_sql(folder, get_sql_definition("rfp_rebid_lineage")),
    )


def test_lineage_scales_linearly_with_skewed_accounts(spark, tmp_path, staged_tables):
    rng, n_rfps = random.Random(1), 1_200
    rfps = [["pending", *map(str, rng.sample(range(30), 4))] for _ in range(n_rfps)]
    rows = [
        {"rfp_name": f"R{i}", "account": account}
        for i, rfp in enumerate(rfps)
        for account in rfp
    ]
    folder = write_tables(tmp_path, submissions=rows)
    lineage_df = RfpLinks(load_all_submissions(Inputs(spark, folder))).rebid_lineage()
    assert_rows_equal(
        lineage_df, run_sql(folder, get_sql_definition("rfp_rebid_lineage"))
    )
    assert max(pq.read_table(path).num_rows for path in staged_tables) <= 2**5 * n_rfps


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.8, 1.0])
def test_prefix_filtering_finds_all_similar_pairs(links, folder, threshold):
    sql = get_sql_definition("similar_rfps").replace(">= 0.5", f">= {threshold}")
    assert_rows_equal(links.similar_pairs(threshold), run_sql(folder, sql))


def test_overlap_groups_match_sql(links, folder):
    assert_rows_equal(
        links.overlap_groups(),
        run_sql(folder, get_sql_definition("rfp_overlap_groups")),
    )
