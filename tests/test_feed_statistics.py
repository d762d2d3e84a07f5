"""Tests that compare approximate feed statistics with exact results."""

import math

import pytest

from meterloom.queries.catalog import get_sql_definition
from meterloom.queries.history import (
    approx_accounts_delivered,
    approx_daily_use_quantiles,
)
from tests.support import to_sorted_rows, run_sql


@pytest.fixture(params=["messy_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_account_counts_are_within_five_percent(spark, folder):
    sql = f"""
        SELECT ['utility_week', 'utility', 'week', 'all'][grouping(utility, week) + 1], utility, week,
               count(*), count(DISTINCT (utility, account))
        FROM (SELECT *, date_trunc('week', file_date)::DATE AS week FROM ({get_sql_definition("keyed_reads")}))
        WHERE account IS NOT NULL GROUP BY CUBE (utility, week)
    """
    exact = {row[:4]: row[4] for row in to_sorted_rows(run_sql(folder, sql))}
    estimated = {
        row[:4]: row[4]
        for row in to_sorted_rows(approx_accounts_delivered(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""
        SELECT utility, month(start_date), list_sort(list(usage / (end_date - start_date + 1)))
        FROM ({get_sql_definition("usage_history")}) GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in to_sorted_rows(run_sql(folder, sql))}
    estimates = to_sorted_rows(approx_daily_use_quantiles(spark, folder))
    assert len(estimates) == 6 * len(exact)
    for utility, month, pct, n, estimate in estimates:
        rates = exact[utility, month]
        min_rank = math.floor((pct / 100 - 0.005) * n)
        max_rank = math.ceil((pct / 100 + 0.005) * n) + 1
        assert (
            n == len(rates)
            and rates[max(min_rank, 1) - 1] <= estimate <= rates[min(max_rank, n) - 1]
        )
