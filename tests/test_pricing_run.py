"""Tests for the pricing run against hand-computed results, including quirks that reports depend on."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterloom import Inputs, PricingRun, RunSettings, StagedPricingRun
from meterloom.operators.proration import prorate
from meterloom.queries.common import DEFAULT_SETTINGS
from meterloom.sinks.report_tables import REPORT_SCHEMAS
from tests.support import assert_rows_equal, frame, to_sorted_rows, write_tables

SETTINGS = RunSettings(lookback_days=10, run_date=date(2024, 4, 2))
APRIL = date(2023, 4, 30)
ACCOUNT_KEY = "E0000000123"


def write_example_tables(folder) -> str:
    submissions = [
        ("999", "2024-03-19", "Old", "B0"),
        (" 123", "2024-03-20", "Acme, HQ", "B1"),
        ("456", None, None, None),
        (None, "2024-03-31", "Lost", "B9"),
        ("789", "TBD", "Beta#2", None),
        ("555", "2024-03-30", "Gamma", "B2"),
    ]
    reads = [
        (0, "123", "2023-02-01", "2023-03-01", 1260.0),
        (0, "123", "2024-01-15", "2024-02-14", 300.0),
        (0, "123", "2024-02-14", "2024-03-15", 600.0),
        (0, "123", "2024-03-15", "2024-03-15", 9.0),
        (0, "123", "bad", "2024-01-15", 50.0),
        (0, "555", "2024-01-01", "2024-02-01", 62.0),
        (0, "999", "2024-01-01", "2024-02-01", 10.0),
        (1, "123", "2024-01-15", "2024-02-14", 300.0),
    ]
    read_columns = ("src_rank", "account", "from_date", "to_date", "total_usage")
    return write_tables(
        folder,
        utility_profiles=[{"read_type": 1}],
        submissions=[
            dict(zip(("account", "day_submitted", "rfp_name", "broker"), row))
            for row in submissions
        ],
        usage_reads=[
            dict(zip(read_columns, row), projected_usage=None) for row in reads
        ],
        account_responses=[
            {"src_rank": 1, "account": "456", "description": "Accepted"},
            {
                "src_rank": 0,
                "account": "456",
                "description": "Rejected",
                "reason": "Account not found",
            },
        ],
    )


@pytest.mark.parametrize("kind", [PricingRun, StagedPricingRun])
def test_worked_example(spark, tmp_path, kind):
    run = kind(Inputs(spark, write_example_tables(tmp_path)), SETTINGS)
    days = to_sorted_rows(run.lookback.days(), "date_key")
    assert (len(days), days[0], days[-1]) == (15, ("20240320",), ("20240403",))
    assert_rows_equal(
        run.account_status.drop("utility", "row_no"),
        [
            (ACCOUNT_KEY, "Acme  HQ", "Back", None, None),
            ("E0000000456", "Acme  HQ", "Not Back", "Rejected", "Account not found"),
            ("E0000000789", "Beta 2", "Not Back", None, None),
            ("E0000000555", "Gamma", "Back", None, None),
        ],
    )
    assert_rows_equal(
        run.monthly_usage.drop("utility", "rfp_name"),
        [
            (ACCOUNT_KEY, date(2023, 2, 28), 28, 1260.0),
            (ACCOUNT_KEY, date(2024, 1, 31), 17, 170.0),
            (ACCOUNT_KEY, date(2024, 2, 29), 29, 450.0),
            (ACCOUNT_KEY, date(2024, 3, 31), 14, 280.0),
            ("E0000000555", date(2024, 1, 31), 31, 62.0),
        ],
    )
    assert_rows_equal(
        run.ts_summary.select("prorated_use"), [(1260.0,), (450.0,), (62.0,)]
    )
    assert_rows_equal(
        run.calendar_profile.select("account", "attr_month", "typical_use"),
        [
            (ACCOUNT_KEY, 1, 310.0),
            (ACCOUNT_KEY, 2, 840.0),
            (ACCOUNT_KEY, 3, 620.0),
            ("E0000000555", 1, 62.0),
        ],
    )
    decisions_df = run.decide().join(
        run.completeness.select("rfp_name", "joined_reads"), "rfp_name"
    )
    assert_rows_equal(
        decisions_df.select(
            "rfp_name", "joined_reads", "not_back", "decision", "report_path"
        ),
        [
            ("Acme  HQ", 5, 1, "publish", "out/U/Q2_2024/Acme  HQ - (1).xlsx"),
            ("Beta 2", 0, 1, "no_data", None),
            ("Gamma", 1, 0, "publish", "out/U/Q2_2024/Gamma.xlsx"),
        ],
    )
    assert set(to_sorted_rows(run.usage_by_rfp, "ldc", "broker")) == {
        ("27", "B1"),
        ("27", "B2"),
    }


@pytest.fixture
def run_of(spark, tmp_path):
    """Return a PricingRun factory. By default, account 123 is submitted once and reads have usage 300 in April 2023."""

    def build_run(reads, submissions=({},), **tables) -> PricingRun:
        overrides = {"submissions": submissions, "usage_reads": reads}
        tables |= {
            name: [{"account": "123", **row} for row in rows]
            for name, rows in overrides.items()
        }
        return PricingRun(Inputs(spark, write_tables(tmp_path, **tables)), SETTINGS)

    return build_run


def test_read_with_different_account_format_is_not_deduplicated(run_of):
    run = run_of([{}, {}, {"account": "0123"}])
    assert_rows_equal(run.monthly_usage, [("U", ACCOUNT_KEY, APRIL, "A", 60, 600.0)])


def test_resubmitted_account_is_double_counted_and_split_between_rfps(run_of):
    run = run_of([{}], [{"rfp_name": "B"}, {"rfp_name": "A"}])
    assert_rows_equal(run.monthly_usage, [("U", ACCOUNT_KEY, APRIL, "A", 60, 600.0)])
    assert_rows_equal(run.calendar_profile.select("typical_use"), [(300.0,)])
    assert_rows_equal(run.ts_summary, [])
    assert_rows_equal(
        run.completeness.drop("utility", "first_row"),
        [("A", 1, 0, 0, 1), ("B", 1, 1, 0, 1)],
    )


def test_leap_year_february_is_scaled_to_28_days(run_of):
    run = run_of(
        [{"from_date": "2024-02-01", "to_date": "2024-02-29", "projected_usage": 290.0}]
    )
    assert_rows_equal(run.calendar_profile.select("typical_use"), [(280.0,)])


def test_month_with_equal_gap_and_overlap_counts_as_complete(run_of):
    run = run_of(
        [
            {"to_date": "2023-04-15"},
            {"from_date": "2023-04-11", "to_date": "2023-04-25"},
        ]
    )
    assert_rows_equal(run.ts_summary.select("attr"), [(APRIL,)])


def test_read_with_null_usage_contributes_only_days(run_of):
    first_half = {"to_date": "2023-04-15", "projected_usage": 150.0}
    run = run_of([first_half, {"from_date": "2023-04-16", "projected_usage": None}])
    assert_rows_equal(
        run.calendar_profile.select("attr_days_sum", "typical_use"), [(30, 150.0)]
    )


def test_rfp_name_sanitized_to_empty_string_is_forward_filled(run_of):
    run = run_of([], [{"rfp_name": "A"}, {"rfp_name": "#"}, {"rfp_name": None}])
    assert to_sorted_rows(run.submissions, "row_no", "rfp_name") == [
        (1, "A"),
        (2, ""),
        (3, ""),
    ]


def test_future_submission_date_empties_lookback_window(run_of):
    run = run_of([{}], [{}, {"day_submitted": "2042-03-20"}])
    assert_rows_equal(run.lookback.days(), [])
    assert_rows_equal(run.account_status.select("row_no", "status"), [(2, "Not Back")])


@pytest.mark.parametrize(
    ("issued", "decision"),
    [
        ("Q2_2024/A - (1)", "exists"),
        ("Q2_2024/A", "exists"),
        ("Q2_2024/A - (2)", "publish"),
        ("Q1_2024/A", "publish"),
    ],
)
def test_partial_report_decision_depends_on_existing_reports(run_of, issued, decision):
    run = run_of(
        [{}],
        [{}, {"account": "9"}],
        published_reports=[{"path": f"out/U/{issued}.xlsx"}],
    )
    assert_rows_equal(run.decide().select("decision"), [(decision,)])


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.dates(date(1999, 1, 1), date(2030, 1, 1)), st.integers(-40, 4000)),
        min_size=25,
    )
)
def test_proration_preserves_days_and_usage(spark, periods):
    rows = [
        (i, start, start + timedelta(days - 1), 1000.0)
        for i, (start, days) in enumerate(periods)
    ]
    monthly_df = prorate(
        frame(spark, "id int, start_date date, end_date date, usage double", rows)
    )
    totals_df = monthly_df.groupBy("id").agg(
        F.sum("attr_days"), F.sum("prorated_use"), F.min("attr_days") > 0
    )
    assert_rows_equal(
        totals_df,
        [(i, days, 1000.0, True) for i, (_, days) in enumerate(periods) if days > 0],
    )


def test_narrowed_run_produces_same_reports_from_fewer_reads(spark, messy_dir):
    full = StagedPricingRun(Inputs(spark, messy_dir), DEFAULT_SETTINGS)
    rfps = frame(
        spark,
        "utility string, rfp_name string",
        to_sorted_rows(full.ts_summary, "utility", "rfp_name")[:1],
    )
    narrowed = full.narrowed_to(rfps, n_submissions=10)
    assert 0 < narrowed.reads.count() < full.reads.count() / 2
    for dataset in REPORT_SCHEMAS:
        assert_rows_equal(
            narrowed.report_table(dataset, rfps), full.report_table(dataset, rfps)
        )
    assert_rows_equal(
        narrowed.sheet_sizes.join(rfps, rfps.columns),
        full.sheet_sizes.join(rfps, rfps.columns),
    )
    assert_rows_equal(narrowed.month_numbers, full.month_numbers)
    assert full.narrowed_to(rfps, n_submissions=10**9) is full
