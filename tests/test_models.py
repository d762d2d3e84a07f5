"""Tests that validate the models against brute-force results, their defining equations and held-out data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterloom.models.comparables import find_nearest_shapes
from meterloom.models.forecast import fit_forecast
from meterloom.models.gap_fill import fill_typical_year
from meterloom.models.load_shapes import cluster_shapes
from meterloom.queries import models
from meterloom.queries.catalog import get_sql_definition
from meterloom.sinks.tables import Table
from tests.support import (
    assert_rows_equal,
    frame,
    to_sorted_rows,
    run_sql,
    write_tables,
)

PROFILE_SCHEMA = "utility string, account string, attr_month int, typical_use double, rfp_name string"
MONTHS_SCHEMA = (
    "utility string, account string, attr date, prorated_use double, month_days int"
)
SHAPES_SCHEMA = "utility string, account string, shape array<double>"


@pytest.fixture(scope="module")
def sample_shapes(data_dir) -> pd.DataFrame:
    profile = (
        run_sql(data_dir, get_sql_definition("calendar_profile"))
        .to_pandas()
        .query("typical_use > 0")
    )
    monthly_use = profile.pivot(
        index=["utility", "account"], columns="attr_month", values="typical_use"
    ).dropna()
    return monthly_use.div(monthly_use.sum(axis=1), axis=0)


def assert_marginal_totals_match(filled_df) -> None:
    observed_pdf = filled_df.where("observed").toArrow().to_pandas()
    for margin in ("account", "attr_month"):
        totals = observed_pdf.groupby(["utility", margin])[
            ["fitted_use", "filled_use"]
        ].sum()
        np.testing.assert_allclose(
            totals["fitted_use"], totals["filled_use"], rtol=1e-6
        )


@pytest.mark.parametrize("tables", ["data_dir", "messy_dir"])
def test_gap_fill_preserves_account_and_month_totals(spark, request, tables):
    assert_marginal_totals_match(
        models.typical_year_gap_fill(spark, request.getfixturevalue(tables))
    )


def test_gap_fill_imputes_transitively_and_leaves_disconnected_months_null(spark):
    cells = [
        ("a", 1, 10.0),
        ("a", 2, 20.0),
        ("b", 2, 200.0),
        ("b", 3, 50.0),
        ("c", 7, 5.0),
    ]
    cells += [("c", 1, 0.0), ("d", 9, -1.0)]
    filled_df = fill_typical_year(
        frame(spark, PROFILE_SCHEMA, [("U", *cell) for cell in cells])
    )
    profiles = {
        "a": [10.0, 20.0, 5.0, None],
        "b": [100.0, 200.0, 50.0, None],
        "c": [None, None, None, 5.0],
    }
    expected = [
        (account, month, use)
        for account, values in profiles.items()
        for month, use in zip([1, 2, 3, 7], values)
    ]
    assert_rows_equal(filled_df.select("account", "attr_month", "filled_use"), expected)


def test_gap_fill_converges_on_sparsely_connected_months(spark):
    rng, cells = np.random.default_rng(1), []
    for utility in map(str, range(40)):
        for month in range(1, 12):
            scale = 10.0 ** rng.uniform(-2, 7)
            cells += [
                (utility, str(month), month + offset, scale * rng.uniform(0.1, 10))
                for offset in (0, 1)
            ]
    filled_df = fill_typical_year(frame(spark, PROFILE_SCHEMA, cells))
    assert_marginal_totals_match(filled_df)
    # The account-month graph is a path with no cycles, so the fit must reproduce every observed cell.
    assert (
        filled_df.where("observed AND abs(fitted_use / filled_use - 1) > 1e-5").count()
        == 0
    )


def compute_approximate_recall(
    neighbors_df, shapes: pd.DataFrame, tolerance: float = 0.25
) -> float:
    """Validate the neighbors and return the fraction of accounts with all distances within ``tolerance`` of optimal."""
    by_account = dict(
        list(
            neighbors_df.toArrow()
            .to_pandas()
            .sort_values("place")
            .groupby(["utility", "account"])
        )
    )
    within_tolerance = []
    for (utility, account), shape in shapes.iterrows():
        candidates = shapes.loc[utility].drop(account)
        if len(candidates):
            distances = pd.Series(
                np.linalg.norm(candidates - shape, axis=1), candidates.index
            )
            actual = by_account.pop((utility, account))
            assert (
                actual["place"].tolist() == [1, 2, 3][: len(candidates)]
                and actual["neighbor"].is_unique
            )
            np.testing.assert_allclose(
                actual["distance"], np.sort(distances[actual["neighbor"]]), atol=1e-12
            )
            within_tolerance.append(
                all(
                    actual["distance"]
                    <= (1 + tolerance) * distances.nsmallest(3).to_numpy() + 1e-9
                )
            )
    assert not by_account
    return np.mean(within_tolerance)


def test_nearest_neighbors_on_sample_data_are_within_tolerance(
    spark, data_dir, sample_shapes
):
    assert (
        compute_approximate_recall(
            models.similar_load_shapes(spark, data_dir), sample_shapes
        )
        == 1
    )


@pytest.mark.parametrize("slack", [0.0, 0.25])
def test_nearest_neighbors_in_partitioned_utility_with_many_duplicate_shapes(
    spark, slack
):
    rng = np.random.default_rng(2)
    points = rng.dirichlet(np.full(12, 3.0), 5)[
        rng.integers(5, size=2403)
    ] * rng.lognormal(0, 0.1, (2403, 12))
    points[:800] = points[0]
    index = [
        ("U" if i < 2400 else "V" if i < 2402 else "W", str(i)) for i in range(2403)
    ]
    shapes_df = frame(
        spark,
        SHAPES_SCHEMA,
        [(*key, point.tolist()) for key, point in zip(index, points)],
    )
    neighbors_df = find_nearest_shapes(shapes_df, slack=slack, cell_size=300)
    assert (
        compute_approximate_recall(
            neighbors_df, pd.DataFrame(points, pd.MultiIndex.from_tuples(index)), slack
        )
        == 1
    )


def brute_force_k_means_cost(points: np.ndarray) -> float:
    rng, costs = np.random.default_rng(3), []

    def squared_distances(centroids) -> np.ndarray:
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    for _ in range(10):
        centroids = [rng.choice(points)]
        while len(centroids) < 6:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(50):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)


def test_clustering_has_low_cost_and_centroids_match_cluster_means(
    spark, data_dir, sample_shapes, tmp_path
):
    result_pdf = (
        models.load_shape_clusters(spark, data_dir, output_root=tmp_path)
        .toArrow()
        .to_pandas()
    )
    assert len(result_pdf) == len(sample_shapes) and set(
        result_pdf["cluster_no"]
    ) == set(range(6))
    result_pdf = result_pdf.set_index(["utility", "account"]).loc[sample_shapes.index]
    clusters = sample_shapes.groupby(result_pdf["cluster_no"])
    distances = np.linalg.norm(sample_shapes - clusters.transform("mean"), axis=1)
    np.testing.assert_allclose(result_pdf["distance"], distances, atol=1e-12)
    assert result_pdf["cluster_size"].tolist() == clusters.transform("size").tolist()
    assert (distances**2).sum() <= 1.25 * brute_force_k_means_cost(
        sample_shapes.to_numpy()
    )
    stored_centroids = to_sorted_rows(
        Table(spark, tmp_path / "shape_clusters").read(), "cluster_no", "mean_shape"
    )
    np.testing.assert_allclose(
        [shape for _, shape in stored_centroids], clusters.mean()
    )


def test_clustering_with_fewer_distinct_shapes_than_clusters(spark):
    shapes_df = frame(
        spark,
        SHAPES_SCHEMA,
        [("U", str(i), np.eye(12)[i % 2].tolist()) for i in range(5)],
    )
    assignments_df, _ = cluster_shapes(shapes_df)
    assert_rows_equal(
        assignments_df.select("cluster_size", "distance"),
        [(3, 0.0)] * 3 + [(2, 0.0)] * 2,
    )


def test_forecast_outperforms_flat_baseline(spark, data_dir, tmp_path):
    result_df = models.monthly_usage_forecast(spark, data_dir, tmp_path)
    sql = f"""
        WITH months AS (SELECT * FROM ({get_sql_definition("monthly_history")}) WHERE covered_days = month_days)
        SELECT utility, account, attr, prorated_use AS actual_use, daily * month_days AS baseline_use
        FROM months JOIN (
            SELECT utility, account, sum(prorated_use) / sum(month_days) AS daily
            FROM months WHERE attr < DATE '2023-07-01' GROUP BY ALL HAVING count(*) >= 12
        ) USING (utility, account) WHERE attr >= DATE '2023-07-01'
    """
    assert_rows_equal(result_df.drop("forecast_use"), run_sql(data_dir, sql))
    pdf = result_df.toArrow().to_pandas()
    forecast_error, baseline_error = (
        (
            (pdf[name] - pdf["actual_use"]).abs()
            / (pdf[name].abs() + pdf["actual_use"].abs())
        )
        .fillna(0)
        .mean()
        for name in ("forecast_use", "baseline_use")
    )
    assert (
        np.isfinite(pdf["forecast_use"]).all()
        and forecast_error <= 0.7 * baseline_error
    )
    assert_rows_equal(
        Table(spark, tmp_path / "forecast_errors").read(),
        [(len(pdf), forecast_error, baseline_error)],
    )


def test_held_out_months_do_not_leak_into_forecast(spark, tmp_path):
    forecasts = []
    for held_out_usage in (10.0, 9000.0):
        reads = [
            {
                "account": account,
                "from_date": start,
                "to_date": end,
                "projected_usage": usage,
            }
            for account, train_usage in (("1", 730.0), ("2", 0.0), ("3", -5.0))
            for start, end, usage in (
                ("2021-07-01", "2023-06-30", train_usage),
                ("2023-07-01", "2023-08-31", held_out_usage),
            )
        ]
        result_df = models.monthly_usage_forecast(
            spark, write_tables(tmp_path / str(held_out_usage), usage_reads=reads)
        )
        forecasts.append(to_sorted_rows(result_df.drop("actual_use")))
    assert len(forecasts[0]) == 6 and forecasts[0] == forecasts[1]


def test_risk_model_ranks_accounts_without_reads_higher(spark, large_dir, tmp_path):
    result_df = models.not_back_risk(spark, large_dir, tmp_path)
    sql = f"""
        SELECT utility, account, arg_min(day_submitted, row_no) AS day_submitted, count(n_rows) = 0 AS never_back
        FROM ({get_sql_definition("submissions_clean")}) s
        LEFT JOIN ({get_sql_definition("account_key")} WHERE source = 'usage_reads') USING (utility, account)
        WHERE s.day_submitted IS NOT NULL GROUP BY ALL HAVING arg_min(s.day_submitted, row_no) >= DATE '2024-03-11'
    """
    assert_rows_equal(result_df.drop("risk"), run_sql(large_dir, sql))
    pdf = result_df.toArrow().to_pandas()
    positive_scores, negative_scores = (
        pdf["risk"][pdf["never_back"] == label].to_numpy() for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert pdf["risk"].between(0, 1).all() and auc >= 0.7
    assert Table(
        spark, tmp_path / "risk_accuracy"
    ).read().first().area_under_roc == pytest.approx(auc, abs=1e-4)


def test_risk_model_handles_unseen_brokers_and_empty_training_set(spark, messy_dir):
    for held_out_from in (date(2024, 2, 15), date(2000, 1, 1)):
        scores_df = models.not_back_risk(spark, messy_dir, held_out_from=held_out_from)
        assert (
            scores_df.where(F.col("risk").between(0, 1)).count()
            == scores_df.count()
            > 0
        )


def test_risk_model_distinguishes_firms_with_same_first_word(spark, tmp_path):
    brokers = ["Northway Gas"] * 5 + ["NORTHWAY GAS LLC"] + ["Northway Power"] * 5
    submissions = [
        {"account": str(i), "broker": broker} for i, broker in enumerate(brokers)
    ]
    folder = write_tables(
        tmp_path,
        submissions=submissions,
        usage_reads=[{"account": str(n)} for n in range(6)],
    )
    models.not_back_risk(spark, folder, tmp_path, held_out_from=date(2024, 4, 1))
    weights_df = (
        Table(spark, tmp_path / "risk_scorecard").read().where("feature = 'firm'")
    )
    assert to_sorted_rows(weights_df, "value", "n_examples", "n_never_back") == [
        ("Northway Gas", 6, 0),
        ("Northway Power", 5, 5),
    ]


def test_gap_fill_logs_non_converging_utility_and_fits_the_rest(spark, caplog):
    cells = [("U", "a", 1, 10.0), ("U", "a", 2, 20.0), ("U", "b", 1, 1.0)]
    cells += [("V", "a", 1, 1.7e308), ("V", "a", 2, 1.7e308), ("V", "b", 1, 1.0)]
    gaps_df = fill_typical_year(frame(spark, PROFILE_SCHEMA, cells)).where(
        "NOT observed"
    )
    assert_rows_equal(
        gaps_df.select("utility", "filled_use"), [("U", 2.0), ("V", None)]
    )
    assert "factors of V did not converge" in caplog.text


def test_zero_usage_accounts_do_not_affect_seasonality(spark):
    def make_monthly_rows(
        account: str, daily_use: float, months: list[int]
    ) -> list[tuple]:
        return [
            ("U", account, date(2000 + year, month, 28), daily_use * 28, 28)
            for year, month in enumerate(months)
        ]

    rows = (
        make_monthly_rows("idle", 0.0, [*range(1, 13)])
        + make_monthly_rows("flat", 5.0, [*range(1, 13)])
        + make_monthly_rows("new", 8.0, [1] * 12)
    )
    model_df = fit_forecast(frame(spark, MONTHS_SCHEMA, rows))
    assert dict(to_sorted_rows(model_df, "account", "daily_rates"))["new"] == [8.0] * 12
