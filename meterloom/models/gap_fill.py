"""Typical-year imputation for accounts with short histories: usage = account level x month factor.

The fit reproduces the observed total of every account and every month. Accounts observed in the same set
of months affect it only through their sum, so Spark aggregates a utility of any size into at most 4,095
missingness patterns, and the twelve factors are solved from those.
"""

import logging

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.keys import ACCOUNT_KEY
from meterloom.operators.summaries import MONTH_COLUMNS, typical_year_wide
from meterloom.toolkit.joins import join_small, materialize_small_table
from meterloom.toolkit.staging import stage

logger = logging.getLogger(__name__)

_TOLERANCE = 1e-12
_ACCEPTABLE_ERROR = 1e-7
_MAX_STEPS = 500


def fill_typical_year(profile: DataFrame) -> DataFrame:
    """Return ``fitted_use`` and ``filled_use`` for each account and each calendar month observed in its utility.

    Cells with positive usage are ``observed``. A month that is not connected to the account through observed
    cells cannot be estimated and stays null. If a utility's fit does not converge, all of its estimates stay
    null and a warning is logged; other utilities are unaffected.
    """
    accounts = stage(
        typical_year_wide(profile.where("typical_use > 0")).drop("rfp_name"),
        "observed-months",
    )
    pattern = F.array(*[F.isnull(month) for month in MONTH_COLUMNS]).alias("pattern")
    patterns = accounts.groupBy("utility", pattern).agg(
        *[F.sum(month).alias(month) for month in MONTH_COLUMNS]
    )
    seasonal_factors = patterns.groupBy("utility").applyInPandas(
        _fit_utility,
        "utility string, factors array<double>, islands array<int>, converged boolean",
    )
    seasonal_factors = materialize_small_table(seasonal_factors)
    for (utility,) in (
        seasonal_factors.where("NOT converged").select("utility").collect()
    ):
        logger.warning(
            "The seasonal factors of %s did not converge, so its gaps stay open",
            utility,
        )

    observed_total = " + ".join(f"coalesce({month}, 0)" for month in MONTH_COLUMNS)
    factor_total = " + ".join(
        f"IF({month} IS NULL, 0, factors[{i}])" for i, month in enumerate(MONTH_COLUMNS)
    )
    components = ", ".join(
        f"IF({month} IS NULL, NULL, islands[{i}])"
        for i, month in enumerate(MONTH_COLUMNS)
    )
    levels = join_small(
        accounts, seasonal_factors, ["utility"], "factors", "islands", "converged"
    ).selectExpr(
        "*",
        f"({observed_total}) / ({factor_total}) AS level",
        f"coalesce({components}) AS island",
    )
    account_months = levels.select(
        "*", F.posexplode(F.array(*MONTH_COLUMNS)).alias("i", "typical_use")
    )
    fitted = "IF(converged AND islands[i] = island, level * factors[i], NULL)"
    return account_months.where("factors[i] > 0").selectExpr(
        *ACCOUNT_KEY,
        "i + 1 AS attr_month",
        "typical_use IS NOT NULL AS observed",
        f"{fitted} AS fitted_use",
        f"coalesce(typical_use, {fitted}) AS filled_use",
    )


def _fit_utility(patterns: pd.DataFrame) -> pd.DataFrame:
    """Return each month's factor (0 if never observed) and its connected component (``islands``)."""
    usage = patterns[MONTH_COLUMNS].to_numpy(dtype=float, na_value=0.0)
    observed = usage > 0
    components = np.linalg.matrix_power(
        observed.T @ observed, len(MONTH_COLUMNS)
    ).argmax(axis=1)
    factors = np.zeros(len(MONTH_COLUMNS))
    converged = True
    for component in np.unique(components[observed.any(axis=0)]):
        month_mask = (components == component) & observed.any(axis=0)
        try:
            factors[month_mask] = _solve_factors(
                usage[observed[:, month_mask].any(axis=1)][:, month_mask]
            )
        except (ArithmeticError, np.linalg.LinAlgError):
            factors[month_mask], converged = 1, False
    return (
        patterns[["utility"]]
        .iloc[:1]
        .assign(factors=[factors], islands=[components], converged=converged)
    )


def _solve_factors(usage: np.ndarray) -> np.ndarray:
    """Solve for the month factors by alternating iterative proportional fitting with damped Newton steps.

    Proportional fitting alone converges slowly when months are weakly connected.
    """
    observed = usage > 0
    row_totals = usage.sum(axis=1)
    month_totals = usage.sum(axis=0)

    def compute_shares(factors: np.ndarray) -> np.ndarray:
        return observed * factors / (observed @ factors)[:, None]

    factors = np.ones(usage.shape[1])
    for _ in range(_MAX_STEPS):
        factors *= month_totals / (row_totals @ compute_shares(factors))
        shares = compute_shares(factors)
        fitted = row_totals @ shares
        jacobian = (
            np.eye(len(factors)) - (shares.T * row_totals) @ shares / fitted[:, None]
        )
        step = np.linalg.lstsq(jacobian, month_totals / fitted - 1, rcond=1e-13)[0]
        if np.ptp(step) < _TOLERANCE:
            break
        factors *= np.exp((step - step.mean()) / (1 + np.ptp(step)))
    if not np.allclose(
        row_totals @ compute_shares(factors),
        month_totals,
        rtol=_ACCEPTABLE_ERROR,
        atol=0,
    ):
        raise ArithmeticError("The seasonal factors did not converge")
    return factors
