"""Empirical Bayes shrinkage of per-doctor compliance rates towards the overall mean."""

import math
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, upper

from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import roll_up_counts, count_compliance
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.storage import reliable_checkpoint

# Search bounds for both parameters of the beta prior.
LOWEST, HIGHEST = 0.01, 1000.0

_GRID_POINTS = 25
_SEARCH_STEPS = 45
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def fit_beta_prior(counts_df: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta for the `total` and `compliant` counts.

    The beta-binomial likelihood depends only on the frequency of each count. Counts that sum to n
    have fewer than sqrt(2n) + 1 distinct values, so the three histograms are small at any scale.
    """
    outcomes_df = counts_df.select(
        "total", "compliant", expr("total - compliant").alias("bypassed")
    )
    freq_pdf = (
        outcomes_df.unpivot([], None, "kind", "visits")
        .groupBy("kind", "visits")
        .count()
        .toPandas()
    )
    histograms = {
        kind: freq_pdf[freq_pdf["kind"] == kind]
        .sort_values("visits")[["visits", "count"]]
        .to_numpy()
        .T
        for kind in outcomes_df.columns
    }

    def sum_log_rising(kind: str, base: float) -> float:
        visit_counts, doctor_counts = histograms[kind]
        return doctor_counts @ (_log_gamma(visit_counts + base) - math.lgamma(base))

    def optimize_alpha(concentration: float) -> tuple[float, float]:
        """Maximize the likelihood over alpha. It is concave for a fixed alpha + beta."""
        return _golden_section_search(
            lambda alpha: sum_log_rising("compliant", alpha)
            + sum_log_rising("bypassed", concentration - alpha),
            max(LOWEST, concentration - HIGHEST),
            min(HIGHEST, concentration - LOWEST),
        )

    def profile_log_likelihood(concentration: float) -> float:
        return optimize_alpha(concentration)[1] - sum_log_rising("total", concentration)

    grid = np.geomspace(2 * LOWEST, 2 * HIGHEST, _GRID_POINTS)
    best_idx = int(
        np.argmax([profile_log_likelihood(concentration) for concentration in grid])
    )
    concentration, _ = _golden_section_search(
        profile_log_likelihood,
        grid[max(best_idx - 1, 0)],
        grid[min(best_idx + 1, len(grid) - 1)],
    )
    alpha, _ = optimize_alpha(concentration)
    return float(alpha), float(concentration - alpha)


def shrink_doctor_rates(verdicts_df: DataFrame) -> DataFrame:
    """Return per-doctor counts with the shared `prior_mean` and each doctor's `shrunk_rate`."""
    raw_counts_df = count_compliance(verdicts_df.where(isnotnull("doctor")), "doctor")
    doctor_counts_df = reliable_checkpoint(
        roll_up_counts(raw_counts_df, upper("doctor").alias("doctor"))
    )
    alpha, beta = fit_beta_prior(doctor_counts_df)
    return doctor_counts_df.withColumns(
        {
            "prior_mean": lit(alpha / (alpha + beta)),
            "shrunk_rate": (col("compliant") + alpha) / (col("total") + alpha + beta),
        }
    )


def doctor_rate_shrinkage(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate per-doctor compliance, shrunk so that small samples do not rank at the extremes."""
    return shrink_doctor_rates(Reconciliation.load(spark, data_dir, today).verdicts)


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> tuple[float, float]:
    """Return the argmax and maximum of a unimodal function using golden-section search."""
    ratio = (math.sqrt(5) - 1) / 2
    left = high - ratio * (high - low)
    right = low + ratio * (high - low)
    left_value = objective(left)
    right_value = objective(right)
    for _ in range(_SEARCH_STEPS):
        if left_value > right_value:
            high, right, right_value = right, left, left_value
            left = high - ratio * (high - low)
            left_value = objective(left)
        else:
            low, left, left_value = left, right, right_value
            right = low + ratio * (high - low)
            right_value = objective(right)
    return left, left_value
