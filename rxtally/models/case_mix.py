"""Case-mix adjustment of unit compliance rates for benefit category and weekday.

The model is a ridge-penalised logistic regression on unit, category and weekday. Visits are
pre-aggregated into one weighted cell per combination, so fitting never rescans the visits. It uses
Newton's method, which converges to the unique optimum in a few passes over the cells; MLlib's
L-BFGS stops early enough on this problem to shift a rate by tenths of a percent.
"""

import json
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    inline,
    lit,
    struct,
    zip_with,
)

from rxtally.functions.dates import iso_weekday
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import roll_up_counts, count_compliance
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.storage import reliable_checkpoint

# Columns holding a cell's coefficient indices. The intercept is 0 and the weekdays are 1 to 7.
_TERMS = ("intercept", "weekday", "unit_term", "category_term")
_FIRST_UNIT_TERM = 8

_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 2.0
_TOLERANCE = 1e-6

# Cardinality limit: each unit and category has a coefficient, and all are held on the driver.
_MAX_LEVELS = 100_000


def adjust_for_case_mix(verdicts: DataFrame) -> DataFrame:
    """Return each unit's `raw_rate` and its `adjusted_rate`, standardised to the overall case mix."""
    cells, term_count = _index_cell_terms(verdicts)
    coefficients = _array_literal(_fit_coefficients(cells, term_count))
    baseline_log_odds = sum(
        coefficients[col(term)] for term in _TERMS if term != "unit_term"
    )
    # Small enough to collect: at most seven rows per category coefficient.
    case_mix = (
        roll_up_counts(cells, baseline_log_odds.alias("log_odds")).toArrow().to_pandas()
    )
    adjusted_rate = aggregate(
        zip_with(
            _array_literal(case_mix["log_odds"].to_numpy()),
            _array_literal((case_mix["total"] / case_mix["total"].sum()).to_numpy()),
            lambda log_odds, weight: weight
            * _logistic(log_odds + coefficients[col("unit_term")]),
        ),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return roll_up_counts(cells, "unit", "unit_term").select(
        "unit",
        "total",
        (col("compliant") / col("total")).alias("raw_rate"),
        adjusted_rate.alias("adjusted_rate"),
    )


def case_mix_adjusted_rates(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each unit's compliance rate, adjusted for benefit category and weekday."""
    return adjust_for_case_mix(Reconciliation.load(spark, data_dir, today).verdicts)


def _index_cell_terms(verdicts: DataFrame) -> tuple[DataFrame, int]:
    """Return the aggregated cells with their `_TERMS` columns, and the number of coefficients."""
    # Prefix non-null codes so that a null category becomes its own distinct level.
    category = coalesce(concat(lit("="), "category_code"), lit("")).alias("category")
    weekday = iso_weekday("day").alias("weekday")
    cells = reliable_checkpoint(count_compliance(verdicts, "unit", category, weekday))
    term_count = _FIRST_UNIT_TERM
    for name in ("unit", "category"):
        levels = [
            level for (level,) in cells.select(name).distinct().head(_MAX_LEVELS + 1)
        ]
        if len(levels) > _MAX_LEVELS:
            raise ValueError(
                f"With over {_MAX_LEVELS} values, the {name} column cannot be a code"
            )
        term_indices = np.arange(term_count, term_count + len(levels), dtype=np.int32)
        term_lookup = pa.table(
            {name: pa.array(sorted(levels), pa.string()), f"{name}_term": term_indices}
        )
        cells = cells.join(cells.sparkSession.createDataFrame(term_lookup), name)
        term_count += len(levels)
    return reliable_checkpoint(cells.withColumn("intercept", lit(0))), term_count


def _fit_coefficients(cells: DataFrame, term_count: int) -> np.ndarray:
    """Minimise the summed log loss plus half the sum of the squared coefficients."""
    coefficients = np.zeros(term_count)
    for _ in range(_MAX_ITERATIONS):
        derivatives = _compute_derivatives(cells, coefficients)
        diagonal = derivatives[derivatives["row"] == derivatives["column"]]
        gradient = coefficients + np.bincount(
            diagonal["row"], diagonal["slope"], term_count
        )
        step = _solve_newton_step(derivatives, gradient)
        step_norm = np.abs(step).max()
        coefficients -= step / max(1.0, step_norm / _MAX_STEP_SIZE)
        if step_norm < _TOLERANCE:
            return coefficients
    raise ArithmeticError(
        f"The case-mix model did not converge in {_MAX_ITERATIONS} steps"
    )


def _compute_derivatives(cells: DataFrame, coefficients: np.ndarray) -> pd.DataFrame:
    """Return the non-zero entries of the loss Hessian; on the diagonal, `slope` is the gradient."""
    coefficient_array = _array_literal(coefficients)
    probability = _logistic(sum(coefficient_array[col(term)] for term in _TERMS))
    index_pairs = (
        struct(col(row).alias("row"), col(column).alias("column"))
        for row, column in product(_TERMS, repeat=2)
    )
    contributions = cells.select(
        (col("total") * probability - col("compliant")).alias("slope"),
        (col("total") * probability * (1 - probability)).alias("curvature"),
        inline(array(*index_pairs)),
    )
    sums = (F.sum(name).alias(name) for name in ("slope", "curvature"))
    return contributions.groupBy("row", "column").agg(*sums).toArrow().to_pandas()


def _solve_newton_step(derivatives: pd.DataFrame, gradient: np.ndarray) -> np.ndarray:
    """Solve (Hessian + identity) x = gradient by preconditioned conjugate gradients."""
    row, column, curvature = (
        derivatives[name].to_numpy() for name in ("row", "column", "curvature")
    )
    size = len(gradient)
    diagonal = 1 + np.bincount(row, curvature * (row == column), size)
    solution = np.zeros(size)
    residual = gradient.copy()
    direction = gradient / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(10 * size):
        if sq_norm <= initial_sq_norm * 1e-24:
            break
        matvec = direction + np.bincount(row, curvature * direction[column], size)
        step_size = sq_norm / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


def _array_literal(values: np.ndarray) -> Column:
    """Build a constant array column from a single literal rather than one literal per element."""
    return from_json(lit(json.dumps(values.tolist())), "array<double>")


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
