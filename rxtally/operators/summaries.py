"""Aggregate compliant visit counts at unit, division and hospital level."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit

from rxtally.functions.indicator import (
    division_of,
    division_percent,
    rating_points,
    unit_percent,
)
from rxtally.operators.frames import append_row
from rxtally.rules import (
    DIVISION_RULES,
    SCORE_BANDS,
    TOTAL_LABEL,
    DivisionRule,
    ScoreBand,
)


def count_compliance(flagged_visits: DataFrame, *by: Column | str) -> DataFrame:
    """Count the `total` and `compliant` visits in each group."""
    return flagged_visits.groupBy(*by).agg(
        count("*").alias("total"), count_if("compliant").alias("compliant")
    )


def roll_up_counts(counts: DataFrame, *by: Column | str) -> DataFrame:
    """Roll up the output of `count_compliance` to a coarser grain."""
    return counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("total", "compliant"))
    )


def with_unit_percent(counts: DataFrame) -> DataFrame:
    """Add `pct` as displayed in the unit summary."""
    return counts.withColumn("pct", unit_percent(col("compliant"), col("total")))


def with_score(
    counts: DataFrame, bands: Sequence[ScoreBand] = SCORE_BANDS
) -> DataFrame:
    """Add `pct` as displayed on the dashboard, and the corresponding rating `points`."""
    with_pct = counts.withColumn(
        "pct", division_percent(col("compliant"), col("total"))
    )
    return with_pct.withColumn("points", rating_points(col("pct"), bands))


def sum_by_division(
    unit_counts: DataFrame,
    count_cols: Sequence[str] = ("total", "compliant"),
    rules: Sequence[DivisionRule] = DIVISION_RULES,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Sum unit counts per division, plus a hospital total row that is always present.

    Rates derived from these sums are weighted by unit size; they are not averages of unit rates.
    """
    levels = array(division_of("unit", rules), lit(total_label))
    exploded = unit_counts.select(explode(levels).alias("division"), *count_cols)
    return (
        append_row(exploded, division=total_label, **dict.fromkeys(count_cols, 0))
        .groupBy("division")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
