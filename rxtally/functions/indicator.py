"""Expressions for the indicator: divisions, percentages and rating points."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bround,
    coalesce,
    floor,
    lit,
    regexp_substr,
    sequence,
    try_divide,
    when,
)

from rxtally.rules import (
    DIVISION_RULES,
    OTHER_DIVISION,
    SCORE_BANDS,
    DivisionRule,
    ScoreBand,
)


def division_of(
    unit: Column | str, rules: Sequence[DivisionRule] = DIVISION_RULES
) -> Column:
    """Map a unit name to its dashboard division using the first matching rule."""

    def apply_rule(rule: DivisionRule) -> Column:
        prefix = regexp_substr(unit, lit(f"(?U)^(?:{rule.pattern})"))
        return prefix if rule.label is None else when(prefix.isNotNull(), rule.label)

    return coalesce(*map(apply_rule, rules), lit(OTHER_DIVISION))


def unit_percent(part: Column, whole: Column) -> Column:
    """Compute a unit's integer percentage, rounding half to even: 23 of 40 gives 58."""
    return bround(try_divide(part * 100.0, whole)).cast("int")


def division_percent(part: Column, whole: Column) -> Column:
    """Compute the integer percentage for a division or the hospital: 23 of 40 gives 57.

    The dashboard divides before multiplying by 100, so floating-point error rounds some ties
    differently from `unit_percent`. Both formulas are kept to reproduce published figures.
    """
    return bround(try_divide(part, whole) * 100.0).cast("int")


def rating_points(pct: Column, bands: Sequence[ScoreBand] = SCORE_BANDS) -> Column:
    """Return the points for the highest score band that an integer percentage reaches."""
    return coalesce(
        *(when(pct >= band.lowest_pct, band.points) for band in reversed(bands))
    )


def visits_to_next_band(
    compliant: Column, total: Column, bands: Sequence[ScoreBand] = SCORE_BANDS
) -> Column:
    """Return how many more visits must comply to reach the next band; null in the top band."""
    pct = division_percent(compliant, total)
    target_pct = coalesce(
        *(when(pct < band.lowest_pct, band.lowest_pct) for band in bands)
    )
    # Rounding lowers the band's threshold by 0.5. Ties can round either way, so test nearby counts.
    cutoff = floor((target_pct - 0.5) * total / 100)
    qualifying_counts = F.filter(
        sequence(cutoff - 1, cutoff + 2),
        lambda n: division_percent(n, total) >= target_pct,
    )
    return array_min(qualifying_counts) - compliant
