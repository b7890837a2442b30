"""Null-safe predicates on booking rows. They never return null, so they can safely be negated."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import lit

from rxtally.rules import ABSENT, SUBTOTAL_MARKERS, VOID_STATUSES


def is_subtotal(site: Column, markers: Sequence[str] = SUBTOTAL_MARKERS) -> Column:
    """Check whether the site contains a subtotal marker (case-insensitive)."""
    if not markers:
        return lit(False)
    # Without the `u` flag, Java's case-insensitive matching only covers ASCII letters.
    return site.rlike("(?iu)" + "|".join(map(re.escape, markers))).eqNullSafe(True)


def is_void(status: Column, void_statuses: Sequence[str] = VOID_STATUSES) -> Column:
    """Check whether a booking has no status, or was cancelled or rescheduled."""
    return status.isNull() | status.isin(*void_statuses)


def is_no_show(
    status: Column, day: Column, today: date, absent_status: str = ABSENT
) -> Column:
    """Check whether a booking is marked absent and dated before `today`."""
    return ((status == absent_status) & (day < today)).eqNullSafe(True)


def is_valid(status: Column) -> Column:
    """Check whether the status alone confirms a visit, regardless of the date."""
    return ~is_void(status) & (status != ABSENT)
