"""The hospital's domain constants and rating rules."""

from datetime import date
from typing import NamedTuple

# Default value of "today" for jobs. No transformation reads the system clock.
DEFAULT_RUN_DATE = date(2024, 3, 28)

# Booking statuses with special handling. Any other value counts as a valid booking.
ABSENT = "Неявка"
CANCELLED = "Запись отменена"
RESCHEDULED = "Запись перенесена"
VOID_STATUSES = (CANCELLED, RESCHEDULED)

# Future slots are exported as absent; reports show them with this status instead.
PLANNED = "Запланирован"

# Keywords in the site column that identify a subtotal row of a booking export.
SUBTOTAL_MARKERS = ("Максимум", "Итог", "Среднее", "Количество")

# Labels printed in the reports.
OFF_SCHEDULE_LABEL = "вне расписания"
TOTAL_LABEL = "Всего"
PERIOD_LABEL = "Период"


class DivisionRule(NamedTuple):
    """Maps unit names starting with `pattern` to a division: `label`, or else the matched text."""

    pattern: str
    label: str | None = None


# Dashboard divisions. The first matching rule applies.
DIVISION_RULES = (
    DivisionRule(r"ОСП \d"),
    DivisionRule("ЦАОП"),
    DivisionRule("Ленинградская", "Ленинградская 9"),
)
OTHER_DIVISION = "0"


class ScoreBand(NamedTuple):
    """Rating points awarded at or above an integer percentage threshold."""

    lowest_pct: int
    points: int


# The rating scale, in ascending order.
SCORE_BANDS = (ScoreBand(0, 0), ScoreBand(40, 1), ScoreBand(60, 3), ScoreBand(71, 5))
