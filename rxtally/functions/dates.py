"""Date and time expressions. Timestamps are local (NTZ) and unaffected by the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    hour,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    sequence,
    trunc,
    weekday,
    when,
)

from rxtally.periods import DateRange
from rxtally.rules import OFF_SCHEDULE_LABEL

_YEAR = r"((?!0000)\d{4})"
_ISO_DATE = rf"{_YEAR}-(\d\d)-(\d\d)"
_DAY_FIRST_DATE = rf"(\d\d?)\.(\d\d?)\.{_YEAR}"
_TIME = r"( \d\d?:\d\d(?::\d\d)?)"
_DATE_TEXT_OR_ANYTHING = rf"(?s)^(?: *(?:{_ISO_DATE}|{_DAY_FIRST_DATE}){_TIME}? *|.*)\z"

# Spreadsheet date serials count days from this epoch. The valid range covers years 1 to 9999.
SERIAL_EPOCH = "1899-12-30"
_SERIAL_RANGE = (-693593, 2958465.99999)


def parse_timestamp(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd` or day-first `d.M.yyyy`, with an optional `H:mm[:ss]`; null if invalid.

    A single regex both validates the string and rewrites it in ISO order. Non-matching input
    becomes `--`, which the cast rejects along with invalid dates, without a per-row exception.
    """
    iso_text = regexp_replace(text, _DATE_TEXT_OR_ANYTHING, "$1$6-$2$5-$3$4$7")
    return iso_text.try_cast("timestamp_ntz")


def parse_day(text: Column | str) -> Column:
    """Parse a date from any format supported by `parse_timestamp`."""
    return parse_timestamp(text).cast("date")


def serial_to_text(serial: Column) -> Column:
    """Format a spreadsheet date serial as `yyyy-MM-dd HH:mm:ss`; null if out of range."""
    seconds = F.round(when(serial.between(*_SERIAL_RANGE), serial) * 86400).cast("long")
    timestamp = (
        lit(SERIAL_EPOCH).cast("timestamp_ntz") + expr("INTERVAL 1 SECOND") * seconds
    )
    return timestamp.cast("string")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def hour_start(ts: Column) -> Column:
    """Truncate a `timestamp_ntz` value to the hour."""
    return ts.cast("date").cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def days_in_span(date_range: DateRange) -> Column:
    """Return an array of all dates in the range."""
    return sequence(lit(date_range.first), lit(date_range.last))


def weekdays_in_span(date_range: DateRange) -> Column:
    """Return an array of the weekdays (Monday to Friday) in the range, including holidays."""
    return F.filter(days_in_span(date_range), lambda day: iso_weekday(day) <= 5)


def is_off_schedule(slot: Column | str) -> Column:
    """Check whether a booking is outside the schedule, which exports encode as 00:00."""
    return (hour(slot) == 0) & (minute(slot) == 0)


def slot_label(slot: Column, off_schedule_label: str = OFF_SCHEDULE_LABEL) -> Column:
    """Format a slot as `yyyy-MM-dd HH:mm`, replacing the time with a label if off-schedule."""
    text = slot.cast("string")
    time = when(is_off_schedule(slot), off_schedule_label).otherwise(text.substr(12, 5))
    return concat(text.substr(1, 11), time)
