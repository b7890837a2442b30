"""Date ranges derived from a run date."""

from datetime import date, timedelta
from typing import NamedTuple


class DateRange(NamedTuple):
    """An inclusive range of calendar days."""

    first: date
    last: date

    def days(self) -> list[date]:
        """Return every date in the range, in order."""
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def label(
        self, template: str = "{first}_{last}", day_format: str = "%Y-%m-%d"
    ) -> str:
        """Format the range for file names, export requests and captions."""
        return template.format(
            first=self.first.strftime(day_format), last=self.last.strftime(day_format)
        )


def get_week_start(day: date) -> date:
    """Return the Monday of the week containing `day`."""
    return day - timedelta(day.weekday())


def reporting_period(today: date) -> DateRange:
    """Return the week to date, excluding today. On a Monday, return the previous week."""
    yesterday = today - timedelta(1)
    return DateRange(get_week_start(yesterday), yesterday)


def extract_window(today: date) -> DateRange:
    """Return the range covered by a nightly export: the reporting period plus today."""
    return DateRange(reporting_period(today).first, today)


def year_to_date(today: date) -> DateRange:
    """Return the year to date, excluding today. On 1 January, return the previous year."""
    yesterday = today - timedelta(1)
    return DateRange(yesterday.replace(month=1, day=1), yesterday)


def month_to_date(today: date) -> DateRange:
    """Return the month to date, excluding today. On the 1st, return the previous month."""
    yesterday = today - timedelta(1)
    return DateRange(yesterday.replace(day=1), yesterday)
