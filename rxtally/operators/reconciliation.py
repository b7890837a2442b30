"""The stages of reconciling the two feeds, each exposed as a lazy DataFrame."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rxtally.operators.bookings import (
    get_active_bookings,
    first_bookings,
    get_valid_bookings,
    with_booking_state,
)
from rxtally.operators.matching import flag_compliant
from rxtally.operators.prescriptions import finished, usable_lines, aggregate_visits
from rxtally.sources.tables import BOOKING_ROWS, REGISTER_ROWS


@dataclass(frozen=True)
class Reconciliation:
    """Reconciliation of both feeds as of `today`. A query scans only the columns that it uses."""

    booking_rows: DataFrame
    register_rows: DataFrame
    today: date

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, today: date) -> "Reconciliation":
        """Read both feeds from `data_dir`."""
        return cls(
            BOOKING_ROWS.read(spark, data_dir),
            REGISTER_ROWS.read(spark, data_dir),
            today,
        )

    @cached_property
    def bookings(self) -> DataFrame:
        """All valid bookings, including duplicates."""
        return get_valid_bookings(self.booking_rows)

    @cached_property
    def kept_bookings(self) -> DataFrame:
        """Bookings deduplicated to one per patient and day."""
        return first_bookings(self.bookings)

    @cached_property
    def states(self) -> DataFrame:
        """Deduplicated bookings with their `state`."""
        return with_booking_state(self.kept_bookings, self.today)

    @cached_property
    def active(self) -> DataFrame:
        """Deduplicated bookings that are attended or planned."""
        return get_active_bookings(self.kept_bookings, self.today)

    @cached_property
    def lines(self) -> DataFrame:
        """All valid prescription lines, including duplicates."""
        return usable_lines(self.register_rows)

    @cached_property
    def visits(self) -> DataFrame:
        """One row per visit, across all dates."""
        return aggregate_visits(self.lines)

    @cached_property
    def finished_visits(self) -> DataFrame:
        """Visits dated before `today`, which are those that the indicator counts."""
        return finished(self.visits, self.today)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Finished visits with a `compliant` flag."""
        return flag_compliant(self.finished_visits, self.active, "cabinet", "slot_ts")
