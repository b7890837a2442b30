"""Parse, validate and deduplicate booking exports to one booking per patient and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, when

from rxtally.functions.dates import parse_timestamp
from rxtally.functions.names import booking_patient
from rxtally.functions.statuses import is_no_show, is_subtotal, is_void
from rxtally.operators.frames import with_columns_no_pushdown
from rxtally.operators.grouping import first_row_per_group
from rxtally.rules import ABSENT, PLANNED, SUBTOTAL_MARKERS, VOID_STATUSES

# The two feeds share no ID, so patient name and day form the join key.
PATIENT_DAY_KEY = ["patient", "day"]


def drop_subtotal_rows(
    df: DataFrame, markers: Sequence[str] = SUBTOTAL_MARKERS
) -> DataFrame:
    """Remove the subtotal rows embedded in a booking export."""
    return df.filter(~is_subtotal(col("site"), markers))


def parse_bookings(raw_df: DataFrame) -> DataFrame:
    """Add `patient`, `slot_ts` and `day`, each null if its raw value cannot be parsed."""
    parsed_df = with_columns_no_pushdown(
        raw_df,
        slot_ts=parse_timestamp("slot_raw"),
        patient=booking_patient("patient_raw"),
    )
    return parsed_df.withColumn("day", col("slot_ts").cast("date"))


def get_valid_bookings(raw_df: DataFrame) -> DataFrame:
    """Return parsed bookings that have a patient and a slot time, excluding subtotal rows."""
    return parse_bookings(drop_subtotal_rows(raw_df)).dropna(
        subset=["patient", "slot_ts"]
    )


def validate_bookings(raw_df: DataFrame) -> DataFrame:
    """Parse all rows and add a rejection `reason` to those that `get_valid_bookings` drops."""
    reason = (
        when(is_subtotal(col("site")), "subtotal")
        .when(isnull("patient_raw"), "no_patient")
        .when(isnull("patient"), "short_name")
        .when(isnull("slot_raw"), "no_date")
        .when(isnull("slot_ts"), "bad_date")
    )
    return parse_bookings(raw_df).withColumn("reason", reason)


def first_bookings(bookings_df: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate to the first listed booking per patient and day, regardless of cabinet or status.

    Deduplication runs before any status filter, so a cancelled booking can mask a valid one.
    """
    return first_row_per_group(bookings_df, PATIENT_DAY_KEY, **aggregations)


def get_past_no_shows(bookings_df: DataFrame, today: date) -> DataFrame:
    """Return bookings marked absent and dated before `today`."""
    return bookings_df.filter(is_no_show(col("status"), col("day"), today))


def exclude_past_no_shows(bookings_df: DataFrame, today: date) -> DataFrame:
    """Return the exact complement of `get_past_no_shows`."""
    return bookings_df.filter(~is_no_show(col("status"), col("day"), today))


def drop_void_bookings(
    bookings_df: DataFrame, statuses: Sequence[str] = VOID_STATUSES
) -> DataFrame:
    """Remove unmarked, cancelled and rescheduled bookings."""
    return bookings_df.filter(~is_void(col("status"), statuses))


def relabel_planned(bookings_df: DataFrame, today: date) -> DataFrame:
    """Change the status from absent to planned for bookings dated `today` or later."""
    is_planned = (col("status") == ABSENT) & (col("day") >= today)
    return bookings_df.withColumn(
        "status", when(is_planned, PLANNED).otherwise(col("status"))
    )


def get_active_bookings(bookings_df: DataFrame, today: date) -> DataFrame:
    """Return attended or planned bookings, which are those that make a prescription compliant."""
    return relabel_planned(
        drop_void_bookings(exclude_past_no_shows(bookings_df, today)), today
    )


def with_booking_state(bookings_df: DataFrame, today: date) -> DataFrame:
    """Add `state`: `no_show`, `void` or `active`. Planned bookings are relabelled."""
    state = (
        when(is_no_show(col("status"), col("day"), today), "no_show")
        .when(is_void(col("status")), "void")
        .otherwise("active")
    )
    return relabel_planned(bookings_df.withColumn("state", state), today)
