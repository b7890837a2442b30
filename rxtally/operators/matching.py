"""Joins between visits and bookings.

Both sides are already deduplicated: one booking per patient and day, and one visit per patient,
department and raw date string. A placeholder name on a third of the raw rows therefore causes no
skew here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    struct,
)

from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.grouping import READ_ORDER, salted_left_join
from rxtally.storage import reliable_checkpoint


def flag_compliant(
    visits_df: DataFrame, active_bookings_df: DataFrame, *detail_cols: str
) -> DataFrame:
    """Add `compliant` and the `detail_cols` of the active booking for the same patient and day."""
    booked_df = active_bookings_df.select(
        *PATIENT_DAY_KEY, lit(True).alias("compliant"), *detail_cols
    )
    return visits_df.join(booked_df, PATIENT_DAY_KEY, "left").fillna(
        {"compliant": False}
    )


def get_unbooked_visits(
    visits_df: DataFrame, active_bookings_df: DataFrame
) -> DataFrame:
    """Return the visits of patients who have no active booking on any day.

    A patient has at most one booking per day, so bookings are not deduplicated further. With no
    aggregate directly below the join, Spark can split a skewed patient key across tasks.
    """
    return visits_df.join(active_bookings_df.select("patient"), "patient", "left_anti")


def match_no_shows(no_shows_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Return each no-show once for every visit that the patient made that day."""
    return no_shows_df.join(visits_df.select(PATIENT_DAY_KEY), PATIENT_DAY_KEY)


def prescribed_days(lines_df: DataFrame) -> DataFrame:
    """Return the distinct patient-days that have a prescription, flagged as `prescribed`."""
    return (
        lines_df.select(PATIENT_DAY_KEY).distinct().withColumn("prescribed", lit(True))
    )


def get_unmatched_days(lines_df: DataFrame, active_bookings_df: DataFrame) -> DataFrame:
    """Return the patient-days that appear in only one feed.

    `prescribed` is true for a visit without a booking. It is false for a booking without a visit,
    in which case `cabinet` is also populated.
    """
    booked_df = active_bookings_df.select(
        *PATIENT_DAY_KEY, "cabinet", lit(True).alias("booked")
    )
    return (
        prescribed_days(lines_df)
        .join(booked_df, PATIENT_DAY_KEY, "full")
        .filter(isnull("prescribed") | isnull("booked"))
        .select(
            *PATIENT_DAY_KEY, isnotnull("prescribed").alias("prescribed"), "cabinet"
        )
    )


def with_adjacent_bookings(
    visits_df: DataFrame, active_bookings_df: DataFrame, *detail_cols: str
) -> DataFrame:
    """Apply `with_adjacent_days` to visits, which can have many rows per patient and day.

    Each patient-day is looked up once, then joined back to the visits with a salted join.
    """
    visits_df = reliable_checkpoint(visits_df)
    adjacent_df = with_adjacent_days(
        visits_df.select(PATIENT_DAY_KEY).distinct(), active_bookings_df, *detail_cols
    )
    return salted_left_join(visits_df, adjacent_df, PATIENT_DAY_KEY, READ_ORDER)


def with_adjacent_days(
    patient_days_df: DataFrame, events_df: DataFrame, *detail_cols: str
) -> DataFrame:
    """As-of join events in both directions to a table with one row per patient and day.

    Adds `same_day`, which flags whether the patient has an event on the row's day, and `earlier`
    and `later`: the `day` and `detail_cols` of the nearest event on either side, or null.

    A patient's events on the same day must have identical `detail_cols`. This bounds the collected
    array to one entry per calendar day, however many rows the patient has.
    """
    history_df = events_df.groupBy("patient").agg(
        collect_set(struct("day", *detail_cols)).alias("diary")
    )
    day = col("day")
    adjacent_exprs = {
        "same_day": array_contains("diary.day", day).eqNullSafe(True),
        "earlier": array_max(F.filter("diary", lambda event: event["day"] < day)),
        "later": array_min(F.filter("diary", lambda event: event["day"] > day)),
    }
    return (
        patient_days_df.join(history_df, "patient", "left")
        .withColumns(adjacent_exprs)
        .drop("diary")
    )
