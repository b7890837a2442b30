"""Apply the corrections that staff make to bookings after export."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from rxtally.operators.frames import union_all
from rxtally.operators.grouping import READ_ORDER, with_salt
from rxtally.storage import reliable_checkpoint

# A correction identifies its booking by these three raw values, exactly as exported.
BOOKING_KEY = ["cabinet", "patient_raw", "slot_raw"]

# The latest change takes precedence, with ties broken by the higher ID. Arrival order is ignored.
PRECEDENCE_COLUMNS = ("changed_at", "correction_id")


def has_booking_key() -> Column:
    """Return whether all booking key columns are non-null. Other corrections are rejected."""
    return reduce(and_, map(isnotnull, BOOKING_KEY))


def get_rejected_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the corrections that cannot be applied, with a rejection `reason`."""
    return corrections_df.filter(~has_booking_key()).withColumn(
        "reason", lit("no_booking_named")
    )


def latest_change_agg(*detail_cols: str) -> Column:
    """Build an aggregate of the latest correction's precedence columns and `detail_cols`."""
    return F.max(struct(*PRECEDENCE_COLUMNS, *detail_cols))


def with_correction_columns(bookings_df: DataFrame) -> DataFrame:
    """Add null correction columns and preserve the original status as `exported_status`."""
    return bookings_df.withColumns(
        {
            "exported_status": col("status"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "correction_id": lit(None).cast("long"),
        }
    )


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction for each booking key as a `change` struct."""
    grouped = corrections_df.filter(has_booking_key()).groupBy(BOOKING_KEY)
    return grouped.agg(latest_change_agg("status", "site", "landed_at").alias("change"))


def get_newer_corrections(
    corrections_df: DataFrame, bookings_df: DataFrame
) -> DataFrame:
    """Return each booking's latest correction if it is newer than any already applied.

    `bookings_df` must have the columns added by `with_correction_columns`.
    """
    applied_df = (
        _get_corrected_bookings(bookings_df)
        .groupBy(BOOKING_KEY)
        .agg(latest_change_agg().alias("applied"))
    )
    incoming_df = get_latest_corrections(corrections_df).select(
        *BOOKING_KEY, "change.*"
    )
    is_newer = isnull("applied") | (struct(*PRECEDENCE_COLUMNS) > col("applied"))
    return (
        incoming_df.join(applied_df, BOOKING_KEY, "left")
        .filter(is_newer)
        .drop("applied")
    )


def merge_corrections(bookings_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    """Upsert corrections into bookings that have the columns from `with_correction_columns`.

    Corrections already applied are ranked together with incoming ones, so the merge is idempotent
    and independent of batching and order. A late-arriving row picks up its booking's correction
    and replaces any placeholder row inserted for it. Inserted rows have null read-order columns.
    """
    latest_df = get_latest_corrections(
        union_all(corrections_df, _get_corrected_bookings(bookings_df))
    )
    # A booking can have any number of duplicates, so salt them to avoid skew. Joining the latest
    # corrections to the salts that actually occur also identifies the unmatched corrections.
    salted_df = with_salt(bookings_df.filter(isnotnull("src_seq")), *READ_ORDER)
    salts_df = salted_df.select(*BOOKING_KEY, "salt").distinct()
    changes_df = reliable_checkpoint(latest_df.join(salts_df, BOOKING_KEY, "left"))
    update_exprs = {
        col_name: when(isnotnull("change"), col("change")[col_name]).otherwise(
            col(col_name)
        )
        for col_name in ("status", *PRECEDENCE_COLUMNS)
    }
    updated_df = salted_df.join(changes_df, [*BOOKING_KEY, "salt"], "left").withColumns(
        update_exprs
    )
    inserted_df = changes_df.filter(isnull("salt")).select(*BOOKING_KEY, "change.*")
    return union_all(updated_df.select(bookings_df.columns), inserted_df)


def _get_corrected_bookings(bookings_df: DataFrame) -> DataFrame:
    return bookings_df.filter(isnotnull("correction_id"))
