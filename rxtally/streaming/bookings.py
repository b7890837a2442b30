"""Streaming jobs for bookings and booking corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit

from rxtally.functions.dates import hour_start, is_off_schedule
from rxtally.operators.bookings import (
    PATIENT_DAY_KEY,
    first_bookings,
    get_valid_bookings,
)
from rxtally.operators.corrections import (
    BOOKING_KEY,
    PRECEDENCE_COLUMNS,
    has_booking_key,
    get_rejected_corrections,
)
from rxtally.operators.grouping import READ_ORDER
from rxtally.rules import VOID_STATUSES
from rxtally.sources.tables import BOOKING_CORRECTIONS, BOOKING_ROWS
from rxtally.storage import resolve_output_folder
from rxtally.streaming import tables
from rxtally.streaming.runner import deduplicate_stream, run_stream


def keep_first_bookings(
    booking_rows_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain `<folder>/first_bookings`: the first row and `seen` row count per patient and day."""
    bookings_df = get_valid_bookings(booking_rows_df).select(
        *PATIENT_DAY_KEY, *READ_ORDER, "cabinet", "status"
    )
    updates_df = first_bookings(bookings_df, seen=count("*"))
    table = tables.FIRST_BOOKINGS.open(booking_rows_df.sparkSession, folder)
    run_stream(updates_df, table.upsert, folder, every)
    return table.read()


def stream_latest_statuses(
    corrections_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain `<folder>/latest_statuses`: the latest correction and `changes` count per booking.

    Corrections without a booking key are written to `quarantine/corrections`.
    """
    spark = corrections_df.sparkSession
    deduplicated_df = deduplicate_stream(
        corrections_df, [*PRECEDENCE_COLUMNS, "site", *BOOKING_KEY, "status"]
    )
    status_table = tables.LATEST_STATUSES.open(spark, folder)
    quarantine_table = tables.REJECTED_CORRECTIONS.open(spark, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        quarantine_table.upsert(batch_id, get_rejected_corrections(batch_df))
        valid_df = batch_df.filter(has_booking_key()).withColumn("changes", lit(1))
        status_table.upsert(batch_id, status_table.merge(valid_df))

    run_stream(deduplicated_df, process_batch, folder, every)
    return status_table.read()


def stream_hourly_load(
    booking_rows_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain `<folder>/hourly_load`: distinct scheduled bookings per cabinet and slot hour.

    Cancelled and rescheduled bookings are excluded; bookings with no status still occupy their slot.
    """
    occupies_slot = ~col("status").isin(*VOID_STATUSES).eqNullSafe(True)
    bookings_df = get_valid_bookings(
        booking_rows_df.filter(occupies_slot & isnotnull("cabinet"))
    )
    scheduled_df = bookings_df.filter(~is_off_schedule("slot_ts"))
    increments_df = deduplicate_stream(
        scheduled_df, ["cabinet", "patient", "slot_ts"]
    ).select(
        "cabinet",
        hour_start(col("slot_ts")).alias("hour_start"),
        lit(1).alias("bookings"),
    )
    table = tables.HOURLY_LOAD.open(booking_rows_df.sparkSession, folder)
    run_stream(
        increments_df,
        lambda batch_id, batch_df: table.upsert(batch_id, table.merge(batch_df)),
        folder,
        every,
    )
    return table.read()


def stream_first_bookings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain deduplicated bookings, keeping the first by read order regardless of arrival order."""
    folder = resolve_output_folder(spark, out_dir, "stream_first_bookings")
    return keep_first_bookings(BOOKING_ROWS.stream(spark, data_dir), folder, every)


def stream_latest_booking_status(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each corrected booking's latest status, tolerating duplicate or out-of-order delivery."""
    folder = resolve_output_folder(spark, out_dir, "stream_latest_booking_status")
    return stream_latest_statuses(
        BOOKING_CORRECTIONS.stream(spark, data_dir), folder, every
    )


def stream_cabinet_hourly_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each cabinet's scheduled load per slot hour as bookings arrive."""
    folder = resolve_output_folder(spark, out_dir, "stream_cabinet_hourly_load")
    return stream_hourly_load(BOOKING_ROWS.stream(spark, data_dir), folder, every)
