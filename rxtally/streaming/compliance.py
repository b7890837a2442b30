"""Streaming jobs that reconcile the booking and register feeds regardless of arrival order.

The feeds are unioned and aggregated rather than joined. A stream-stream join would keep every raw
row in state and match each one against all rows with the same patient name and day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from rxtally.functions.dates import week_start
from rxtally.operators.bookings import (
    PATIENT_DAY_KEY,
    get_active_bookings,
    get_valid_bookings,
)
from rxtally.operators.frames import union_all
from rxtally.operators.prescriptions import finished, unfinished, usable_lines
from rxtally.operators.summaries import roll_up_counts, with_unit_percent
from rxtally.plans.upkeep.ledger import ComplianceLedger, build_evidence
from rxtally.rules import ABSENT, DEFAULT_RUN_DATE
from rxtally.sinks.versions import Versions
from rxtally.sources.tables import BOOKING_CORRECTIONS, BOOKING_ROWS, REGISTER_ROWS
from rxtally.storage import cached, resolve_output_folder
from rxtally.streaming import tables
from rxtally.streaming.runner import run_stream


def stream_weekly_summary(
    booking_rows_df: DataFrame,
    register_rows_df: DataFrame,
    today: date,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Publish the summary per unit and week to `<folder>/weekly_summary` after each micro-batch.

    A late row can remove a visit from a unit, and streaming aggregations do not support retractions.
    Each batch is therefore merged into a ledger that recomputes the counts for the affected days.
    """
    spark = booking_rows_df.sparkSession
    ledger = ComplianceLedger(spark, folder)
    summary_folder = Versions(spark, f"{folder}/weekly_summary")

    def publish_summary() -> None:
        daily_counts_df = finished(ledger.counts.read(), today)
        weekly_counts_df = roll_up_counts(
            daily_counts_df, "unit", week_start("day").alias("week_start")
        )
        with summary_folder.publish() as path:
            with_unit_percent(weekly_counts_df).write.parquet(path)

    def process_batch(batch_id: int, evidence_df: DataFrame) -> None:
        ledger.merge(batch_id, evidence_df)
        publish_summary()

    last_published = summary_folder.current()
    run_stream(
        build_evidence(booking_rows_df, register_rows_df),
        process_batch,
        folder,
        every,
        precompute=False,
    )
    if summary_folder.current() == last_published:
        # No new rows arrived, but more days may have ended since the last run.
        publish_summary()
    return spark.read.parquet(summary_folder.current())


def stream_attendance_alerts(
    booking_rows_df: DataFrame,
    register_rows_df: DataFrame,
    today: date,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain `<folder>/alerts`: absences with a same-day prescription, by cabinet and department.

    An alert is written once its day has ended, and updated only if an absence with an earlier slot
    arrives. Until its day ends it is staged in `pending_alerts`, and a restart on a later day
    promotes it. The streaming state holds one slot per patient, day and cabinet, and one row per
    prescribing department.
    """
    absences_df = get_valid_bookings(
        booking_rows_df.filter(col("status") == ABSENT).dropna(subset="cabinet")
    )
    events_df = union_all(
        absences_df.select(*PATIENT_DAY_KEY, "cabinet", "slot_ts"),
        usable_lines(register_rows_df).select(*PATIENT_DAY_KEY, "department"),
    )
    alerts_table, pending_table, events_table = (
        spec.open(booking_rows_df.sparkSession, folder)
        for spec in (tables.ALERTS, tables.PENDING_ALERTS, tables.ALERT_EVENTS)
    )

    def upsert_due_alerts(candidates_df: DataFrame) -> None:
        due_df = finished(candidates_df, today)
        existing_df = alerts_table.read(
            keys=due_df.select(PATIENT_DAY_KEY)
        ).withColumnRenamed("slot_ts", "stored")
        is_new_or_earlier = isnull("stored") | (col("slot_ts") < col("stored"))
        updates_df = due_df.join(existing_df, tables.ALERT_KEY, "left").filter(
            is_new_or_earlier
        )
        alerts_table.upsert(alerts_table.next_batch(), updates_df)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        prior_events_df = events_table.read(
            before=batch_id, keys=batch_df.select(PATIENT_DAY_KEY)
        )
        events_table.upsert(batch_id, batch_df)
        with cached(
            _build_alerts(events_table.merge(union_all(prior_events_df, batch_df)))
        ) as candidates_df:
            pending_table.upsert(batch_id, unfinished(candidates_df, today))
            upsert_due_alerts(candidates_df)

    if not finished(pending_table.read(), today).isEmpty():
        upsert_due_alerts(pending_table.read())
    run_stream(events_table.merge(events_df), process_batch, folder, every)
    return finished(alerts_table.read(), today)


def stream_worklist(
    booking_rows_df: DataFrame,
    corrections_df: DataFrame,
    register_rows_df: DataFrame,
    today: date,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain `<folder>/open_items`: prescriptions whose patient has no active booking that day.

    `<folder>/booked_days` records every booked patient-day, so prescription lines that arrive after
    their booking are also matched.
    """
    spark = booking_rows_df.sparkSession
    bookings_df = get_active_bookings(
        get_valid_bookings(union_all(booking_rows_df, corrections_df)), today
    )
    lines_df = usable_lines(register_rows_df).select(*tables.OPEN_ITEM_KEY, "landed_at")
    updates_df = (
        union_all(lines_df, bookings_df.select(PATIENT_DAY_KEY))
        .groupBy(tables.OPEN_ITEM_KEY)
        .agg(count("*").alias("line_count"), F.min("landed_at").alias("opened_at"))
    )
    items_table = tables.OPEN_ITEMS.open(spark, folder)
    booked_days_table = tables.BOOKED_DAYS.open(spark, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        booking_keys_df = batch_df.filter(isnull("department")).select(PATIENT_DAY_KEY)
        prescriptions_df = batch_df.filter(isnotnull("department"))
        booked_days_table.upsert(batch_id, booking_keys_df)
        matched_keys_df = booked_days_table.read(
            keys=prescriptions_df.select(PATIENT_DAY_KEY)
        )
        tombstones_df = items_table.read(before=batch_id, keys=booking_keys_df).select(
            tables.OPEN_ITEM_KEY
        )
        items_table.upsert(
            batch_id,
            union_all(
                tombstones_df,
                prescriptions_df.join(matched_keys_df, PATIENT_DAY_KEY, "left_anti"),
            ),
        )

    run_stream(updates_df, process_batch, folder, every)
    return items_table.read()


def stream_unit_compliance(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the weekly unit summary as rows from both feeds arrive, in any order."""
    feeds = BOOKING_ROWS.stream(spark, data_dir), REGISTER_ROWS.stream(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stream_unit_compliance")
    return stream_weekly_summary(*feeds, today, folder, every)


def stream_unmarked_attendance(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert a cabinet once both a patient's absence and a same-day prescription have arrived."""
    feeds = BOOKING_ROWS.stream(spark, data_dir), REGISTER_ROWS.stream(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "stream_unmarked_attendance")
    return stream_attendance_alerts(*feeds, today, folder, every)


def stream_missing_booking_worklist(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a worklist of unbooked prescriptions. Items close when staff add or correct a booking."""
    sources = (BOOKING_ROWS, BOOKING_CORRECTIONS, REGISTER_ROWS)
    folder = resolve_output_folder(spark, out_dir, "stream_missing_booking_worklist")
    return stream_worklist(
        *(source.stream(spark, data_dir) for source in sources), today, folder, every
    )


def _build_alerts(events_df: DataFrame) -> DataFrame:
    absences_df = events_df.filter(isnull("department")).drop("department")
    prescriptions_df = events_df.filter(isnotnull("department")).select(
        *PATIENT_DAY_KEY, "department"
    )
    return absences_df.join(prescriptions_df, PATIENT_DAY_KEY)
