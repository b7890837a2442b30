"""Test that streaming results match batch results across micro-batch boundaries and restarts."""

import os
import random
import time
from datetime import date, datetime
from pathlib import Path

import pytest

from rxtally.catalog import catalog
from rxtally.streaming import tables
from rxtally.streaming.workbooks import stream_workbook_ingest
from tests.support.faults import stopped_before_finishing
from tests.support.messy import generate_messy_tables
from tests.support.tables import (
    Checker,
    append_table_file,
    assert_same_rows,
    make_feed_rows,
)
from tests.support.workbooks import with_decoded_workbooks

# The table each stream commits last. Failing before that commit leaves a batch partially applied.
FINAL_TABLE_BY_QUERY = {
    "stream_first_bookings": "first_bookings",
    "stream_latest_booking_status": "latest_statuses",
    "stream_cabinet_hourly_load": "hourly_load",
    "stream_unit_compliance": "weekly_summary",
    "stream_unmarked_attendance": "alerts",
    "stream_missing_booking_worklist": "open_items",
}

UNIT_SUMMARY_SQL = """
    SELECT department, unit, count(*), count(*) FILTER (data_rows IS NULL),
           count(data_rows) FILTER (copy > 1), coalesce(sum(data_rows) FILTER (copy = 1), 0)
    FROM (SELECT *, row_number() OVER (PARTITION BY department, unit, content) AS copy
          FROM register_workbooks JOIN (FROM files WHERE feed = 'register') USING (file_id))
    GROUP BY department, unit
"""


def run_in_three_batches_with_restart(
    spark, name: str, final_table: str, input_dir: Path, out_dir: str
):
    """Stream the messy tables in three shuffled batches, injecting a failure in the second."""
    inputs = generate_messy_tables()
    job = catalog()[name]
    for rows in inputs.values():
        random.Random(name).shuffle(rows)

    def run_batch(batch_index: int):
        for table, rows in inputs.items():
            append_table_file(input_dir, table, rows[batch_index::3])
        return job(spark, str(input_dir), out_dir=out_dir)

    run_batch(0)
    with stopped_before_finishing(final_table):
        run_batch(1)
    return run_batch(2)


def test_workbooks_are_loaded_exactly_once(spark, messy, tmp_path, out_dir):
    checker = with_decoded_workbooks(Checker(messy))
    expected = checker.select(UNIT_SUMMARY_SQL)
    input_dir = tmp_path / "inbox"
    summary_df = run_in_three_batches_with_restart(
        spark, "stream_workbook_ingest", "account", input_dir, out_dir
    )
    assert_same_rows(summary_df, expected)
    _, num_rejected, num_duplicates, num_lines = (
        sum(column) for column in list(zip(*expected))[2:]
    )
    assert num_rejected and num_duplicates
    assert tables.LOADED_LINES.open(spark, out_dir).read().count() == num_lines
    assert tables.REJECTED_FILES.open(spark, out_dir).read().count() == num_rejected


def test_workbook_ingest_summary_matches_sql_on_full_dataset(spark, hospital):
    expected = with_decoded_workbooks(Checker(hospital)).select(UNIT_SUMMARY_SQL)
    assert_same_rows(stream_workbook_ingest(spark, hospital), expected)


def test_rejected_corrections_are_quarantined_once(spark, messy, out_dir):
    catalog()["stream_latest_booking_status"](spark, messy, out_dir)
    expected = Checker(messy).select(
        """SELECT DISTINCT correction_id FROM booking_corrections
           WHERE cabinet IS NULL OR patient_raw IS NULL OR slot_raw IS NULL"""
    )
    quarantine_df = tables.REJECTED_CORRECTIONS.open(spark, out_dir).read()
    assert_same_rows(quarantine_df.select("correction_id"), expected)


def test_alerts_are_deduplicated_across_batches(spark, tmp_path, out_dir):
    # The patient name is synthetic.
    for src_seq, hour in enumerate(["9:00", "10:00"]):
        no_show = [("101", "1 Аа Бб Вв", f"26.03.2024 {hour}", "Неявка")]
        bookings = make_feed_rows(
            "cabinet patient_raw slot_raw status", no_show, src_seq=src_seq
        )
        line = [("Аа Бб Вв", "26.03.2024")]
        lines = make_feed_rows("patient_raw issued_raw", line, src_seq=src_seq)
        append_table_file(tmp_path, "booking_rows", bookings)
        append_table_file(tmp_path, "register_rows", lines)
        catalog()["stream_unmarked_attendance"](spark, str(tmp_path), out_dir=out_dir)
    alerts = tables.ALERTS.open(spark, out_dir)
    assert [alerts.changes(batch_id).count() for batch_id in alerts.batches()] == [1, 0]


def test_only_due_alerts_are_stored(spark, clinic, out_dir):
    def run_and_get_alert_slots(today: date) -> list[datetime]:
        result = clinic.run(
            "stream_unmarked_attendance", today=today, out_dir=out_dir
        ).toArrow()
        assert_same_rows(tables.ALERTS.open(spark, out_dir).read(), result)
        return sorted(result["slot_ts"].to_pylist())

    clinic.prescribe("А", "26.03.2024", "27.03.2024")
    for slot in ("26.03.2024 9:00", "27.03.2024 11:00", "27.03.2024 10:00"):
        clinic.book("А", slot, "Неявка")
    first_slot = datetime(2024, 3, 26, 9)
    second_slot = datetime(2024, 3, 27, 10)
    assert run_and_get_alert_slots(date(2024, 3, 27)) == [first_slot]
    assert run_and_get_alert_slots(date(2024, 3, 28)) == [first_slot, second_slot]
    assert tables.ALERT_EVENTS.open(spark, out_dir).changes(0).count() == 4


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, out_dir):
    rows = generate_messy_tables()["booking_rows"]
    job = catalog()["stream_first_bookings"]
    append_table_file(tmp_path, "booking_rows", rows[::2])
    job(spark, str(tmp_path), out_dir)
    append_table_file(tmp_path, "booking_rows", rows[1::2])
    old_mtime = time.time() - 30 * 86400
    os.utime(tmp_path / "booking_rows.parquet/part-1.parquet", (old_mtime, old_mtime))
    expected = job(spark, str(tmp_path))
    assert_same_rows(job(spark, str(tmp_path), out_dir), expected)
