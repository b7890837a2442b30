"""Test that rerunning a job after new input arrives gives the same result as a full run."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest

from rxtally.catalog import catalog
from tests.support.clinic import ABSENT, ATTENDED
from tests.support.faults import get_parquet_mtimes
from tests.support.messy import generate_messy_tables
from tests.support.tables import append_table_file, assert_same_rows, write_tables

BOTH_FEEDS = ["booking_rows", "register_rows"]
INCREMENTAL_INPUTS = {
    "upsert_booking_corrections": ["booking_corrections", "booking_rows"],
    "reload_register_week": ["register_rows", "register_workbooks"],
    "incremental_unit_day_counts": BOTH_FEEDS[::-1],
    "stream_first_bookings": ["booking_rows"],
    "stream_latest_booking_status": ["booking_corrections"],
    "stream_cabinet_hourly_load": ["booking_rows"],
    "stream_unit_compliance": BOTH_FEEDS,
    "stream_unmarked_attendance": BOTH_FEEDS,
    "stream_missing_booking_worklist": [*BOTH_FEEDS[::-1], "booking_corrections"],
    "stream_workbook_ingest": ["register_workbooks"],
}


def grown_and_fresh(
    spark, name: str, messy: str, folder: Path
) -> tuple[pa.Table, pa.Table]:
    """Return a job's incremental and full-run results.

    The incremental run starts with half the rows of each incremental input and is repeated
    after the remaining rows are appended to each table.
    """
    job = catalog()[name]
    inputs = generate_messy_tables()
    out_dir = str(folder / "out")
    initial_inputs = {table: inputs[table][::2] for table in INCREMENTAL_INPUTS[name]}
    input_dir = write_tables(folder / "inbox", **inputs | initial_inputs)
    job(spark, input_dir, out_dir=out_dir)
    for table in INCREMENTAL_INPUTS[name]:
        append_table_file(input_dir, table, inputs[table][1::2])
        os.utime(Path(input_dir, f"{table}.parquet/part-1.parquet"), (0, 0))
        incremental_df = job(spark, input_dir, out_dir=out_dir)
    return incremental_df.toArrow(), job(spark, messy).toArrow()


@pytest.fixture(scope="module")
def trials(spark, messy, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the jobs concurrently, because a single job leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            name: pool.submit(
                grown_and_fresh, spark, name, messy, tmp_path_factory.mktemp(name)
            )
            for name in INCREMENTAL_INPUTS
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", INCREMENTAL_INPUTS)
def test_incremental_run_matches_full_run_with_late_backdated_files(trials, name):
    assert_same_rows(*trials[name].result())


def test_late_booking_with_old_landed_at_makes_visit_compliant(clinic, out_dir):
    clinic.prescribe("А", "05.03.2024")
    assert (
        clinic.run("incremental_unit_day_counts", out_dir=out_dir).first().compliant
        == 0
    )
    clinic.book("А", "05.03.2024", landed_at=datetime(2024, 3, 5))
    assert (
        clinic.run("incremental_unit_day_counts", out_dir=out_dir).first().compliant
        == 1
    )


def test_late_export_replaces_booking_inserted_by_correction(clinic, out_dir):
    def run_upsert():
        bookings_df = clinic.run("upsert_booking_corrections", out_dir=out_dir)
        return bookings_df.select("src_row", "correction_id", "site", "status")

    clinic.correct("А", "05.03.2024", ATTENDED, datetime(2024, 3, 6))
    assert_same_rows(run_upsert(), [(None, 1, None, ATTENDED)])
    clinic.book("А", "05.03.2024", ABSENT, site="Корпус")
    assert_same_rows(run_upsert(), [(2, 1, "Корпус", ATTENDED)])


def test_correction_rewrites_only_affected_week_partition(clinic, out_dir):
    def upsert_and_get_written_partitions() -> set[str]:
        mtimes_before = get_parquet_mtimes(f"{out_dir}/corrected_bookings")
        assert clinic.run("upsert_booking_corrections", out_dir=out_dir).count() == 3
        mtimes_after = get_parquet_mtimes(f"{out_dir}/corrected_bookings")
        assert mtimes_before.items() <= mtimes_after.items()
        return {
            Path(file).parent.name
            for file in mtimes_after.keys() - mtimes_before.keys()
        }

    for slot in ("05.03.2024", "12.03.2024", "вчера"):
        clinic.book("А", slot, ABSENT)
        clinic.correct("А", slot, None, datetime(2024, 3, 13))
    assert upsert_and_get_written_partitions() == {
        "week=2024-03-04",
        "week=2024-03-11",
        "week=undated",
    }
    clinic.correct("А", "12.03.2024", ATTENDED, datetime(2024, 3, 14))
    clinic.correct("А", "05.03.2024", ATTENDED, datetime(2024, 3, 6))
    assert upsert_and_get_written_partitions() == {"week=2024-03-11"}
    assert upsert_and_get_written_partitions() == set()
