"""Tests for the nightly jobs: results, output files and rerun behaviour."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxtally.plans.jobs import extracts, handouts, loading, nightly
from rxtally.plans.quality.accounting import quarantine_bad_rows
from rxtally.plans.quality.deliveries import audit_workbook_downloads
from rxtally.plans.reconciliation.detail import clean_bookings, prescription_visits
from rxtally.sinks.versions import Versions
from rxtally.sources.tables import BOOKING_ROWS, SchemaMismatchError
from tests.support.costs import stages_run
from tests.support.faults import stopped_before_finishing
from tests.support.tables import (
    Checker,
    make_arrow_table,
    assert_same_rows,
    make_manifest,
    collect_sorted,
    write_tables,
)
from tests.support.workbooks import (
    BOOKING_SHEET,
    export,
    read_cells,
    read_column_widths,
    with_decoded_workbooks,
)

MANIFEST_DEPARTMENT_FILTER = "department IN (SELECT department FROM read_org_manifest)"


def test_booking_workbooks_are_ingested(spark, data_dir, out_dir):
    checker = with_decoded_workbooks(Checker(data_dir))
    bookings_df = loading.ingest_booking_workbooks(spark, data_dir, out_dir)
    assert_same_rows(bookings_df, checker.select("SELECT * FROM booking_sheets"))
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine/booking_files").select("file_id"),
        checker.select(
            "SELECT file_id FROM files WHERE feed = 'booking' AND data_rows IS NULL"
        ),
    )


def test_registers_are_staged(spark, data_dir, out_dir):
    checker = with_decoded_workbooks(Checker(data_dir))
    staged_df = loading.stage_prescription_registers(spark, data_dir, out_dir)
    assert_same_rows(staged_df, checker.select("SELECT * FROM staged"))

    downloads_sql = (
        "register_workbooks JOIN (FROM files WHERE feed = 'register') USING (file_id)"
    )
    rejected_files = checker.select(
        f"""SELECT file_id, unit_seq IS NULL FROM {downloads_sql}
            LEFT JOIN listed_units USING (department, unit)
            WHERE unit_seq IS NULL OR data_rows IS NULL"""
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/register_files")
    assert_same_rows(
        quarantine_df.selectExpr("file_id", "reason = 'unlisted'"), rejected_files
    )
    missing_units = checker.select(
        f"""SELECT * FROM listed_units
            ANTI JOIN (FROM {downloads_sql} WHERE data_rows IS NOT NULL) USING (department, unit)"""
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/units_without_workbook"), missing_units
    )
    for file in Path(out_dir, "staged_register").rglob("*.parquet"):
        rows = pq.ParquetFile(file).read().to_pylist()
        sort_keys = [(row["unit_seq"], row["file_id"], row["src_row"]) for row in rows]
        assert (
            sort_keys == sorted(sort_keys)
            and len({row["department"] for row in rows}) == 1
        )


@pytest.mark.parametrize(
    "job", [loading.ingest_booking_workbooks, loading.stage_prescription_registers]
)
def test_loading_overwrites_previous_output(spark, hospital, messy, out_dir, job):
    expected = collect_sorted(job(spark, messy))
    job(spark, hospital, out_dir)
    assert_same_rows(job(spark, messy, out_dir), expected)


def test_downloads_are_audited(spark, data_dir):
    expected = with_decoded_workbooks(Checker(data_dir)).select("""SELECT feed, file_id,
                  CASE WHEN data_rows IS NULL THEN 'unreadable' WHEN first < file_id THEN 'repeat'
                       WHEN data_rows = 0 THEN 'empty' ELSE 'ok' END,
                  data_rows, first
           FROM (SELECT *, min(file_id) OVER (PARTITION BY feed, content) AS first
                 FROM (SELECT 'booking' AS feed, file_id, content FROM booking_workbooks
                       UNION ALL SELECT 'register', file_id, content FROM register_workbooks))
           JOIN files USING (feed, file_id)""")
    assert_same_rows(audit_workbook_downloads(spark, data_dir), expected)


@pytest.mark.parametrize(
    "job", [extracts.extract_week_bookings, extracts.extract_week_prescriptions]
)
def test_extract_fully_overwrites_previous_output(spark, messy, out_dir, job):
    monday_count = job(spark, messy, date(2024, 3, 25), out_dir).count()
    assert monday_count > job(spark, messy, date(2024, 3, 24), out_dir).count() > 0
    assert job(spark, messy, date(2030, 1, 2), out_dir).count() == 0
    assert not list(Path(out_dir).rglob("*.parquet"))


def test_daily_run(spark, data_dir, out_dir):
    checker = Checker(data_dir).with_results("read_org_manifest")
    checker.replace(
        "register_rows",
        f"SELECT * FROM register_rows WHERE {MANIFEST_DEPARTMENT_FILTER}",
    )
    reports_df = nightly.daily_reconciliation_run(spark, data_dir, out_dir=out_dir)
    assert_same_rows(reports_df, checker.result("printed_reports"))

    version_dir = Path(Versions(spark, f"{out_dir}/reports").current())
    sheets = [
        read_cells(file.read_bytes()) for file in (version_dir / "workbooks").iterdir()
    ]
    assert [(len(sheets) - 3,)] == checker.select(
        "SELECT count(DISTINCT department) FROM read_org_manifest"
    )
    assert sum(len(rows) - 1 for rows in sheets) == reports_df.count()
    dropped_df = spark.read.parquet(str(version_dir / "dropped_rows")).filter(
        "reason != 'subtotal'"
    )
    assert_same_rows(
        dropped_df,
        checker.with_results("quarantine_bad_rows").select(
            "SELECT feed, reason, count(*) FROM quarantine_bad_rows GROUP BY ALL"
        ),
    )


def test_run_from_workbooks(spark, data_dir, out_dir):
    checker = with_decoded_workbooks(Checker(data_dir))
    checker.replace("booking_rows", "SELECT *, file_id AS src_seq FROM booking_sheets")
    checker.replace(
        "register_rows",
        "SELECT *, dense_rank() OVER (ORDER BY unit_seq, file_id) AS src_seq FROM staged",
    )
    reports_df = nightly.workbooks_to_reports_run(spark, data_dir, out_dir=out_dir)
    assert_same_rows(reports_df, checker.result("printed_reports"))
    manifest = "".join(
        file.read_text("utf-8") for file in Path(out_dir, "manifest").glob("part-*")
    )
    assert (
        "units" in manifest and "password" not in manifest and "login" not in manifest
    )


def test_interrupted_run_keeps_previous_reports_and_rerun_replaces_them(
    spark, messy, out_dir
):
    def read_current_files() -> dict[str, bytes]:
        workbook_dir = Path(
            Versions(spark, f"{out_dir}/report_missing_booking").current(), "workbooks"
        )
        return {file.name: file.read_bytes() for file in workbook_dir.iterdir()}

    handouts.publish_department_workbooks(spark, messy, date(2024, 3, 27), out_dir)
    previous_files = read_current_files()
    unmanaged_file = Path(out_dir, "report_missing_booking/own.xlsx")
    unmanaged_file.write_bytes(b"not the job's")
    with stopped_before_finishing("report_missing_booking"):
        handouts.publish_department_workbooks(spark, messy, out_dir=out_dir)
    assert read_current_files() == previous_files
    assert {file.name for file in Path(out_dir).rglob("*.xlsx")} == {
        *previous_files,
        "own.xlsx",
    }

    summary_df = handouts.publish_department_workbooks(spark, messy, out_dir=out_dir)
    file_stats = [
        (name, len(read_cells(content)) - 1, *read_column_widths(content))
        for name, content in read_current_files().items()
    ]
    assert_same_rows(summary_df.drop("department"), file_stats)
    assert not read_current_files().keys() & previous_files.keys()
    remaining_names = {
        path.name
        for path in unmanaged_file.parent.iterdir()
        if not path.name.startswith(".")
    }
    assert remaining_names == {
        "v000001",
        "v000001.done",
        "v000002",
        "v000002.done",
        "own.xlsx",
    }
    assert unmanaged_file.read_bytes() == b"not the job's"


def test_downloads_are_merged_into_department_workbooks(spark, data_dir):
    expected = with_decoded_workbooks(Checker(data_dir)).select("""SELECT department,
                  row_number() OVER (PARTITION BY department ORDER BY unit_seq, file_id, src_row),
                  * EXCLUDE (department, unit_seq, file_id, src_row)
           FROM staged""")
    merged_df = handouts.merge_department_workbooks(spark, data_dir, rows_per_sheet=100)
    assert_same_rows(merged_df, expected)


def test_booking_folder_is_read_non_recursively_regardless_of_file_names(
    spark, tmp_path, out_dir
):
    # The patient is fictitious.
    workbook = export(
        BOOKING_SHEET, [("А", "101", "1 Аа Бб Вв", "26.03.2024", "Явка")] * 2
    )
    file_names = ["a.xlsx", "_b.xlsx", ".c.xlsx", "Копия [4]", "old/e.xlsx"]
    (tmp_path / "in/old").mkdir(parents=True)
    for name, content in {**dict.fromkeys(file_names, workbook), "empty": b""}.items():
        (tmp_path / "in" / name).write_bytes(content)
    expected = [
        (".c.xlsx", 1, 2, 1),
        ("_b.xlsx", 2, 2, 0),
        ("a.xlsx", 3, 2, 0),
        ("empty", 4, None, None),
        ("Копия [4]", 5, 2, 0),
    ]
    assert_same_rows(
        loading.sweep_bookings(spark, str(tmp_path / "in"), out_dir), expected
    )


def test_valid_and_dropped_counts_sum_to_input_count(spark, messy, out_dir):
    checker = Checker(messy)
    valid_count = clean_bookings(spark, messy, out_dir).count()
    dropped_counts = dict(
        spark.read.parquet(f"{out_dir}/dropped_rows").drop("feed").collect()
    )
    assert dropped_counts.keys() == {
        "subtotal",
        "no_patient",
        "short_name",
        "no_date",
        "bad_date",
    }
    assert [(valid_count + sum(dropped_counts.values()),)] == checker.select(
        "SELECT count(*) FROM booking_rows"
    )

    valid_count = sum(
        row.line_count for row in prescription_visits(spark, messy, out_dir).collect()
    )
    dropped_counts = dict(
        spark.read.parquet(f"{out_dir}/dropped_rows").drop("feed").collect()
    )
    assert [(valid_count + sum(dropped_counts.values()),)] == checker.select(
        "SELECT count(*) FROM register_rows"
    )


def test_quarantine_preserves_all_rows_and_columns(spark, messy, out_dir):
    quarantine_bad_rows(spark, messy, out_dir)
    for feed in ("booking", "register"):
        stored_df = spark.read.parquet(f"{out_dir}/{feed}")
        source_rows = Checker(messy).select(f"SELECT * FROM {feed}_rows")
        assert_same_rows(stored_df.drop("reason", "outcome"), source_rows)
        assert stored_df.filter("(outcome = 'accepted') != (reason IS NULL)").isEmpty()


def test_quarantine_does_not_buffer_rows_in_memory(spark, messy, out_dir):
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    with stages_run(spark) as stages:
        quarantine_bad_rows(spark, messy, out_dir)
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0, 0]
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_feed_schema_mismatch_raises(spark, tmp_path):
    schema_without_site = BOOKING_ROWS.schema.replace("site string, ", "")
    invalid_schema = schema_without_site.replace("status string", "status int")
    pq.write_table(
        make_arrow_table(invalid_schema, []), BOOKING_ROWS.path(str(tmp_path))
    )
    with pytest.raises(
        SchemaMismatchError, match="site should be string but is missing; status should"
    ):
        quarantine_bad_rows(spark, str(tmp_path))


def test_malformed_manifest_raises_without_leaking_credentials(spark, tmp_path):
    document = "[" + make_manifest([("Север", ["ОСП 1"])]) + "]"
    data_dir = write_tables(
        tmp_path, org_manifest=[{"manifest_id": 1, "document": document}]
    )
    with pytest.raises(Exception, match="not a list of departments") as exc_info:
        loading.read_org_manifest(spark, data_dir)
    assert "password" not in str(exc_info.value)
