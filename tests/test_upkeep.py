"""Tests that stored tables stay correct under late data, reruns and interrupted writes."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rxtally.operators.prescriptions import finished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.periods import DateRange
from rxtally.plans.upkeep import backfill, corrections, history, ledger, register
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.upserts import UpsertTable, latest_by_key
from rxtally.sinks.versions import Versions
from rxtally.sources.tables import BOOKING_CORRECTIONS, BOOKING_ROWS, REGISTER_ROWS
from tests.support.clinic import ClinicBuilder
from tests.support.costs import stages_run
from tests.support.faults import get_parquet_mtimes, stopped_before_finishing
from tests.support.tables import (
    Checker,
    assert_same_rows,
    make_df,
    make_feed_rows,
    collect_sorted,
    write_tables,
)
from tests.support.workbooks import with_decoded_workbooks


def test_upsert_table_applies_each_batch_once_across_snapshots(spark, out_dir):
    schema = "key int, value int"
    table = UpsertTable(
        spark, out_dir, schema, latest_by_key("key"), batches_per_snapshot=2
    )
    assert table.read().isEmpty()
    for batch_id in range(4):
        table.upsert(
            batch_id, make_df(spark, schema, [(-1, batch_id), (batch_id, batch_id)])
        )
    table.upsert(3, make_df(spark, schema, [(-1, 99)]))
    with stopped_before_finishing("changes"):
        table.upsert(4, make_df(spark, schema, [(-1, 99)]))

    assert Versions(spark, f"{out_dir}/snapshots").finished == [2]
    assert_same_rows(table.read(), [(-1, 3), (0, 0), (1, 1), (2, 2), (3, 3)])
    assert_same_rows(table.read(before=2), [(-1, 1), (0, 0), (1, 1)])


def test_batch_reads_and_compacts_only_affected_week_partitions(spark, out_dir):
    schema = "day date, value int"
    old_day = date(2024, 3, 5)
    new_day = date(2024, 3, 12)
    table = UpsertTable(
        spark, out_dir, schema, latest_by_key("day"), "day", batches_per_snapshot=2
    )
    for batch_id in range(5):
        table.upsert(
            batch_id,
            make_df(
                spark,
                schema,
                [(new_day, batch_id)] + [(old_day, batch_id)] * (batch_id < 3),
            ),
        )

    snapshots = {
        Path(file).parts[-3:-1] for file in get_parquet_mtimes(f"{out_dir}/snapshots")
    }
    assert {week for version, week in snapshots if version == "v000004"} == {
        "week=2024-03-11"
    }
    single_day_df = table.read(keys=make_df(spark, "day date", [(new_day,)]))
    assert [Path(file).parent.name for file in single_day_df.inputFiles()] == [
        "week=2024-03-11"
    ]
    assert_same_rows(table.read(), [(old_day, 2), (new_day, 4)])
    table.replace_weeks(["2024-03-04"], make_df(spark, schema, []))
    assert_same_rows(table.read(), [(new_day, 4)])


def test_corrections_upsert_is_independent_of_batching(spark, messy, out_dir):
    expected = Checker(messy).result("upsert_booking_corrections")
    bookings_df = BOOKING_ROWS.read(spark, messy)
    corrections_df = BOOKING_CORRECTIONS.read(spark, messy)
    is_odd = col("correction_id") % 2 == 1
    first_result = collect_sorted(
        corrections.upsert_corrections(
            bookings_df, corrections_df.filter(is_odd), out_dir
        )
    )
    with stopped_before_finishing("corrected_bookings"):
        corrections.upsert_corrections(
            bookings_df, corrections_df.filter(~is_odd), out_dir
        )
    assert_same_rows(
        corrections.upsert_corrections(bookings_df, corrections_df.limit(0), out_dir),
        first_result,
    )

    for batch_df in (corrections_df.filter(~is_odd), corrections_df):
        merged_df = corrections.upsert_corrections(bookings_df, batch_df, out_dir)
        assert_same_rows(merged_df.select(expected.column_names), expected)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine/corrections").drop("reason"),
        corrections_df.filter(
            "cabinet IS NULL OR patient_raw IS NULL OR slot_raw IS NULL"
        ),
    )


def test_status_history_rebuild_is_idempotent(spark, messy, out_dir):
    first_result = collect_sorted(
        corrections.booking_status_history(spark, messy, out_dir)
    )
    assert_same_rows(
        corrections.booking_status_history(spark, messy, out_dir), first_result
    )


def with_stored_and_staged_lines(
    data_dir: str, first_day: str, last_day: str
) -> Checker:
    """Return a checker with `lines`: stored and staged rows, with `day` set only if in range."""
    checker = with_decoded_workbooks(Checker(data_dir))
    checker.replace(
        "register_rows",
        """SELECT 'archive' AS origin, src_seq AS source_id, * FROM register_rows
           UNION ALL BY NAME SELECT 'fresh' AS origin, file_id AS source_id, * FROM staged""",
    )
    checker.with_results("readable_dates").replace(
        "lines",
        f"""SELECT r.*, day FROM register_rows r
            LEFT JOIN readable_dates
            ON date_text = issued_raw AND day BETWEEN '{first_day}' AND '{last_day}'""",
    )
    return checker


EXPECTED_RELOAD_SQL = """
    WITH fresh AS (
        SELECT * FROM lines
        WHERE day IS NOT NULL AND file_id IN (
            SELECT min(file_id) FROM register_workbooks GROUP BY department, unit, content)
    )
    SELECT origin, source_id, src_row, department, unit, rx_number, issued_raw, patient_raw, drug,
           quantity
    FROM (SELECT * FROM fresh
          UNION ALL
          SELECT * FROM lines
          WHERE origin = 'archive'
            AND (day IS NULL OR [department, unit] NOT IN (SELECT [department, unit] FROM fresh)))
"""


def test_week_reload_does_not_rewrite_other_partitions(spark, data_dir, out_dir):
    expected = with_stored_and_staged_lines(
        data_dir, "2024-03-25", "2024-03-28"
    ).select(EXPECTED_RELOAD_SQL)
    with stopped_before_finishing("snapshots"):
        history.reload_register_week(spark, data_dir, out_dir=out_dir)
    mtimes_before = get_parquet_mtimes(Path(out_dir, "register"))
    for _ in range(2):
        assert_same_rows(
            history.reload_register_week(spark, data_dir, out_dir=out_dir), expected
        )
    mtimes_after = get_parquet_mtimes(Path(out_dir, "register"))
    assert mtimes_before.items() < mtimes_after.items()
    assert {Path(file).parent.name for file in mtimes_after.keys() - mtimes_before} == {
        "week=2024-03-25"
    }


def test_both_feeds_are_refreshed_from_downloads(spark, data_dir, out_dir):
    old_counts = Checker(data_dir).result("incremental_unit_day_counts")
    checker = with_stored_and_staged_lines(data_dir, "2024-03-25", "2024-03-28")
    checker.replace(
        "register_rows",
        f"""SELECT l.* EXCLUDE (src_seq, day),
                   dense_rank() OVER (ORDER BY origin, unit_seq, source_id) AS src_seq
            FROM lines l SEMI JOIN ({EXPECTED_RELOAD_SQL}) USING (origin, source_id, src_row)""",
    )
    checker.replace(
        "booking_rows",
        """FROM booking_rows UNION ALL BY NAME
           SELECT *, file_id + 5e18::BIGINT AS src_seq FROM booking_sheets""",
    )
    checker.with_results("readable_dates").replace(
        "booking_rows",
        """SELECT b.* FROM booking_rows b
           LEFT JOIN readable_dates ON date_text = slot_raw AND cabinet IS NOT NULL
                                   AND day BETWEEN '2024-03-25' AND '2024-03-28'
           QUALIFY (file_id IS NOT NULL) = (day IS NOT NULL AND
               bool_or(file_id IS NOT NULL AND day IS NOT NULL) OVER (PARTITION BY cabinet))""",
    )
    checker.connection.register("old_counts", old_counts)
    checker.connection.register(
        "new_counts", checker.result("incremental_unit_day_counts")
    )
    expected = checker.select(
        """SELECT unit, day, ifnull(o.total, 0), ifnull(o.compliant, 0),
                  ifnull(n.total, 0), ifnull(n.compliant, 0)
           FROM old_counts o FULL JOIN new_counts n USING (unit, day)"""
    )
    assert any(row[2:4] != row[4:] for row in expected)
    for _ in range(2):
        assert_same_rows(
            history.refresh_history_run(spark, data_dir, out_dir=out_dir), expected
        )


def test_initial_history_load_aggregates_earlier_weeks_once(spark, clinic):
    clinic.list_units(Север=["ОСП 1"])
    clinic.visits("05.03.2024", 500, 500)
    clinic.visits("26.03.2024", 1, 1)
    with stages_run(spark) as stages:
        counts = collect_sorted(clinic.run("refresh_history_run"))
    assert counts == [
        ("ОСП 1", date(2024, 3, 5), 1000, 500, 1000, 500),
        ("ОСП 1", date(2024, 3, 26), 2, 1, 2, 1),
    ]
    # The 1,500 rows from the earlier week are scanned once to store and once to aggregate.
    assert sum(stage.inputRecords() for stage in stages) < 2 * 1500 + 100


def test_malformed_row_counts_match_for_new_and_existing_history(clinic, out_dir):
    clinic.list_units(Север=["ОСП 1"])
    days = date(224, 3, 5), date(2024, 3, 17), date(2024, 3, 18), date(2024, 3, 24)
    for row_number, day in enumerate(days):
        clinic.prescribe("А", str(day), str(day), src_seq=2, src_row=row_number)
        clinic.prescribe("Б", str(day), unit=None)
        clinic.book("А", str(day), cabinet=None)
    clinic.prescribe("В", "25.03.2024", "вчера", "", None)
    clinic.add("register_rows", issued_raw="19.03.2024")
    unit_counts = [("ОСП 1", 1, 1, 1, 1), (None, 1, 0, 0, 0), (None, 0, 0, 1, 0)]
    expected = [(unit, day, *counts) for unit, *counts in unit_counts for day in days]
    for _ in range(2):
        result = clinic.run(
            "refresh_history_run", today=date(2024, 3, 25), out_dir=out_dir
        )
        assert_same_rows(result, expected)


def test_existing_history_retains_days_missing_from_archive(
    spark, clinic, tmp_path, out_dir
):
    later_clinic = ClinicBuilder(spark, tmp_path / "later")
    for builder, day, src_seq in (
        (clinic, "05.03.2024", 1),
        (later_clinic, "12.03.2024", 2),
    ):
        builder.list_units(Север=["ОСП 1"])
        builder.prescribe("А", day, src_seq=src_seq)
        result = builder.run("refresh_history_run", out_dir=out_dir)
    expected = [
        ("ОСП 1", date(2024, 3, 5), 0, 0, 1, 0),
        ("ОСП 1", date(2024, 3, 12), 1, 0, 1, 0),
    ]
    assert_same_rows(result, expected)


def test_monday_run_reloads_two_weeks(spark, messy):
    expected = with_stored_and_staged_lines(messy, "2024-03-18", "2024-03-25").select(
        EXPECTED_RELOAD_SQL
    )
    assert_same_rows(
        history.reload_register_week(spark, messy, date(2024, 3, 25)), expected
    )


def test_export_diff(spark, data_dir):
    expected = with_stored_and_staged_lines(
        data_dir, "2024-03-25", "2024-03-28"
    ).select(
        """WITH firsts AS (
               SELECT *, (upper(patient_raw), day, drug, quantity) AS compared FROM lines
               WHERE day IS NOT NULL AND rx_number IS NOT NULL
               QUALIFY bool_or(origin = 'fresh') OVER (PARTITION BY department, unit)
                   AND row_number() OVER (PARTITION BY origin, department, unit, rx_number
                                          ORDER BY source_id, src_row) = 1
           )
           SELECT department, unit, rx_number,
                  CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed'
                       ELSE 'amended' END,
                  o.drug, n.drug, o.quantity, n.quantity
           FROM (FROM firsts WHERE origin = 'archive') o
           FULL JOIN (FROM firsts WHERE origin = 'fresh') n USING (department, unit, rx_number)
           WHERE o.compared IS DISTINCT FROM n.compared"""
    )
    assert {"removed", "amended"} <= {row[3] for row in expected}
    assert_same_rows(register.register_export_diff(spark, data_dir), expected)


def test_backfill_resumes_and_recomputes_only_requested_dates(spark, messy, out_dir):
    reconciliation = Reconciliation.load(spark, messy, DEFAULT_RUN_DATE)
    date_range = DateRange(date(2024, 3, 16), date(2024, 3, 21))
    backfill.backfill(
        reconciliation, DateRange(date_range.first, date(2024, 3, 17)), out_dir
    )
    partial_mtimes = get_parquet_mtimes(out_dir)
    backfill.backfill(reconciliation, date_range, out_dir, dates_per_pass=3)
    complete_mtimes = get_parquet_mtimes(out_dir)
    assert partial_mtimes.items() < complete_mtimes.items()

    backfill.backfill(
        reconciliation,
        DateRange(date(2024, 3, 18), date(2024, 3, 18)),
        out_dir,
        redo=True,
    )
    rewritten_files = complete_mtimes.keys() - get_parquet_mtimes(out_dir).keys()
    assert {Path(file).parent.name for file in rewritten_files} == {
        "run_date=2024-03-18"
    }
    reference_rows = collect_sorted(Checker(messy).result("backfill_daily_indicator"))
    expected = [row for row in reference_rows if row[0] in date_range.days()]
    assert_same_rows(backfill.backfill(reconciliation, date_range, out_dir), expected)
    with pytest.raises(ValueError, match="lies after"):
        backfill.backfill(
            reconciliation, DateRange(date_range.last, date_range.first), out_dir
        )


def test_ledger_recovers_from_failure_and_recomputes_only_affected_days(
    spark, messy, out_dir
):
    def load_until(cutoff: datetime) -> ledger.ComplianceLedger:
        feed_dfs = BOOKING_ROWS.read(spark, messy), REGISTER_ROWS.read(spark, messy)
        landed_dfs = (df.filter(f"landed_at < '{cutoff}'") for df in feed_dfs)
        compliance_ledger = ledger.ComplianceLedger(spark, out_dir)
        ledger.load_new_exports(compliance_ledger, *landed_dfs, batches=1)
        return compliance_ledger

    load_until(datetime(2024, 3, 1))
    with stopped_before_finishing("unit_day_counts"):
        load_until(datetime(2024, 3, 20))
    for cutoff in (datetime(2024, 3, 10), datetime(2024, 3, 28), datetime(2025, 1, 1)):
        counts_table = load_until(cutoff).counts
    mtimes_before = get_parquet_mtimes(out_dir)
    load_until(datetime(2025, 1, 1))

    assert get_parquet_mtimes(out_dir) == mtimes_before
    assert counts_table.changes(counts_table.batches()[-1]).agg(F.min("day")).first()[
        0
    ] >= date(2024, 3, 19)
    expected = Checker(messy).result("incremental_unit_day_counts")
    assert_same_rows(finished(counts_table.read(), DEFAULT_RUN_DATE), expected)


def test_ledger_accepts_mistyped_year(spark, tmp_path):
    # The patient name is synthetic.
    rows = make_feed_rows("patient_raw issued_raw", [("Аа Бб Вв", "05.03.0224")])
    counts_df = ledger.incremental_unit_day_counts(
        spark, write_tables(tmp_path, register_rows=rows)
    )
    assert_same_rows(counts_df, [("ОСП 1", date(224, 3, 5), 1, 0)])
