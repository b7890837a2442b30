"""Test each analysis on a few rows with hand-computed results. Run date: Thursday 2024-03-28."""

from datetime import date, datetime

from rxtally.periods import DateRange
from tests.support.clinic import ABSENT, ATTENDED, CANCELLED, MOVED
from tests.support.tables import assert_same_rows


def march(day: int) -> date:
    return date(2024, 3, day)


def test_arrival_delay_percentile_ignores_one_outlier_in_a_hundred(clinic):
    clinic.prescribe(
        "А", *["28.03.2024"] * 97, "02.04.2024", "26.03.2024", "18.03.2024", "вчера"
    )
    clinic.book("А", "27.03.2024")
    clinic.book("А", "01.01.2024", cabinet=None)
    expected = [("register", "ОСП 1", 100, 2, 2, 10), ("booking", "101", 1, 1, 1, 1)]
    assert_same_rows(clinic.run("arrival_delay_profile"), expected)


def test_manifest_coverage_reports_missing_unlisted_and_merged_units(clinic):
    clinic.list_units(Север=["ОСП 1", "ЦАОП"], Запад=[])
    clinic.prescribe("А", "01.03.2024", "вчера")
    clinic.add("register_workbooks", department="Юг", content=b"")
    clinic.prescribe("А", "01.03.2024", unit="Филиал")
    expected = [
        ("Север", "ОСП 1", True, 2, 0, "ОСП 1", True),
        ("Юг", "ОСП 1", False, 0, 1, "ОСП 1", True),
        ("Север", "ЦАОП", True, 0, 0, "ЦАОП", False),
        ("Север", "Филиал", False, 1, 0, "0", False),
    ]
    assert_same_rows(clinic.run("audit_manifest_coverage"), expected)


def test_scorecard_excludes_unmarked_attendance_from_true_no_shows(clinic):
    for patient, status in zip("АБВГ", [ABSENT, ABSENT, ATTENDED, None]):
        clinic.book(patient, "26.03.2024 9:00", status)
    clinic.book("Д", "27.03.2024 0:00:30")
    clinic.book("Е", "28.03.2024 9:00")
    clinic.book("Ж", "24.03.2024 9:00", CANCELLED)
    clinic.prescribe("А", "26.03.2024", "2024-03-26")
    expected = [
        ("101", march(25), 5, 2, 2, 1, 1, 1, 0.25),
        ("101", march(18), 1, 0, 0, 1, 0, 0, None),
    ]
    assert_same_rows(clinic.run("cabinet_scorecard"), expected)


def test_column_widths_count_code_points_and_fall_back_to_header(clinic):
    clinic.prescribe("А", "1.3.2024", address="😀\n" * 150)
    widths_df = clinic.run("column_widths").filter(
        "column_name IN ('address', 'drug', 'issued_raw')"
    )
    assert_same_rows(
        widths_df.drop("department"),
        [("address", 305), ("drug", 13), ("issued_raw", 17)],
    )


def test_drilldown_subtotals_sum_visits_and_count_distinct_patients(clinic):
    clinic.prescribe("А", "25.03.2024", category_code="010")
    clinic.prescribe("А", "18.03.2024", category_code="10")
    clinic.prescribe("Б", "24.03.2024")
    clinic.book("А", "25.03.2024")
    result_df = clinic.run("compliance_drilldown")
    expected = [
        ("(all)", "(all)", 3, 1, 2, 1 / 3),
        ("(all)", "1", 2, 1, 1, 0.5),
        ("(all)", "7", 1, 0, 1, 0.0),
        *(("010", weekday, 1, 1, 1, 1.0) for weekday in ("1", "(all)")),
        *(("10", weekday, 1, 0, 1, 0.0) for weekday in ("1", "(all)")),
        *(("(none)", weekday, 1, 0, 1, 0.0) for weekday in ("7", "(all)")),
    ]
    assert_same_rows(
        result_df, [(level, *row) for level in ("ОСП 1", "(all)") for row in expected]
    )


def test_tied_doctors_have_same_rank_and_cumulative_share(clinic):
    doctors = [("а", 0, 1), ("А", 2, 1), ("Б", 0, 2), ("В", 0, 1), (None, 0, 5)]
    for doctor, compliant, noncompliant in doctors:
        clinic.visits("26.03.2024", compliant, noncompliant, doctor=doctor)
    clinic.visits("26.03.2024", 1, 0, doctor="Г", unit="ЦАОП")
    expected = [
        ("ОСП 1", "А", 4, 2, 0.5, 1, 0.8),
        ("ОСП 1", "Б", 2, 2, 1.0, 1, 0.8),
        ("ОСП 1", "В", 1, 1, 1.0, 3, 1.0),
        ("ЦАОП", "Г", 1, 0, 0.0, 1, None),
    ]
    assert_same_rows(clinic.run("doctor_ranking"), expected)


def test_double_counted_visits_are_classified_by_cause(clinic):
    for patient in "АБВГ":
        clinic.prescribe(
            patient, "01.03.2024", "01.03.2024", *["1.3.2024"] * (patient in "БВ")
        )
    for patient in "АВ":
        clinic.prescribe(patient, "01.03.2024", department="Юг", unit="ЦАОП")
    expected = [
        ("А И О", march(1), 2, 2, "ОСП 1; ЦАОП", "departments"),
        ("Б И О", march(1), 2, 1, "ОСП 1", "date_spelling"),
        ("В И О", march(1), 3, 2, "ОСП 1; ЦАОП", "both"),
    ]
    assert_same_rows(clinic.run("double_counted_visits"), expected)


def test_reports_first_valid_booking_hidden_by_an_invalid_one(clinic):
    for status in (None, CANCELLED, "Принят", ATTENDED):
        clinic.book("А", "26.03.2024", status)
    for status in (CANCELLED, ATTENDED):
        clinic.book("Б", "28.03.2024", status)
    clinic.prescribe("А", "26.03.2024", "2024-03-26")
    expected = [("А И О", march(26), None, 1, 3, "101", "Принят", 2)]
    assert_same_rows(clinic.run("hidden_valid_bookings"), expected)


def test_rate_and_mix_effects_sum_to_weekly_change(clinic):
    clinic.visits("04.03.2024", 1, 0)
    clinic.visits("18.03.2024", 1, 1)
    clinic.visits("25.03.2024", 3, 0)
    clinic.visits("25.03.2024", 0, 1, unit="ЦАОП")
    expected = [(march(25), "ОСП 1", 43.75, -18.75), (march(25), "ЦАОП", 0.0, 0.0)]
    assert_same_rows(clinic.run("indicator_change_drivers"), expected)


def test_restatement_counts_inserted_booking_only_if_day_has_no_other(clinic):
    for patient, status in zip("БВГ", [CANCELLED, ATTENDED, ABSENT]):
        clinic.book(patient, "26.03.2024 9:00", status)
    corrections = [
        ("А", 8, ATTENDED),
        ("Б", 8, ATTENDED),
        ("В", 9, None),
        ("Г", 9, ATTENDED),
    ]
    for patient, hour, status in corrections:
        clinic.prescribe(patient, "26.03.2024")
        clinic.correct(patient, f"26.03.2024 {hour}:00", status, datetime(2024, 3, 27))
    assert_same_rows(
        clinic.run("indicator_restatement"), [("ОСП 1", 4, 1, 2, 2, 1, 50)]
    )


def test_lines_without_rx_number_are_not_deduplicated(clinic):
    clinic.prescribe("А", "26.03.2024", "26.03.2024", rx_number="1")
    clinic.prescribe("Б", "26.03.2024", rx_number="1")
    clinic.prescribe("Б", *["26.03.2024"] * 3, "28.03.2024")
    clinic.book("А", "26.03.2024")
    expected = [(division, 4, 1, 25, 50) for division in ("ОСП 1", "Всего")]
    assert_same_rows(clinic.run("line_level_indicator"), expected)


def test_streak_ends_at_exactly_forty_percent_and_skips_days_without_visits(clinic):
    daily_counts = [(1, 0, 1), (4, 1, 2), (9, 0, 1), (11, 2, 3), (12, 0, 1), (13, 0, 1)]
    for day, compliant, noncompliant in daily_counts:
        clinic.visits(str(march(day)), compliant, noncompliant)
    assert_same_rows(
        clinic.run("low_compliance_streaks"), [("ОСП 1", march(1), march(9), 3, 5, 1)]
    )


def test_blind_spot_reports_patients_booked_only_on_other_days(clinic):
    for patient in "АБВ":
        clinic.prescribe(patient, "28.03.2024")
    for slot, status in [
        ("20.03.2024", ATTENDED),
        ("27.03.2024", ABSENT),
        ("30.03.2024", ABSENT),
    ]:
        clinic.book("А", slot, status)
    clinic.book("Б", "28.03.2024", ABSENT)
    expected = [(1, 1, "Север", "ОСП 1", "А И О", march(28), march(20), march(30))]
    assert_same_rows(clinic.run("missing_booking_blind_spot"), expected)


def test_export_gaps_ignore_weekends(clinic):
    clinic.list_units(Север=["ОСП 1", "ЦАОП"])
    clinic.prescribe("А", "04.01.2024", "06.01.2024", "09.01.2024", "28.03.2024")
    expected = [
        ("ОСП 1", date(2024, 1, 1), date(2024, 1, 3), 3),
        ("ОСП 1", date(2024, 1, 5), date(2024, 1, 8), 2),
        ("ОСП 1", date(2024, 1, 10), march(27), 56),
        ("ЦАОП", date(2024, 1, 1), march(27), 63),
    ]
    assert_same_rows(clinic.run("missing_export_days").drop("department"), expected)


def test_namesake_collisions_require_valid_insurance_numbers(clinic):
    for patient, insurance_id in zip(
        "АААБ", ["111-111-111 11", "11111111111", "0" * 11, "1" * 11]
    ):
        clinic.prescribe(patient, "01.03.2024", insurance_id=insurance_id)
    clinic.prescribe("Б", "01.03.2024", "02.03.2024", insurance_id="2" * 11)
    clinic.prescribe("Б", "02.03.2024", insurance_id="333")
    assert_same_rows(clinic.run("namesake_collisions"), [("Б И О", 2, 3, 1)])


def test_nearest_booking_breaks_ties_by_earlier_date(clinic):
    clinic.prescribe("А", "20.03.2024", "21.03.2024", "22.03.2024")
    clinic.prescribe("Б", "20.03.2024")
    clinic.book("А", "22.03.2024", cabinet="202")
    clinic.book("А", "18.03.2024")
    expected = [
        (1, march(20), march(18), "101", -2),
        (2, march(21), march(22), "202", 1),
        (4, march(20), None, None, None),
    ]
    assert_same_rows(
        clinic.run("nearest_active_booking").drop("src_seq", "unit", "patient"),
        expected,
    )


def test_noncompliance_reason_prefers_same_day_booking(clinic):
    for patient, status in zip("АБВГ", [ABSENT, CANCELLED, MOVED, None]):
        clinic.book(patient, "26.03.2024", status)
    for patient in "АБВГД":
        clinic.prescribe(patient, "26.03.2024")
        clinic.book(patient, "30.03.2024", ABSENT)
    clinic.visits("26.03.2024", 1, 3)
    single_visit_reasons = [
        "marked_absent",
        "cancelled",
        "rescheduled",
        "no_status",
        "other_day",
    ]
    expected = [
        ("not_booked", 3, 0.375),
        *((reason, 1, 0.125) for reason in single_visit_reasons),
    ]
    assert_same_rows(clinic.run("noncompliance_reasons").drop("unit"), expected)


def test_name_normalisation_matches_spelling_variants_but_not_typos(clinic):
    latin_homoglyphs = "COM"
    for booking_name, register_name in zip(
        ["Ёж", "Сом", "Уж", "Як"], ["Еж", latin_homoglyphs, "Ужж", "Як"]
    ):
        clinic.book(booking_name, "26.03.2024")
        clinic.prescribe(register_name, "26.03.2024")
    assert_same_rows(clinic.run("normalised_name_rematch"), [("ОСП 1", 4, 1, 2, 75)])


def test_five_points_require_more_than_seventy_percent(clinic):
    clinic.visits("26.03.2024", 6, 1)
    for patient, status in zip("АБВ", [ABSENT, None, CANCELLED]):
        clinic.prescribe(patient, "26.03.2024")
        clinic.book(patient, "26.03.2024", status)
    clinic.visits("26.03.2024", 10, 0, unit="ЦАОП")
    expected = [
        ("ОСП 1", 3, 2, 2, 5),
        ("ЦАОП", 5, None, 0, 5),
        ("Всего", 5, None, 2, 5),
    ]
    assert_same_rows(clinic.run("points_gap"), expected)


def test_refill_due_date_uses_lower_median_gap(clinic):
    for patient in "АБ":
        clinic.prescribe(patient, "10.02.2024", "11.03.2024", "21.03.2024")
    clinic.book("Б", "29.03.2024", ABSENT)
    clinic.prescribe("В", "11.03.2024", "21.03.2024", "2024-03-21")
    assert_same_rows(
        clinic.run("refill_due_outreach"),
        [("А И О", "ОСП 1", march(21), 10, march(31))],
    )


def test_compliant_day_resets_bypass_streak(clinic):
    clinic.prescribe("А", "04.03.2024", unit="ЦАОП", department="Юг")
    clinic.prescribe(
        "А", "01.03.2024", "02.03.2024", "03.03.2024", "04.03.2024", "28.03.2024"
    )
    clinic.book("А", "02.03.2024")
    clinic.prescribe("Б", "01.03.2024", "1.3.2024", "02.03.2024")
    assert_same_rows(
        clinic.run("repeat_bypass_patients"), [("А И О", 4, 3, 2, march(4), "ЦАОП")]
    )


def test_reschedule_chain_ends_at_next_booking_or_stays_open(clinic):
    for day, status in [(9, MOVED), (1, MOVED), (3, MOVED), (3, ATTENDED), (7, None)]:
        clinic.book("А", str(march(day)), status)
    expected = [
        (datetime(2024, 3, 1), 2, datetime(2024, 3, 7), None, 6),
        (datetime(2024, 3, 9), 1, None, None, None),
    ]
    assert_same_rows(clinic.run("reschedule_chains").drop("patient"), expected)


def test_reused_rx_number_is_conflict_only_if_lines_differ(clinic):
    clinic.prescribe("а", "01.03.2024", rx_number="1", unit="ЦАОП")
    clinic.prescribe("А", "2024-03-01", rx_number="1")
    clinic.prescribe("А", "01.03.2024", "вчера", "давно", rx_number="2")
    clinic.prescribe("А", "01.03.2024", rx_number="2 ")
    clinic.prescribe("А", "01.03.2024", "01.03.2024")
    expected = [("1", 2, 2, 1, "double_entry"), ("2", 3, 1, 2, "conflict")]
    assert_same_rows(clinic.run("reused_prescription_numbers"), expected)


def test_rolling_window_spans_year_boundary_and_weekly_counts_reset(clinic):
    clinic.visits("11.12.2023", 0, 1)
    clinic.visits("07.01.2024", 1, 0)
    day_filter = "day IN ('2024-01-07', '2024-01-08', '2024-02-03', '2024-02-04')"
    expected = [
        (date(2024, 1, 7), 1, 1, 2, 0.5),
        (date(2024, 1, 8), 0, 0, 1, 1.0),
        (date(2024, 2, 3), 0, 0, 1, 1.0),
        (date(2024, 2, 4), 0, 0, 0, None),
    ]
    assert_same_rows(
        clinic.run("rolling_unit_compliance").filter(day_filter).drop("unit"), expected
    )


def test_row_funnel_assigns_first_matching_outcome(clinic):
    clinic.book("А", "вчера", site="ИТОГО")
    for slot, status in [
        ("вчера", None),
        ("26.03.2024", ABSENT),
        ("26.03.2024", ATTENDED),
    ]:
        clinic.book("А", slot, status)
    clinic.book("А", "28.03.2024", ABSENT)
    clinic.prescribe(
        "А", "вчера", "26.03.2024", "28.03.2024", "28.03.2024", "28.03.2024"
    )
    booking_counts = {
        "subtotal": 1,
        "rejected": 1,
        "repeat": 1,
        "no_show": 1,
        "void": 0,
        "active": 1,
    }
    register_counts = {
        "rejected": 1,
        "repeat": 2,
        "unfinished": 1,
        "compliant": 0,
        "not_compliant": 1,
    }
    expected = [("booking", *outcome) for outcome in booking_counts.items()]
    assert_same_rows(
        clinic.run("row_funnel"),
        expected + [("register", *outcome) for outcome in register_counts.items()],
    )


def test_misspelt_absent_status_counts_as_valid_and_is_flagged(clinic):
    for status in (ABSENT, " неявка", MOVED, ATTENDED, None):
        clinic.book("А", "01.03.2024", status)
    clinic.book("А", "05.03.2024", cabinet=None)
    expected = [
        (ABSENT, 1, 1, march(1), march(1), "absent", False),
        (" неявка", 1, 1, march(1), march(1), "valid", True),
        (MOVED, 1, 1, march(1), march(1), "void", False),
        (ATTENDED, 2, 1, march(1), march(5), "valid", False),
    ]
    assert_same_rows(clinic.run("status_vocabulary"), expected)


def test_top_drugs_are_limited_to_ten_with_ties_broken_by_name(clinic):
    for drug in "абвгдежзик":
        clinic.prescribe("А", "26.03.2024", drug=drug, quantity=-1.0)
    clinic.prescribe("А", "26.03.2024", "26.03.2024", drug="Я", quantity=1.5)
    clinic.visits("26.03.2024", 2, 0, drug="я", quantity=9.0)
    tied_rows = [(rank, drug, 1, 1.0, 0.0) for rank, drug in enumerate("АБВГДЕЖЗИ", 2)]
    top_drugs_df = clinic.run("top_drugs_outside_cabinets").drop("division")
    assert_same_rows(top_drugs_df, [(1, "Я", 2, 0.5, 3.0), *tied_rows])


def test_flows_report_share_of_both_unit_and_cabinet(clinic):
    for prescribing in (False, True):
        clinic.add("cabinets", prescribing=prescribing)
    flows = [
        ("ОСП 1", "101"),
        ("ОСП 1", "101"),
        ("ЦАОП", "101"),
        ("ЦАОП", "7"),
        ("ЦАОП", None),
    ]
    for day, (unit, cabinet) in enumerate(flows, 1):
        clinic.prescribe("А", str(march(day)), unit=unit)
        clinic.book("А", str(march(day)), cabinet=cabinet)
    expected = [
        ("ОСП 1", "101", 2, 1, 1.0, 2 / 3, True),
        ("ЦАОП", "101", 1, 1, 0.5, 1 / 3, True),
        ("ЦАОП", "7", 1, 1, 0.5, 1.0, False),
    ]
    assert_same_rows(clinic.run("unit_cabinet_flows"), expected)


def test_score_of_exactly_four_is_not_an_anomaly(clinic):
    volume_overrides = {
        march(4): 0,
        march(5): 1,
        march(6): 9,
        march(7): 10,
        march(9): 30,
    }
    for day in DateRange(date(2024, 1, 1), march(27)).days():
        clinic.visits(str(day), 0, volume_overrides.get(day, 5))
    expected = [("ОСП 1", march(4), 0, 5.0, -5.0), ("ОСП 1", march(7), 10, 5.0, 5.0)]
    assert_same_rows(clinic.run("unit_volume_anomalies"), expected)


def test_week_score_excludes_other_weeks_units_and_cabinets(clinic):
    clinic.list_units(Север=["ОСП 1"])
    clinic.add("cabinets", prescribing=True)
    clinic.visits("25.03.2024", 2, 2)
    clinic.visits("24.03.2024", 3, 0)
    clinic.visits("26.03.2024", 3, 0, unit="ЦАОП")
    clinic.prescribe("А", "26.03.2024")
    clinic.book("А", "26.03.2024", cabinet="7")
    expected = [(division, 5, 2, 40, 1) for division in ("ОСП 1", "Всего")]
    assert_same_rows(clinic.run("week_indicator_score"), expected)


def test_weekly_change_requires_consecutive_weeks(clinic):
    clinic.visits("04.03.2024", 1, 0)
    clinic.visits("18.03.2024", 0, 1)
    for unit in ("ОСП 1", "ОСП 2"):
        clinic.visits("25.03.2024", 3, 2, unit=unit)
    clinic.visits("25.03.2024", 1, 1, unit="ЦАОП")
    expected = [
        ("ОСП 1", march(4), 1, 1, 100, 5, None, 1),
        ("ОСП 1", march(18), 1, 0, 0, 0, None, 1),
        ("ОСП 1", march(25), 5, 3, 60, 3, 60, 1),
        ("ОСП 2", march(25), 5, 3, 60, 3, None, 1),
        ("ЦАОП", march(25), 2, 1, 50, 1, None, 3),
    ]
    assert_same_rows(clinic.run("weekly_division_trend"), expected)


def test_worklist_case_is_resolved_by_first_valid_correction(clinic):
    for patient, day in zip("АБВ", ["01.03.2024", "02.03.2024", "03.03.2024"]):
        clinic.book(patient, day, ABSENT)
        clinic.prescribe(patient, day)
    clinic.correct("А", "01.03.2024", ATTENDED, datetime(2024, 3, 2, 23))
    clinic.correct("А", "01.03.2024", ABSENT, datetime(2024, 3, 9))
    clinic.correct("Б", "02.03.2024", ATTENDED, datetime(2024, 3, 6))
    clinic.correct("В", "03.03.2024", CANCELLED, datetime(2024, 3, 4))
    assert_same_rows(clinic.run("worklist_resolution"), [("101", 3, 2, 2.5, march(3))])
