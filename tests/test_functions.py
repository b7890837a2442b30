"""Edge-case tests for individual column expressions."""

import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rxtally.functions import dates, indicator, names, statuses
from rxtally.functions.layout import file_safe
from rxtally.periods import (
    extract_window,
    month_to_date,
    reporting_period,
    year_to_date,
)
from rxtally.rules import DivisionRule
from tests.support.tables import make_df


def assert_expression_results(
    spark, expression, cases: dict, schema: str = "text string"
) -> None:
    """Assert that `expression`, applied to the schema's columns, maps each key in `cases` to its value."""
    input_df = make_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    results = input_df.select(expression(*map(col, input_df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_booking_patient(spark):
    cases = {
        "7 Аа Бб Вв, 1950": "АА ББ ВВ",
        "7 Аа Бб, 1950": "АА ББ, 1950",
        "7  Аа Бб Вв": " АА ББ",
        "7 Ёё Бб В,в,": "ЁЁ ББ ВВ",
        "7 Аа Бб ": "АА ББ ",
        "7 Аа Бб": None,
        None: None,
    }
    assert_expression_results(spark, names.booking_patient, cases)
    assert_expression_results(
        spark,
        lambda text: names.booking_patient(text, upper=False),
        {"7 Аа Бб Вв,": "Аа Бб Вв"},
    )


def test_loose_name(spark):
    # The misspellings are synthetic; the second mixes Latin and Cyrillic letters.
    cases = {
        "12 Ёлкин  Егор Ильич, 1950 (повторно)": "ЕЛКИН ЕГОР ИЛЬИЧ",
        "Eлкин\N{NO-BREAK SPACE}eгop ": "ЕЛКИН ЕГОР",
        "Заи\N{COMBINING BREVE}цева-Гор": "ЗАЙЦЕВА ГОР",
        "Re\N{COMBINING ACUTE ACCENT}s": "R S",
        "17": "",
        None: None,
    }
    assert_expression_results(spark, names.loose_name, cases)


def test_insurance_and_card_numbers(spark):
    insurance_cases = {
        "012-345-678 90": "01234567890",
        "000-000-000 00": None,
        "123456789012": None,
    }
    assert_expression_results(
        spark, names.insurance_number, insurance_cases | {"нет": None, None: None}
    )
    assert_expression_results(
        spark,
        names.card_number,
        {"120 Аа": "120", "0 Аа": None, "Аа 7 Бб": None, "17": None},
    )


def test_parse_timestamp(spark):
    cases = {
        "03.02.2024": datetime(2024, 2, 3),
        "  3.2.2024 9:05 ": datetime(2024, 2, 3, 9, 5),
        "2024-02-29 10:15:59": datetime(2024, 2, 29, 10, 15, 59),
        "31.03.2024 2:30": datetime(2024, 3, 31, 2, 30),
        "10.10.1582": datetime(1582, 10, 10),
    }
    invalid_inputs = [
        *(
            "31.02.2024",
            "14.03.24",
            "12/03/2024",
            "2024-2-3",
            "2024",
            "01.01.0000",
            "",
            None,
        ),
        *(
            "05.03.2024 24:00",
            "05.03.2024 9:5",
            "05.03.2024  9:05",
            "05.03.2024 9:05:60",
        ),
        *(
            "2024-03-05T09:05",
            "2024-03-05 09:05:00.5",
            "2024-03-05 09:05Z",
            "05.03.2024\n",
        ),
        *("\t05.03.2024", "x\n05.03.2024", "05.03.2024 и", "٠٥.٠٣.٢٠٢٤"),
    ]
    assert_expression_results(
        spark, dates.parse_timestamp, cases | dict.fromkeys(invalid_inputs)
    )


def reference_parse_timestamp(text: str) -> datetime | None:
    date_text, _, time_text = text.strip(" ").partition(" ")
    date_match = re.fullmatch(
        r"(\d{4})-(\d\d)-(\d\d)|(\d\d?)\.(\d\d?)\.(\d{4})", date_text
    )
    if not date_match or not re.fullmatch(r"(\d\d?(:\d\d){1,2})?", time_text):
        return None
    date_parts = (
        date_match.group(1, 2, 3) if date_match[1] else date_match.group(6, 5, 4)
    )
    try:
        return datetime(*map(int, [*date_parts, *filter(None, time_text.split(":"))]))
    except ValueError:
        return None


DATE_LIKE_PATTERN = (
    r" ?([0-3]?[0-9]\.[01]?[0-9]\.[0-2][0-9]{3}|[0-2][0-9]{3}-[01]?[0-9]-[0-3][0-9])"
    r"( {1,2}[0-2]?[0-9](:[0-6]?[0-9]){1,2})? ?"
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.from_regex(DATE_LIKE_PATTERN, fullmatch=True), min_size=25, max_size=40
    )
)
def test_parse_timestamp_matches_reference_implementation(spark, texts):
    assert_expression_results(
        spark,
        dates.parse_timestamp,
        {text: reference_parse_timestamp(text) for text in texts},
    )


def test_slot_label(spark):
    cases = {
        "2024-01-23 00:00:59": "2024-01-23 вне расписания",
        "2024-01-23 00:01": "2024-01-23 00:01",
        "2024-01-23 20:00:00": "2024-01-23 20:00",
        "2024-03-31 02:30": "2024-03-31 02:30",
    }
    assert_expression_results(
        spark, lambda text: dates.slot_label(dates.parse_timestamp(text)), cases
    )


def test_serial_to_text(spark):
    cases = {
        45378.0: "2024-03-27 00:00:00",
        45378.39583333: "2024-03-27 09:30:00",
        45378.9999999: "2024-03-28 00:00:00",
        45382.10416667: "2024-03-31 02:30:00",
        1e300: None,
    }
    assert_expression_results(spark, dates.serial_to_text, cases, "serial double")


def test_is_subtotal_is_case_insensitive(spark):
    cases = {
        "ИТОГО": True,
        "Общее количество": True,
        "Корпус": False,
        "": False,
        None: False,
    }
    assert_expression_results(spark, statuses.is_subtotal, cases)


def test_division_of(spark):
    cases = {
        "ОСП 12": "ОСП 1",
        "осп 1": "0",
        "ОСП1": "0",
        "Филиал ОСП 2": "0",
        "ЦАОП-2": "ЦАОП",
        "Ленинградская 5": "Ленинградская 9",
    }
    assert_expression_results(spark, indicator.division_of, cases)
    custom_rules = [DivisionRule("А|Б", "первый"), DivisionRule(r"\w+")]
    custom_cases = {"Бор": "первый", "Дуб Б": "Дуб", "-": "0"}
    assert_expression_results(
        spark, lambda unit: indicator.division_of(unit, custom_rules), custom_cases
    )


def test_unit_and_division_percent_round_ties_differently(spark):
    ratios = [(1, 8), (3, 8), (23, 40), (109, 200), (0, 0)]
    schema = "part bigint, whole bigint"
    assert_expression_results(
        spark, indicator.unit_percent, dict(zip(ratios, [12, 38, 58, 54, None])), schema
    )
    assert_expression_results(
        spark,
        indicator.division_percent,
        dict(zip(ratios, [12, 38, 57, 55, None])),
        schema,
    )


def test_rating_points(spark):
    cases = {0: 0, 39: 0, 40: 1, 59: 1, 60: 3, 70: 3, 71: 5, None: None}
    assert_expression_results(spark, indicator.rating_points, cases, "pct int")


def test_visits_to_next_band_returns_minimum_required(spark):
    def get_band(compliant: int, total: int) -> int:
        return sum(
            round(compliant / total * 100) >= threshold for threshold in (40, 60, 71)
        )

    cases = {
        (compliant, total): next(
            (
                n - compliant
                for n in range(compliant, total + 1)
                if get_band(n, total) > get_band(compliant, total)
            ),
            None,
        )
        for total in (*range(1, 30), 200, 400)
        for compliant in range(total + 1)
    }
    assert_expression_results(
        spark, indicator.visits_to_next_band, cases, "compliant bigint, total bigint"
    )


def test_file_safe_percent_encodes_unsafe_characters(spark):
    cases = {
        'а/б "в"': "а%2Fб %22в%22",
        "а%2Fб": "а%252Fб",
        "100% ~ №1.": "100% ~ №1.",
        "а~2": "а%7E2",
        "..": "%2E.",
        "_а_": "%5Fа_",
    }
    assert_expression_results(spark, file_safe, cases)


def test_file_safe_names_are_unique_and_valid(spark):
    raw_names = [
        "а/б",
        "а:б",
        "а-б",
        "а\nб",
        "а\tб",
        "..",
        "_а",
        "",
        "я" * 200,
        "я" * 201,
    ]
    input_df = make_df(spark, "name string", [(name,) for name in raw_names])
    safe_names = [row[0] for row in input_df.select(file_safe(col("name"))).collect()]
    assert len(set(safe_names)) == len(raw_names) and "а-б" in safe_names
    assert all(re.fullmatch(r"[^._/:][^/:\n\t]{0,60}", name) for name in safe_names)


@pytest.mark.parametrize(
    "today, start",
    [
        (date(2024, 1, 22), date(2024, 1, 15)),
        (date(2024, 1, 23), date(2024, 1, 22)),
        (date(2024, 1, 28), date(2024, 1, 22)),
        (date(2024, 1, 1), date(2023, 12, 25)),
    ],
)
def test_monday_run_reports_full_previous_week(today, start):
    assert extract_window(today) == (start, today)
    assert reporting_period(today).days() == extract_window(today).days()[:-1]


def test_january_first_run_reports_previous_year_and_month():
    assert year_to_date(date(2025, 1, 1)).label() == "2024-01-01_2024-12-31"
    assert month_to_date(date(2025, 1, 1)).label() == "2024-12-01_2024-12-31"
