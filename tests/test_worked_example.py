"""End-to-end tests on one hand-verified week, from rows and workbooks. All people are fictional."""

from datetime import date
from itertools import groupby
from pathlib import Path

import pytest

from rxtally.cli import main
from rxtally.plans.jobs.handouts import staged_workbook_round_trip
from rxtally.plans.jobs.nightly import run_from_landing
from rxtally.plans.reconciliation import reports
from tests.support.tables import (
    assert_same_rows,
    make_feed_rows,
    make_manifest,
    write_tables,
)
from tests.support.workbooks import (
    BOOKING_SHEET,
    REGISTER_SHEET,
    export,
    read_cells,
    read_column_widths,
)

TODAY = date(2024, 1, 25)
BOOKINGS = [
    ("Корпус А", "101", "1 Антонов Антон Ильич, 1950", "2024-01-22 09:00:00", "Явка"),
    ("Корпус А", "101", "1 Антонов Антон Ильич, 1950", "2024-01-22 11:00:00", "Неявка"),
    (
        "Корпус А",
        "101",
        "2 Борисов Борис Ильич, 1951",
        "2024-01-22 12:00:00",
        "Запись отменена",
    ),
    ("Корпус А", "101", "2 Борисов Борис Ильич, 1951", "2024-01-22 08:00:00", "Явка"),
    (
        "Корпус Б",
        "202",
        "3 Власова Вера Львовна, 1952",
        "2024-01-23 00:00:00",
        "Неявка",
    ),
    ("Корпус Б", "202", "4 Громов Глеб Ильич, 1953", "2024-01-24 10:00:00", "Неявка"),
    ("Корпус Б", "202", "5 Демина Дина Львовна, 1954", "2024-01-25 00:00:00", "Неявка"),
    ("Корпус Б", "202", "6 Ёлкин Егор Ильич, 1955", "2024-01-23 09:30:00", "Явка"),
    (
        "Корпус Б",
        "202",
        "7 Жуков Иван Ильич, 1956",
        "2024-01-23 10:00:00",
        "Запись перенесена",
    ),
    ("Корпус Б", "202", "8 Зотова Зоя Львовна, 1957", "2024-01-24 10:00:00", None),
    ("ИТОГО", None, None, None, None),
    ("Корпус Б", "202", None, "2024-01-24 13:00:00", "Явка"),
]
REGISTER_LINES = [
    ("Север", "ОСП 1 Терапия", "22.01.2024", "001", "Антонов Антон Ильич"),
    ("Север", "ОСП 12 Терапия", "22.01.2024", "001", "антонов антон ильич"),
    ("Юг", "ЦАОП Онкология", "22.01.2024", "001", "Антонов Антон Ильич"),
    ("Север", "ОСП 1 Терапия", "22.01.2024", "002", "Борисов Борис Ильич"),
    ("Север", "ОСП 1 Терапия", "23.01.2024", "003", "Власова Вера Львовна"),
    ("Юг", "Ленинградская Терапия", "23.01.2024", "003", "Власова Вера Львовна"),
    ("Север", "ОСП 12 Терапия", "24.01.2024", "004", "Громов Глеб Ильич"),
    ("Север", "ОСП 12 Терапия", "23.01.2024", "006", "Елкин Егор Ильич"),
    ("Север", "ОСП 12 Терапия", "23.01.2024", "007", "Жуков Иван Ильич"),
    ("Север", "ОСП 12 Терапия", "24.01.2024", "008", "Зотова Зоя Львовна"),
    ("Север", "ОСП 12 Терапия", "24.01.2024", "005", "Демина Дина Львовна"),
    ("Север", "ОСП 1 Терапия", "25.01.2024", "001", "Антонов Антон Ильич"),
    ("Юг", "ЦАОП Онкология", "25.01.2024", "004", "Громов Глеб Ильич"),
    ("Юг", "ЦАОП Онкология", "25.01.2024", "005", "Демина Дина Львовна"),
    ("Север", "ОСП 1 Терапия", "25.01.2024", "009", "Исаев Илья Ильич"),
    ("Запад", "Филиал ОСП 2", "23.01.2024", "006", "Ёлкин Егор Ильич"),
    ("Запад", "Филиал ОСП 2", "24.01.2024", "010", None),
]
MANIFEST = [
    ("Север", ["ОСП 1 Терапия", "ОСП 12 Терапия"]),
    ("Юг", ["ЦАОП Онкология", "Ленинградская Терапия"]),
    ("Запад", ["Филиал ОСП 2"]),
]

EXPECTED_MISSING_BOOKINGS = [
    ("Север", "ОСП 1 Терапия", TODAY, "009", "ИСАЕВ ИЛЬЯ ИЛЬИЧ"),
    ("Юг", "ЦАОП Онкология", TODAY, "004", "ГРОМОВ ГЛЕБ ИЛЬИЧ"),
]
EXPECTED_UNMARKED_BOOKINGS = [
    ("Корпус Б", "202", "ВЛАСОВА ВЕРА ЛЬВОВНА", "2024-01-23 вне расписания"),
    ("Корпус Б", "202", "ВЛАСОВА ВЕРА ЛЬВОВНА", "2024-01-23 вне расписания"),
    ("Корпус Б", "202", "ГРОМОВ ГЛЕБ ИЛЬИЧ", "2024-01-24 10:00"),
]
EXPECTED_UNIT_STATS = [
    ("Ленинградская Терапия", 1, 0, 0),
    ("ОСП 1 Терапия", 3, 1, 33),
    ("ОСП 12 Терапия", 5, 0, 0),
    ("Филиал ОСП 2", 1, 1, 100),
    ("ЦАОП Онкология", 1, 1, 100),
]
EXPECTED_DASHBOARD = [
    ("0", "100"),
    ("Ленинградская 9", "0"),
    ("ОСП 1", "12"),
    ("ЦАОП", "100"),
    ("Всего", "27"),
    ("Период", "c 2024-01-22 по 2024-01-24"),
]

MISSING_BOOKINGS_HEADERS = ("Отделение", "Дата выписки", "СНИЛС", "ФИО пациента")
MISSING_BOOKINGS_FILE_TEMPLATE = (
    "{} - нет записи в кабинет выписки рецептов на 2024-01-25.xlsx"
)
TODAY_EXCEL_SERIAL = 45316
EXPECTED_WORKBOOKS = {
    MISSING_BOOKINGS_FILE_TEMPLATE.format("Запад"): [MISSING_BOOKINGS_HEADERS],
    **{
        MISSING_BOOKINGS_FILE_TEMPLATE.format(department): [
            MISSING_BOOKINGS_HEADERS,
            (unit, TODAY_EXCEL_SERIAL, *patient_fields),
        ]
        for department, unit, _, *patient_fields in EXPECTED_MISSING_BOOKINGS
    },
    "_Не проставлена явка о приеме, но выписан рецепт.xlsx": [
        ("Подразделение", "Кабинет", "ФИО пациента", "Время приема по записи"),
        *EXPECTED_UNMARKED_BOOKINGS,
    ],
    "_Свод по выписанным рецептам не по регламенту 2024-01-22_2024-01-24.xlsx": [
        ("Отделение", "Всего рецептов", "Из них по регламенту", "% по регламенту"),
        *EXPECTED_UNIT_STATS,
    ],
    "agg_22.xlsx": [("Подразделение", "% по показателю 22"), *EXPECTED_DASHBOARD],
}


@pytest.fixture(scope="module")
def week(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("week"),
        booking_rows=make_feed_rows(
            "site cabinet patient_raw slot_raw status", BOOKINGS
        ),
        register_rows=make_feed_rows(
            "department unit issued_raw insurance_id patient_raw", REGISTER_LINES
        ),
        org_manifest=[{"manifest_id": 1, "document": make_manifest(MANIFEST)}],
    )


@pytest.fixture(scope="module")
def landed(tmp_path_factory) -> Path:
    """Write the same week as workbooks in a manually organized landing directory."""
    landing_dir = tmp_path_factory.mktemp("landed") / "за неделю №4 (100%)"
    files = {
        "bookings/a 101.xlsx": export(BOOKING_SHEET, BOOKINGS[:3]),
        "bookings/b #202.xlsx": export(BOOKING_SHEET, BOOKINGS[3:]),
        "bookings/empty.xlsx": b"",
        "manifest.json": make_manifest(MANIFEST).encode(),
    }
    for (department, unit), lines in groupby(
        sorted(REGISTER_LINES, key=lambda x: x[:2]), lambda x: x[:2]
    ):
        rows = [
            (None, issued, None, insurance_id, patient)
            for _, _, issued, insurance_id, patient in lines
        ]
        name = f"{unit}/реестр.xlsx" if department == "Юг" else f"{unit}.xlsx"
        files[f"registers/{department}/{name}"] = export(REGISTER_SHEET, rows)
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
    return landing_dir


def read_published_workbooks(out_dir: str) -> dict[str, list[tuple]]:
    files = Path(out_dir, "reports/v000001/workbooks").iterdir()
    return {
        file.name: [
            tuple(row.values()) for row in read_cells(file.read_bytes()).values()
        ]
        for file in files
    }


def test_reports_from_rows(spark, week):
    assert_same_rows(
        reports.report_missing_booking(spark, week, TODAY), EXPECTED_MISSING_BOOKINGS
    )
    assert_same_rows(
        reports.report_unmarked_attendance(spark, week, TODAY),
        EXPECTED_UNMARKED_BOOKINGS,
    )
    assert_same_rows(
        reports.report_unit_compliance(spark, week, TODAY), EXPECTED_UNIT_STATS
    )
    numbered_rows = [
        (position, *row) for position, row in enumerate(EXPECTED_DASHBOARD, 1)
    ]
    assert_same_rows(
        reports.report_indicator_dashboard(spark, week, TODAY), numbered_rows
    )
    scores_df = reports.report_indicator_score(spark, week, TODAY).filter("points > 0")
    assert_same_rows(scores_df, [("0", 1, 1, 100, 5), ("ЦАОП", 1, 1, 100, 5)])


def test_cli_publishes_reports_from_landing_workbooks(spark, landed, out_dir, capsys):
    input_paths = [
        str(landed / name) for name in ("bookings", "registers", "manifest.json")
    ]
    main(["run_from_landing", *input_paths, out_dir, "--today", str(TODAY)])

    assert "ИСАЕВ ИЛЬЯ ИЛЬИЧ" in capsys.readouterr().out
    assert read_published_workbooks(out_dir) == EXPECTED_WORKBOOKS
    dashboard = Path(out_dir, "reports/v000001/workbooks/agg_22.xlsx").read_bytes()
    assert read_column_widths(dashboard) == [
        len("Ленинградская 9") + 5,
        len(EXPECTED_DASHBOARD[-1][1]) + 5,
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine/booking_files")
    assert_same_rows(quarantine_df.select("file"), [("empty.xlsx",)])
    assert Path(out_dir, "dashboard/agg_22.xlsx").read_bytes() == dashboard
    merged_register = Path(
        out_dir, "merged_register/v000001/workbooks/Юг.xlsx"
    ).read_bytes()
    header, *rows = read_cells(merged_register).values()
    assert (len(header), header["A"], header["J"]) == (10, "Отделение", "Количество")
    expected_staged_order = [
        ("ЦАОП Онкология", insurance_id) for insurance_id in ("001", "004", "005")
    ]
    expected_staged_order.append(("Ленинградская Терапия", "003"))
    assert [(row["A"], row["E"]) for row in rows] == expected_staged_order


def test_reports_from_merged_registers(spark, week, landed, out_dir, tmp_path):
    staged_workbook_round_trip(spark, week, TODAY, str(tmp_path), rows_per_sheet=4)
    input_paths = str(landed / "bookings"), str(
        tmp_path / "merged_register/v000001/workbooks"
    )
    manifest_path = tmp_path / "manifest.json"

    manifest_path.write_text(make_manifest(MANIFEST), encoding="utf-8")
    run_from_landing(
        spark, *input_paths, str(manifest_path), TODAY, out_dir, merged_registers=True
    )
    assert read_published_workbooks(out_dir) == EXPECTED_WORKBOOKS

    manifest_path.write_text(
        make_manifest([*MANIFEST, ("Восток", [])]), encoding="utf-8"
    )
    with pytest.raises(Exception, match="No readable workbook of Восток"):
        run_from_landing(
            spark,
            *input_paths,
            str(manifest_path),
            TODAY,
            out_dir,
            merged_registers=True,
        )
