"""Generate a small hospital dataset in which nearly every row is an edge case.

All names, numbers and addresses are synthetic, and malformed values are intentional. Low
cardinality causes frequent key collisions and ties; a placeholder name appears in a third of rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.support.tables import make_manifest
from tests.support.workbooks import BOOKING_SHEET, REGISTER_SHEET, export

PLACEHOLDER_NAME = "Пациент Без Документов"
NAMES = [
    "Ёлкин Егор Ильич",
    "Елкин Егор Ильич",
    "елкин егор ильич",
    "Eлкин Eгор Ильич",
    "Елкин Егор",
    "Елкин  Егор Ильич",
    "Елкин Егор Ильич ",
    "Зайцева Зоя Львовна",
    "Заи\N{COMBINING BREVE}цева Зоя Львовна",
    "Зайцева\N{NO-BREAK SPACE}Зоя Львовна",
    "Зацйева Зоя Львовна",
    "Зайцева Зоя Львовна\N{PILL}",
    "1 2 3",
    "",
    *(
        f"{stem}{suffix} Олег Ильич"
        for stem in ("Бор", "Гор", "Дуб", "Жук")
        for suffix in ("ов", "ин")
    ),
]
MANIFEST_DEPARTMENTS = [
    ("Север", ["ОСП 1 Терапия", "ОСП 12 Терапия", "Общее", "ОСП 1 Терапия"]),
    ("Юг/Восток", ["ЦАОП <&>", "Общее", "Ленинградская 5", "Молчащее"]),
    ("Юг:Восток", []),
    ("_010", None),
    ("Север", ["осп 2", ""]),
]
UNITS = [
    *(
        (name, unit)
        for name, units in MANIFEST_DEPARTMENTS
        for unit in units or []
        if unit != "Молчащее"
    ),
    ("Закрытый", "ОСП 3 Старое"),
    ("_010", "Филиал ОСП 2"),
    ("", "ОСП 4"),
]
CABINETS = ["101", "101", "202/а", "303", "", None]
SITES = ["Корпус А"] * 12 + ["Корпус Б", None, "", "ИТОГО", "общее количество"]
STATUSES = [
    *["Явка"] * 4,
    *["Неявка", "Запись перенесена"] * 3,
    "Запись отменена",
    "неявка",
    " Запись отменена ",
    "",
    None,
]
INSURANCE_IDS = [f"111-222-333 {suffix:02d}" for suffix in range(60)] + [
    *["11122233300", "000-000-000 00", "111-222", "нет", "", None] * 3
]
ADDRESSES = [f"дом {number}" for number in range(150)] + [
    "=A1 <&>\r\n_x0041_\x01",
    "",
    None,
    None,
]
DATE_FORMATS = ["%d.%m.%Y"] * 4 + ["%Y-%m-%d", "%-d.%-m.%Y", " %d.%m.%Y"]
TIMES = [
    "",
    " 00:00",
    " 0:00:59",
    " 2:30",
    " 9:05",
    " 09:05:00",
    " 9:40",
    " 10:00 ",
    " 23:59:59",
]
INVALID_DATES = [
    None,
    "",
    " ",
    "31.02.2024",
    "14.03.24",
    "05.03.2024 25:10",
    "25.03.2024\n",
    "нет",
]
DAYS = [
    date(2014, 3, 5),
    date(2023, 12, 29),
    date(2042, 3, 5),
    *(date(2024, 2, 5) + timedelta(offset) for offset in range(58)),
    *[date(2024, 3, day) for day in (25, 26, 27, 28)] * 4,
]


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    bookings = [
        _random_booking(rng) | _random_source_position(rng, src_row)
        for src_row in range(900)
    ]
    register_lines = [
        _random_register_line(rng) | _random_source_position(rng, src_row)
        for src_row in range(1200)
    ]
    # These patients have no bookings, which keeps the missing-booking report non-empty.
    for i, line in enumerate(register_lines[:12]):
        line |= {"patient_raw": f"Новиков{i % 5} Ян Ильич", "issued_raw": "28.03.2024"}
    corrections = [_random_correction(rng, i, bookings) for i in range(260)]
    return {
        "booking_rows": bookings,
        "register_rows": register_lines,
        "booking_corrections": corrections + rng.sample(corrections, 60),
        "booking_workbooks": _random_exports(rng, BOOKING_SHEET, bookings, slice(0, 5)),
        "register_workbooks": _random_exports(
            rng, REGISTER_SHEET, register_lines, slice(2, 11)
        ),
        "name_reviews": [_random_review(rng, review_id) for review_id in range(80)],
        "org_manifest": [
            {"manifest_id": 7, "document": make_manifest(MANIFEST_DEPARTMENTS)},
            {
                "manifest_id": 3,
                "document": make_manifest([("Закрытый", ["ОСП 3 Старое"])]),
            },
        ],
        "cabinets": [
            {
                "cabinet_id": cabinet_id,
                "cabinet": label,
                "prescribing": cabinet_id not in (1, 3),
            }
            for cabinet_id, label in enumerate([*CABINETS, "101"])
        ],
    }


def _random_source_position(rng: random.Random, src_row: int) -> dict:
    return {"src_seq": rng.choice([-5, 0, 1, 2, 2**62]), "src_row": src_row}


def _name(rng: random.Random) -> str | None:
    return rng.choices([PLACEHOLDER_NAME, rng.choice(NAMES), None], [10, 19, 1])[0]


def _random_timestamps(
    rng: random.Random, times: list[str]
) -> tuple[str | None, datetime]:
    day = rng.choice(DAYS)
    raw_timestamp = day.strftime(rng.choice(DATE_FORMATS)) + rng.choice(times)
    delay = timedelta(rng.choice([-1, 0, 0, 2, 9]))
    landed_at = datetime(2024, day.month % 12 or 1, day.day, 21) + delay
    return (
        raw_timestamp if rng.random() < 0.94 else rng.choice(INVALID_DATES)
    ), landed_at


def _random_booking(rng: random.Random) -> dict:
    name, (slot_raw, landed_at) = _name(rng), _random_timestamps(rng, TIMES)
    template = rng.choice(["{card} {name}, 1950"] * 8 + ["{card} {name}", "{name}"])
    patient_raw = (
        None
        if name is None
        else template.format(card=len(name) + rng.randrange(2), name=name)
    )
    return {
        "site": rng.choice(SITES),
        "cabinet": rng.choice(CABINETS),
        "patient_raw": patient_raw,
        "slot_raw": slot_raw,
        "status": rng.choice(STATUSES),
        "landed_at": landed_at,
    }


def _random_register_line(rng: random.Random) -> dict:
    (department, unit), (issued_raw, landed_at) = rng.choice(UNITS), _random_timestamps(
        rng, [""] * 9 + [" 9:05"]
    )
    return {
        "department": department,
        "unit": unit,
        "rx_number": rng.choice([None, "ЛР 0", *[f"ЛР {rng.randrange(500)}"] * 4]),
        "issued_raw": issued_raw,
        "doctor": rng.choice(
            ["Врач А", "ВРАЧ А", "Врач А ", "Врач Б", "Врач В", "", None]
        ),
        "insurance_id": rng.choice(INSURANCE_IDS),
        "patient_raw": _name(rng),
        "category_code": rng.choice(["010", "10", "083", "", None]),
        "address": rng.choice(ADDRESSES),
        "drug": rng.choice(
            [None, "ПРЕПАРАТ 1", *(f"Препарат {number}" for number in range(13))]
        ),
        "quantity": rng.choice([None, -1.0, 0.0, 0.5, 1.0, 2.0]),
        "landed_at": landed_at,
    }


def _random_correction(rng: random.Random, index: int, bookings: list[dict]) -> dict:
    hot_key = {
        "cabinet": "101",
        "patient_raw": f"0 {PLACEHOLDER_NAME}",
        "slot_raw": "20.03.2024 9:05",
    }
    booking = rng.choice(
        [hot_key, hot_key, _random_booking(rng), *rng.sample(bookings[:90], 3)]
    )
    changed_at = datetime(2024, 3, 20) + timedelta(minutes=7 * rng.randrange(90))
    return booking | {
        "correction_id": index * 37 % 1009,
        "site": rng.choice(SITES),
        "status": rng.choice(STATUSES),
        "changed_at": changed_at,
        "landed_at": changed_at + timedelta(rng.randrange(5)),
    }


def _random_review(rng: random.Random, review_id: int) -> dict:
    return {
        "review_id": review_id,
        "booking_text": _random_booking(rng)["patient_raw"],
        "register_name": _name(rng),
        "same_person": rng.choice([True, False, None]),
        "reviewed_at": datetime(2024, 2, 10) + timedelta(rng.randrange(40)),
    }


def _random_exports(
    rng: random.Random, layout: tuple[str, int, int], rows: list[dict], columns: slice
) -> list[dict]:
    """Generate exports of sampled rows, some modified, plus duplicate, corrupt and empty files."""
    files = []
    for org_unit in rng.sample(UNITS, 9):
        unit_rows = [row for row in rows if row.get("unit", org_unit[1]) == org_unit[1]]
        sampled_rows = [
            row | {"address": None}
            for row in rng.sample(unit_rows, min(len(unit_rows), 70))
        ]
        for row in sampled_rows[::6]:
            row["quantity"] = "две"
        content = export(layout, [list(row.values())[columns] for row in sampled_rows])
        files += [(org_unit, content)] * rng.choice([1, 1, 2])
    valid_content = files[0][1]
    edge_cases = [
        b"",
        b"",
        b"<html>session expired</html>",
        valid_content[:-40],
        valid_content,
        export(layout, []),
    ]
    files += [(rng.choice(UNITS), content) for content in edge_cases]
    file_ids = rng.sample(range(-20, 200), len(files))
    return [
        {
            "file_id": file_id,
            "cabinet_id": 0,
            "department": department,
            "unit": unit,
            "file_name": "../_export.xlsx",
            "landed_at": datetime(2024, 3, 28, 22),
            "content": content,
        }
        for file_id, ((department, unit), content) in zip(file_ids, files)
    ]
