"""Tests for reading and writing workbooks. Corrupt files and edge-case cells are synthetic."""

import random
import re
import zipfile
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from rxtally.plans.jobs.handouts import staged_workbook_round_trip
from rxtally.sinks.files import TaskFileSystem
from rxtally.sinks.workbooks import column_letters, render_sheets, save_workbooks
from rxtally.sinks.xlsx import write_workbook
from rxtally.sources.landing import read_files, read_landing
from rxtally.sources.workbooks import (
    BOOKING_EXPORT_LAYOUT,
    REGISTER_EXPORT_LAYOUT,
    SheetLayout,
    _decode_content,
    data_rows,
    decode_workbooks,
    get_file_outcomes,
    get_rejected_files,
)
from rxtally.storage import get_shared_root
from tests.support.costs import stages_run
from tests.support.tables import assert_same_rows, make_df, get_physical_plan
from tests.support.workbooks import (
    BOOKING_SHEET,
    REGISTER_SHEET,
    export,
    read_cells,
    read_column_widths,
    row_xml,
    workbook,
)


def decode(spark, layout, *contents: bytes):
    files_df = make_df(spark, "file_id int, content binary", enumerate(contents))
    return decode_workbooks(files_df, layout)


def test_decodes_all_cell_storage_formats(spark):
    shared_strings = (
        '<si><t xml:space="preserve"> общий </t></si><si><t/></si>'
        "<si><r><rPr><b/></rPr><t>жир</t></r><r><t>ный</t></r><rPh><t>подсказка</t></rPh></si>"
    )
    rows = (
        row_xml(3, {"A": "шапка"}),
        '<row r="4"><c r="A4" t="s"><v>0</v></c><c r="C4" t="s"><v>1</v></c>'
        '<c r="H4" t="s"><v>2</v></c><c r="K4" s="1"><v>45378.5</v></c><c r="O4" s="1"/></row>',
        '<row><c t="inlineStr"><is><r><t>a&amp;</t></r><r><t>_x000D_</t></r></is></c><c/>'
        '<c><v>101</v></c><c r="K5" t="str"><f>A1</f><v>45378</v></c></row>',
        row_xml(6, {"B": "только в чужом столбце", "AA": "и далеко справа"}),
        row_xml(9, {"O": "последняя"}),
        row_xml(10, {"A": "подвал"}),
        row_xml(13, {"Z": "подпись"}),
        '<row r="14"><c r="A14" s="1"/><c r="B14" t="s"><v>1</v></c></row>',
    )
    expected = [
        (0, 4, " общий ", None, "жирный", "2024-03-27 12:00:00", None),
        (0, 5, "a&\r", "101", None, "45378", None),
        (0, 9, None, None, None, None, "последняя"),
    ]
    decoded_df = decode(
        spark, BOOKING_EXPORT_LAYOUT, workbook("".join(rows), shared_strings)
    )
    assert_same_rows(data_rows(decoded_df), expected)


def test_quantity_is_null_for_non_numeric_cells(spark):
    rows = [("007", *[None] * 7, quantity) for quantity in (2.5, "2", "две")]
    decoded_df = decode(spark, REGISTER_EXPORT_LAYOUT, export(REGISTER_SHEET, rows))
    result = data_rows(decoded_df).select("src_row", "rx_number", "quantity")
    assert_same_rows(result, [(13, "007", 2.5), (14, "007", None), (15, "007", None)])


def test_corrupt_file_is_rejected_with_reason_and_no_rows(spark):
    valid_content = export(BOOKING_SHEET, [("корпус", "101")] * 3)
    valid_rows_xml = "".join(
        row_xml(row_number, {"A": "корпус"}) for row_number in range(1, 20)
    )
    corrupt_files = [
        b"",
        b"<html>session expired</html>",
        valid_content[:-30],
        valid_content.replace(b">101<", b">102<"),
        valid_content.replace(b"xl/workbook.xml", b"xl/notebook.xml"),
        workbook(valid_rows_xml + "<row>"),
        workbook(valid_rows_xml + '<row><c t="s"><v>5</v></c></row>'),
    ]
    valid_files = [valid_content, export(BOOKING_SHEET, []), workbook("")]
    decoded_df = decode(spark, BOOKING_EXPORT_LAYOUT, *valid_files, *corrupt_files)
    counts_df = get_file_outcomes(decoded_df).select("file_id", "data_rows")
    assert_same_rows(counts_df, enumerate([3, 0, 0, *[None] * len(corrupt_files)]))
    assert data_rows(decoded_df).count() == 3
    rejected_df = get_rejected_files(decoded_df).filter("reason LIKE 'unreadable: _%'")
    assert_same_rows(
        rejected_df.select("file_id", "content"),
        enumerate(corrupt_files, len(valid_files)),
    )


def test_large_sheet_is_decoded_with_bounded_memory(monkeypatch):
    monkeypatch.setattr("rxtally.sources.workbooks._ROWS_PER_BATCH", 100)
    layout = SheetLayout({"text": "A"}, banner_rows=0)
    rows_xml = "".join(
        row_xml(row_number, {"A": "a" * 1000}) for row_number in range(1, 10_001)
    )
    baseline_bytes = pa.total_allocated_bytes()
    peak_bytes = 0
    row_numbers = []
    for batch in _decode_content(layout, workbook(rows_xml), None):
        peak_bytes = max(peak_bytes, pa.total_allocated_bytes() - baseline_bytes)
        row_numbers += batch["src_row"].to_pylist()
    assert row_numbers == [*range(1, 10_001), None] and peak_bytes < 1_000_000
    (outcome,) = _decode_content(layout, workbook(rows_xml + "<row>"), None)
    assert outcome["error"][0].as_py().startswith("unreadable")


def test_published_workbook_scans_prune_content_column(spark, messy, out_dir):
    round_trip_df = staged_workbook_round_trip(spark, messy, out_dir=out_dir)
    read_schemas = re.findall(
        "ReadSchema: (.*)", get_physical_plan(round_trip_df, "formatted")
    )
    assert read_schemas and not any("content" in schema for schema in read_schemas)


def test_read_landing_infers_department_and_unit_from_paths(spark, tmp_path):
    names = ["loose.xlsx", "Север/ОСП 1.XLSX", "Юг%2FВосток/100% + 1/реестр"]
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(name.encode())
    owners = [(None, None), ("Север", "ОСП 1"), ("Юг/Восток", "100% + 1")]
    expected = [
        (n + 1, name, *owners[n], name.encode()) for n, name in enumerate(names)
    ]
    landing_df = read_landing(spark, str(tmp_path))
    assert_same_rows(
        landing_df.select("file_id", "file", "department", "unit", "content"), expected
    )


def write(spark, output_dir, schema: str, rows, titles=("лист",), **options):
    df = make_df(spark, f"title string, position bigint, {schema}", rows)
    headers = {name: name.upper() for name in df.columns[2:]}
    titles_df = make_df(spark, "title string", [(title,) for title in titles])
    return save_workbooks(render_sheets(df, titles_df, headers, **options), output_dir)


def test_write_preserves_cell_types(spark, out_dir):
    rows = [
        ("лист", 1, "=1+1", 7, 0.5, date(2024, 3, 27)),
        ("лист", 2, "007", None, float("nan"), None),
    ]
    write(spark, out_dir, "text string, whole bigint, share double, day date", rows)
    content = Path(out_dir, "workbooks/лист.xlsx").read_bytes()
    assert read_cells(content) == {
        1: {"A": "TEXT", "B": "WHOLE", "C": "SHARE", "D": "DAY"},
        2: {"A": "=1+1", "B": 7, "C": 0.5, "D": 45378},
        3: {"A": "007"},
    }
    assert read_column_widths(content) == [9, 10, 10, 15]


def test_special_characters_round_trip(spark, out_dir):
    texts = [
        ' <&>" ',
        "a\r\nb\t",
        "\x00\x1f",
        "_x0041_",
        "_x0041\x01",
        "]]>",
        chr(0xFFFF),
    ]
    texts += ["&" + "\N{PILL}" * 9000, None]
    rows = [("лист", position, text) for position, text in enumerate(texts, 1)]
    write(spark, out_dir, "text string", rows)
    files_df = read_files(spark, f"{out_dir}/workbooks").drop("file")
    layout = SheetLayout({"text": "A"}, banner_rows=1, keep_blank_rows=True)
    assert_same_rows(data_rows(decode_workbooks(files_df, layout)), enumerate(texts, 2))
    assert read_column_widths(Path(out_dir, "workbooks/лист.xlsx").read_bytes()) == [
        255
    ]


def test_large_tables_are_split_across_files(spark, out_dir):
    rows = [("длинный", position, position) for position in range(1, 24_002)]
    index_df = write(
        spark, out_dir, "n bigint", rows, ["длинный", "пустой"], rows_per_sheet=12_000
    )
    expected = [
        ("длинный", 12_000),
        ("длинный~2", 12_000),
        ("длинный~3", 1),
        ("пустой", 0),
    ]
    assert_same_rows(
        index_df.select("file", "row_count"),
        [(f"{stem}.xlsx", count) for stem, count in expected],
    )
    files = {file.stem: file for file in Path(out_dir, "workbooks").iterdir()}
    assert len(files) == 4
    assert all(zipfile.ZipFile(file).testzip() is None for file in files.values())
    second_file_values = [
        row["A"] for row in read_cells(files["длинный~2"].read_bytes()).values()
    ]
    assert second_file_values == ["N", *range(12_001, 24_001)]
    assert read_cells(files["пустой"].read_bytes()) == {1: {"A": "N"}}


def test_write_does_not_shuffle_sheet_rows(spark, out_dir):
    rows = [("лист", position, position) for position in range(1, 30_001)]
    with stages_run(spark) as stages:
        index_df = write(spark, out_dir, "n bigint", rows)
    assert_same_rows(index_df.select("row_count"), [(len(rows),)])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < len(rows) / 100
    assert not list(Path(get_shared_root(spark)).glob("rxtally/scratch-*"))


def test_output_is_independent_of_input_row_order(spark, tmp_path):
    def write_and_read_files(run_name: str, rows) -> dict[str, bytes]:
        write(
            spark,
            str(tmp_path / run_name),
            "text string",
            rows,
            ["а", "б"],
            rows_per_sheet=40,
        )
        return {
            file.name: file.read_bytes()
            for file in (tmp_path / run_name / "workbooks").iterdir()
        }

    rows = [
        (title, n, f"{title}{n}" if n % 7 else None)
        for title in "аб"
        for n in range(1, 101)
    ]
    expected = write_and_read_files("ordered", rows)
    assert len(expected) == 6
    assert (
        write_and_read_files("shuffled", random.Random(1).sample(rows, len(rows)))
        == expected
    )
    # Adjacent rows have consecutive positions but alternating titles.
    interleaved_rows = sorted(
        rows, key=lambda row: ((row[1] + (row[0] == "а")) % 2, row[1])
    )
    assert write_and_read_files("woven", interleaved_rows) == expected


def test_round_trip_preserves_duplicate_and_blank_rows_in_source_order(clinic):
    clinic.list_units(Север=["ОСП 1"], Юг=[])
    for src_row, patient in ((3, "В"), (1, None), (2, ""), (3, "В"), (None, " =А")):
        clinic.add("register_rows", src_row=src_row, patient_raw=patient)
    for department in ("Запад", None):
        clinic.add("register_rows", department=department)
    result = clinic.run("staged_workbook_round_trip", rows_per_sheet=2)
    expected = [("Север", *row) for row in enumerate([" =А", None, None, "В", "В"], 1)]
    assert_same_rows(result.select("department", "position", "patient_raw"), expected)


def test_column_letters_extend_past_z(spark, out_dir):
    assert [column_letters(index) for index in (25, 26, 701, 702)] == [
        "Z",
        "AA",
        "ZZ",
        "AAA",
    ]
    write(
        spark,
        out_dir,
        ", ".join(f"c{n} int" for n in range(28)),
        [("лист", 1, *range(28))],
    )
    assert read_cells(Path(out_dir, "workbooks/лист.xlsx").read_bytes())[2]["AB"] == 27


def test_failed_write_preserves_existing_file(tmp_path):
    def fail_midway(stream):
        stream.write(b"half")
        raise OSError("stopped on purpose")

    fs = TaskFileSystem(f"file:{tmp_path}")
    fs.put("report", lambda stream: stream.write(b"whole"))
    with pytest.raises(OSError):
        fs.put("report", fail_midway)
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "report": b"whole"
    }


def test_retried_tasks_write_same_files_as_clean_run(spark, tmp_path, monkeypatch):
    def fail_on_first_attempt(fragments, use_zip64, stream):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half")
            (tmp_path / "died").touch()
            raise OSError("stopped on purpose")
        write_workbook(fragments, use_zip64, stream)

    def write_and_read_files(run_name: str) -> dict[str, bytes]:
        rows = [("лист", position, position) for position in range(1, 8)]
        assert (
            write(
                spark, str(tmp_path / run_name), "n bigint", rows, rows_per_sheet=3
            ).count()
            == 3
        )
        return {
            file.name: file.read_bytes()
            for file in (tmp_path / run_name / "workbooks").iterdir()
        }

    expected = write_and_read_files("clean")
    monkeypatch.setattr("rxtally.sinks.workbooks.write_workbook", fail_on_first_attempt)
    assert write_and_read_files("troubled") == expected and (tmp_path / "died").exists()


def test_zip64_workbook_round_trips(spark, out_dir, monkeypatch):
    monkeypatch.setattr("rxtally.sinks.workbooks._PLAIN_ZIP_BYTES", 0)
    write(spark, out_dir, "text string", [("лист", 1, "а")])
    file = Path(out_dir, "workbooks/лист.xlsx")
    assert zipfile.ZipFile(file).infolist()[-1].extract_version == zipfile.ZIP64_VERSION
    assert read_cells(file.read_bytes())[2] == {"A": "а"}
