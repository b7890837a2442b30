"""Build XLSX workbooks from raw XML and parse them with a minimal reference reader.

These helpers share no code with the library, so bugs in its reader and writer cannot cancel out.
"""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape

from tests.support.tables import Checker, make_arrow_table

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Sheet layouts: (data column letters, first data row, number of footer rows).
BOOKING_SHEET = ("ACHKO", 4, 4)
REGISTER_SHEET = ("CDEILNPSX", 13, 18)

BOOKING_SCHEMA = (
    "site string, cabinet string, patient_raw string, slot_raw string, status string"
)
REGISTER_SCHEMA = (
    "rx_number string, issued_raw string, doctor string, insurance_id string, patient_raw string, "
    "category_code string, address string, drug string, quantity double"
)


def workbook(rows_xml: str, shared_xml: str = "") -> bytes:
    """Build a workbook whose first sheet is not the first worksheet in the ZIP archive."""

    def build_rels_xml(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="rId{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(targets, 1)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{relationships}</Relationships>'

    def build_sheet_xml(rows: str) -> str:
        return f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_rels_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>'
        '<sheet name="Отчёт" sheetId="7" r:id="rId2"/>'
        '<sheet name="Прочее" sheetId="1" r:id="rId1"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": build_rels_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(row_xml(40, {"A": "не тот лист"})),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def row_xml(row_num: int, cells: Mapping[str, object]) -> str:
    """Build the XML for a row of inline strings and numbers, omitting cells that are None."""
    cells_xml = "".join(
        (
            f'<c r="{column}{row_num}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            if isinstance(value, str)
            else f'<c r="{column}{row_num}"><v>{value}</v></c>'
        )
        for column, value in cells.items()
        if value is not None
    )
    return f'<row r="{row_num}">{cells_xml}</row>'


def export(layout: tuple[str, int, int], rows: Sequence[Sequence]) -> bytes:
    """Build a workbook in the source systems' export format: header, data rows and footer."""
    columns, first_row, footer_rows = layout
    data_rows = [
        row_xml(row_num, dict(zip(columns, row)))
        for row_num, row in enumerate(rows, first_row)
    ]
    header = row_xml(first_row - 1, dict.fromkeys(columns, "заголовок"))
    footer = row_xml(first_row + len(rows), {columns[0]: "конец"})
    signature = row_xml(first_row + len(rows) + footer_rows - 1, {"B": "подпись"})
    return workbook(header + "".join(data_rows) + footer + signature)


def read_cells(content: bytes) -> dict[int, dict[str, str | float]]:
    """Return the first sheet's non-empty cells, keyed by row number and column letter."""
    archive, sheet_path = _open_workbook(content)
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _extract_text(item, "t")
            for item in _find_elements(archive, "xl/sharedStrings.xml", "si")
        ]
    rows: dict[int, dict[str, str | float]] = {}
    for cell in _find_elements(archive, sheet_path, "c"):
        cell_type = cell.getAttribute("t")
        raw_value = _extract_text(cell, "v")
        if cell_type == "s":
            value = shared_strings[int(raw_value)]
        else:
            value = float(raw_value) if raw_value else _extract_text(cell, "t")
        column, row_num = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        if value != "":
            rows.setdefault(int(row_num), {})[column] = value
    return rows


def read_column_widths(content: bytes) -> list[int]:
    """Return the column widths of the workbook's first sheet."""
    return [
        int(column.getAttribute("width"))
        for column in _find_elements(*_open_workbook(content), "col")
    ]


def read_export(layout: tuple[str, int, int], content: bytes) -> list[tuple] | None:
    """Return an export's data rows with their row numbers, or None if it is not a workbook."""
    columns, first_row, footer_rows = layout
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    cells = read_cells(content)
    return [
        (row_num, *(_coerce_cell_value(column, row.get(column)) for column in columns))
        for row_num, row in cells.items()
        if first_row <= row_num <= max(cells) - footer_rows
        and row.keys() & set(columns)
    ]


def with_decoded_workbooks(checker: Checker) -> Checker:
    """Add `booking_sheets`, `register_sheets`, `staged` and `files` using the reference reader."""
    file_stats = []
    for feed, layout, schema in (
        ("booking", BOOKING_SHEET, BOOKING_SCHEMA),
        ("register", REGISTER_SHEET, REGISTER_SCHEMA),
    ):
        contents = checker.select(f"SELECT file_id, content FROM {feed}_workbooks")
        rows_by_file = {
            file_id: read_export(layout, content) for file_id, content in contents
        }
        rows = [
            (file_id, *row)
            for file_id, file_rows in rows_by_file.items()
            for row in file_rows or []
        ]
        table = make_arrow_table(f"file_id bigint, src_row bigint, {schema}", rows)
        checker.connection.register(f"{feed}_sheets", table)
        for file_id, file_rows in rows_by_file.items():
            file_stats.append(
                (feed, file_id, None if file_rows is None else len(file_rows))
            )
    checker.connection.register(
        "files",
        make_arrow_table("feed string, file_id bigint, data_rows bigint", file_stats),
    )
    checker.with_results("listed_units").replace(
        "staged",
        """SELECT file_id, src_row, department, unit, unit_seq, s.* EXCLUDE (file_id, src_row)
           FROM register_sheets s
           JOIN register_workbooks USING (file_id)
           JOIN listed_units USING (department, unit)""",
    )
    return checker


def _coerce_cell_value(column: str, value: str | float | None) -> str | float | None:
    if column == "X":
        return value if isinstance(value, float) else None
    if isinstance(value, float):
        return str(datetime(1899, 12, 30) + timedelta(seconds=round(value * 86400)))
    return value


def _open_workbook(content: bytes) -> tuple[zipfile.ZipFile, str]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    rel_id = _find_elements(archive, "xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    relationships = _find_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    target = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }[rel_id]
    return archive, "xl/" + target.removeprefix("/xl/")


def _find_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> list[minidom.Element]:
    return minidom.parseString(archive.read(part)).getElementsByTagName(tag)


def _extract_text(element: minidom.Element, tag: str) -> str:
    nodes = element.getElementsByTagName(tag)
    return "".join(text.data for node in nodes for text in node.childNodes)
