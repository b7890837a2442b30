"""Executor-side XLSX writer that zips the row XML already rendered by Spark."""

import re
import zipfile
from collections.abc import Iterable
from typing import BinaryIO

# Index of the cell style that formats a date serial as yyyy-mm-dd.
DATE_STYLE = 1

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_SHEET_PATH = "xl/worksheets/sheet1.xml"

# Package parts that are identical in every single-sheet workbook (ECMA-376).
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels"'
        ' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/{_SHEET_PATH}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/></Types>'
    ),
    "_rels/.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        "</Relationships>"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="rId2" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}">'
        '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
        '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="1"><fill><patternFill patternType="none"/></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="2"><xf/><xf numFmtId="164" applyNumberFormat="1"/></cellXfs></styleSheet>'
    ),
}

# Characters to escape as `_xHHHH_`: first the underscore of any text that resembles such an escape,
# then characters that XML would reject or alter. Three simple patterns scan much faster than one.
_ESCAPE_PATTERNS = (
    re.compile(rb"_(?=x[0-9A-Fa-f]{4})"),
    re.compile(rb"[\x00-\x08\x0b-\x1f]"),
    re.compile(rb"\xef\xbf[\xbe\xbf]"),
)


def write_workbook(fragments: Iterable[bytes], is_huge: bool, stream: BinaryIO) -> None:
    """Stream a sheet's XML fragments into a workbook. The output is byte-for-byte deterministic.

    Set `is_huge` for sheets over 2 GB: they need ZIP64, which must be enabled before writing.
    """
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, text in _STATIC_PARTS.items():
            with archive.open(name, "w") as part:
                part.write((_XML_DECLARATION + text).encode())
        with archive.open(_SHEET_PATH, "w", force_zip64=is_huge) as sheet:
            sheet.write(
                f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}" xml:space="preserve">'.encode()
            )
            for fragment in fragments:
                sheet.write(_escape_fragment(fragment))
            sheet.write(b"</sheetData></worksheet>")


def _escape_fragment(fragment: bytes) -> bytes:
    for pattern in _ESCAPE_PATTERNS:
        fragment = pattern.sub(
            lambda match: b"_x%04X_" % ord(match[0].decode()), fragment
        )
    return fragment
