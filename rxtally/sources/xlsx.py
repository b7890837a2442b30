"""Executor-side XLSX parser that reads selected columns from a workbook's first sheet."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

# Exceptions raised when parsing a truncated download, an error page or a corrupt archive part.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Characters that are invalid in XML are escaped as `_xHHHH_`.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_CHUNK_BYTES = 16_384


class SheetRow(NamedTuple):
    """The raw text of a row's selected cells, and whether any cell, selected or not, has a value."""

    number: int
    texts: list[str | None]
    are_numbers: list[bool]
    is_filled: bool


def iter_sheet_rows(workbook: BinaryIO, columns: Iterable[str]) -> Iterator[SheetRow]:
    """Yield each stored row of the workbook's first sheet, limited to the given column letters."""
    to_column_number = cache(_column_number)
    index_by_column = {
        to_column_number(letters): index for index, letters in enumerate(columns)
    }
    with zipfile.ZipFile(workbook) as archive:
        namespace, sheet_part, strings_part = _locate_parts(archive)
        shared_strings = [
            _extract_text(item, namespace)
            for item in _iter_children(archive, strings_part, f"{namespace}sst")
        ]
        row_number = 0
        for row in _iter_children(archive, sheet_part, f"*/{namespace}sheetData"):
            row_number, column, is_filled = int(row.get("r", row_number + 1)), 0, False
            texts, are_numbers = [None] * len(index_by_column), [False] * len(
                index_by_column
            )
            for cell in row:
                column = (
                    to_column_number(cell.get("r", "").rstrip("0123456789"))
                    or column + 1
                )
                index = index_by_column.get(column)
                if index is None and is_filled:
                    continue
                if text := _read_cell_value(cell, namespace, shared_strings):
                    is_filled = True
                    if index is not None:
                        texts[index], are_numbers[index] = (
                            text,
                            cell.get("t", "n") == "n",
                        )
            yield SheetRow(row_number, texts, are_numbers, is_filled)


def _column_number(letters: str) -> int:
    return reduce(lambda acc, letter: acc * 26 + ord(letter) - ord("A") + 1, letters, 0)


def _locate_parts(archive: zipfile.ZipFile) -> tuple[str, str, str | None]:
    """Return the XML namespace and the paths of the first sheet (in tab order) and shared strings."""
    workbook_part = _links(archive, "")["officeDocument"]
    root = ElementTree.fromstring(archive.read(workbook_part))
    targets = _links(archive, workbook_part)
    first_sheet = root.findall("{*}sheets/{*}sheet")[0]
    rel_ids = [
        value for attribute, value in first_sheet.items() if attribute.endswith("}id")
    ]
    return (
        root.tag.removesuffix("workbook"),
        targets[rel_ids[0]],
        targets.get("sharedStrings"),
    )


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_xml = archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    targets = {}
    for rel in ElementTree.fromstring(rels_xml):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_children(archive: zipfile.ZipFile, part: str | None, path: str) -> Iterator:
    """Stream the children of the element at `path`, removing each from the tree once fully parsed."""
    if part is None:
        return
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.findall(path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.findall(f"{path}/*")


def _read_cell_value(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    if (inline_string := cell.find(f"{namespace}is")) is not None:
        return _extract_text(inline_string, namespace)
    raw_value = cell.findtext(f"{namespace}v")
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate the plain text and any rich text runs, ignoring phonetic hints."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )
