"""Decode a DataFrame of downloaded workbooks into typed rows."""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial
from io import BufferedReader, BytesIO
from itertools import batched
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rxtally.functions.dates import serial_to_text
from rxtally.sinks.files import TaskFileSystem
from rxtally.sources.xlsx import CORRUPT_FILE_ERRORS, SheetRow, iter_sheet_rows

_ROWS_PER_BATCH = 10_000
_BUFFER_BYTES = 2**20
_MISSING_FILE_ERROR = "unreadable: empty or missing"
_OUTCOME_COLUMNS = ("data_rows", "error", "content")
_DECODED_SCHEMA = pa.schema(
    {
        "src_row": pa.int64(),
        "texts": pa.list_(pa.string()),
        "are_numbers": pa.list_(pa.bool_()),
        "data_rows": pa.int64(),
        "error": pa.string(),
        "content": pa.binary(),
    }
)


@dataclass(frozen=True)
class SheetLayout:
    """The location of the data in a sheet. Columns are identified by letter, never by header."""

    columns: Mapping[str, str]
    banner_rows: int
    footer_rows: int = 0
    date_columns: tuple[str, ...] = ()
    number_columns: tuple[str, ...] = ()
    keep_blank_rows: bool = False

    def only(self, *names: str) -> "SheetLayout":
        """Return a layout pruned to the given columns, so tasks return only the data needed."""
        return replace(self, columns={name: self.columns[name] for name in names})


BOOKING_EXPORT_LAYOUT = SheetLayout(
    {"site": "A", "cabinet": "C", "patient_raw": "H", "slot_raw": "K", "status": "O"},
    banner_rows=3,
    footer_rows=4,
    date_columns=("slot_raw",),
)
REGISTER_EXPORT_LAYOUT = SheetLayout(
    {
        "rx_number": "C",
        "issued_raw": "D",
        "doctor": "E",
        "insurance_id": "I",
        "patient_raw": "L",
        "category_code": "N",
        "address": "P",
        "drug": "S",
        "quantity": "X",
    },
    banner_rows=12,
    footer_rows=18,
    date_columns=("issued_raw",),
    number_columns=("quantity",),
)


def with_digest(files_df: DataFrame) -> DataFrame:
    """Add a SHA-256 `digest` column, used to detect duplicate files without shuffling their content."""
    return files_df.withColumn("digest", sha2("content", 256))


def decode_workbooks(
    files_df: DataFrame, layout: SheetLayout, refusal: Column | None = None
) -> DataFrame:
    """Decode each file's `content` once, passing its other columns through.

    The result contains the sheet rows plus one outcome row per file; use `data_rows` and
    `get_file_outcomes` to separate them. A file yields no sheet rows if it cannot be read
    completely, or if `refusal` gives a reason to reject it without opening it.
    """
    flagged_df = files_df.withColumn("refusal", lit(refusal).cast("string"))
    return _decode_files(
        flagged_df, layout, ["content", "refusal"], partial(_decode_content, layout)
    )


def decode_stored_workbooks(
    files_df: DataFrame, folder: str, layout: SheetLayout
) -> DataFrame:
    """Like `decode_workbooks`, but read each file from its `path` under a fully qualified `folder`.

    Files are streamed from storage, so task memory does not scale with file size. A null path
    indicates a missing file.
    """
    return _decode_files(
        files_df, layout, ["path"], partial(_decode_path, layout, folder)
    )


def data_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the rows between the banner and footer. `src_row` is the row number in the sheet."""
    metadata_columns = decoded_df.drop("cells", *_OUTCOME_COLUMNS).columns
    return decoded_df.where(isnotnull("src_row")).select(*metadata_columns, "cells.*")


def get_data_rows_or_fail(decoded_df: DataFrame, owner_column: str) -> DataFrame:
    """Like `data_rows`, but fail the job on an unreadable file, reporting its `owner_column` value."""
    error_message = format_string(
        "No readable workbook of %s: %s", owner_column, "error"
    )
    checked_src_row = when(isnull("error"), col("src_row")).otherwise(
        raise_error(error_message)
    )
    return data_rows(decoded_df.withColumn("src_row", checked_src_row))


def get_file_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file, with either its `data_rows` count or its `error`."""
    return decoded_df.where(isnull("src_row")).drop("src_row", "cells", "content")


def get_rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return refused or unreadable files with the rejection `reason` and their full `content`."""
    failed_df = decoded_df.where(isnotnull("error")).drop(
        "src_row", "cells", "data_rows"
    )
    return failed_df.withColumnRenamed("error", "reason")


def _parse_cell(layout: SheetLayout, name: str, index: int) -> Column:
    text = col("texts")[index]
    number = when(col("are_numbers")[index], text.try_cast("double"))
    if name in layout.number_columns:
        return number
    return (
        coalesce(serial_to_text(number), text) if name in layout.date_columns else text
    )


def _decode_files(
    files_df: DataFrame, layout: SheetLayout, inputs: list[str], decode: Callable
) -> DataFrame:
    passthrough_schema = files_df.drop(*inputs).schema
    schema = StructType(
        passthrough_schema.fields + from_arrow_schema(_DECODED_SCHEMA).fields
    )
    decoded_df = files_df.mapInArrow(partial(_decode_batches, inputs, decode), schema)
    values = (
        _parse_cell(layout, name, index).alias(name)
        for index, name in enumerate(layout.columns)
    )
    return decoded_df.select(
        *passthrough_schema.names,
        "src_row",
        struct(*values).alias("cells"),
        *_OUTCOME_COLUMNS,
    )


def _decode_batches(
    inputs: list[str], decode: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passthrough = batch.drop_columns(inputs)
        names = passthrough.schema.names + _DECODED_SCHEMA.names
        for index in range(len(batch)):
            for records in decode(*(batch[name][index].as_py() for name in inputs)):
                repeated = passthrough.take(np.full(len(records), index))
                yield pa.record_batch([*repeated.columns, *records.columns], names)


def _decode_content(
    layout: SheetLayout, content: bytes | None, refusal: str | None
) -> Iterator[pa.RecordBatch]:
    if refusal or not content:
        yield _build_outcome_batch(
            error=refusal or _MISSING_FILE_ERROR, content=content
        )
    else:
        yield from _decode_file(layout, BytesIO(content), content)


def _decode_path(
    layout: SheetLayout, folder: str, path: str | None
) -> Iterator[pa.RecordBatch]:
    if path is None:
        yield _build_outcome_batch(error=_MISSING_FILE_ERROR)
    else:
        with BufferedReader(
            TaskFileSystem(folder).open(path), _BUFFER_BYTES
        ) as workbook:
            yield from _decode_file(layout, workbook)


def _decode_file(
    layout: SheetLayout, workbook: BinaryIO, content: bytes | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield a file's rows and outcome. Rows are buffered until EOF, spilling to disk if needed."""
    rows = _skip_banner_and_footer(
        layout, iter_sheet_rows(workbook, layout.columns.values())
    )
    chunks = batched(rows, _ROWS_PER_BATCH)
    row_count = 0
    with SpooledTemporaryFile(_BUFFER_BYTES) as buffer:
        with pa.ipc.new_stream(buffer, _DECODED_SCHEMA) as writer:
            while True:
                # Catch read errors only, so a full disk is not reported as a corrupt workbook.
                try:
                    chunk = next(chunks, None)
                except CORRUPT_FILE_ERRORS as error:
                    yield _build_outcome_batch(
                        error=f"unreadable: {error!r}", content=content
                    )
                    return
                if chunk is None:
                    break
                writer.write_batch(_rows_to_batch(chunk))
                row_count += len(chunk)
        buffer.seek(0)
        yield from pa.ipc.open_stream(buffer)
    yield _build_outcome_batch(data_rows=row_count)


def _skip_banner_and_footer(
    layout: SheetLayout, rows: Iterator[SheetRow]
) -> Iterator[SheetRow]:
    """Yield data rows, buffering each until a value appears at least `footer_rows` rows below it."""
    pending_rows: deque[SheetRow] = deque()
    for row in rows:
        if row.number > layout.banner_rows and (
            layout.keep_blank_rows or any(row.texts)
        ):
            pending_rows.append(row)
        if row.is_filled or layout.keep_blank_rows:
            while (
                pending_rows
                and pending_rows[0].number <= row.number - layout.footer_rows
            ):
                yield pending_rows.popleft()


def _rows_to_batch(rows: tuple[SheetRow, ...]) -> pa.RecordBatch:
    row_numbers, texts, are_numbers, _ = zip(*rows)
    null_outcome_columns = [[None] * len(rows)] * len(_OUTCOME_COLUMNS)
    return pa.record_batch(
        [row_numbers, texts, are_numbers, *null_outcome_columns], schema=_DECODED_SCHEMA
    )


def _build_outcome_batch(**fields: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([fields], _DECODED_SCHEMA)
