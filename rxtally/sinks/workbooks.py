"""Write DataFrames as Excel workbooks.

Spark renders the rows as XML and computes column widths. Each task spills its runs of consecutive
lines as chunks to a scratch folder; one task per file then streams that file's chunks, in order,
into a zip archive. Only chunk metadata is shuffled and sorted, so no task holds a whole sheet in
memory. A table that exceeds the sheet row limit is split across multiple files.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from string import ascii_uppercase
from typing import BinaryIO
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    format_string,
    isnotnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, StructField, StructType

from rxtally.functions.dates import SERIAL_EPOCH
from rxtally.functions.layout import file_safe, autofit_column_width
from rxtally.operators.frames import single_row_df, union_all
from rxtally.operators.ordering import with_row_number
from rxtally.sinks.files import TaskFileSystem
from rxtally.sinks.tables import overwrite_table
from rxtally.sinks.xlsx import DATE_STYLE, write_workbook
from rxtally.storage import (
    reliable_checkpoint,
    create_folder,
    qualify_path,
    scratch_folder,
)

# A sheet has 1,048,576 rows, and the first holds the headers.
ROWS_PER_SHEET = 1_048_575

# The output subfolder that holds the workbook files.
WORKBOOKS_DIR = "workbooks"

# The maximum column width that spreadsheet applications accept.
_MAX_COLUMN_WIDTH = 255

# Limits for estimating a sheet's XML size: markup overhead per cell, worst-case size of an escaped
# byte, and the threshold above which ZIP64 is required.
_CELL_MARKUP_BYTES = 80
_ESCAPE_BYTES = 7
_PLAIN_ZIP_BYTES = 2_000_000_000


def column_letters(index: int) -> str:
    """Convert a zero-based column index to letters: A for 0, Z for 25, AA for 26."""
    quotient, remainder = divmod(index, 26)
    return (column_letters(quotient - 1) if quotient else "") + ascii_uppercase[
        remainder
    ]


def write_as_workbook(
    df: DataFrame,
    folder: str,
    title: str,
    order_by: Sequence[str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `df` as `<title>.xlsx`. By default, sort by all columns and use their names as headers."""
    numbered_df = with_row_number(
        df, [], order_by or df.columns, "position_in_workbook"
    )
    headers = headers or {name: name for name in df.columns}
    # Alias the input columns so they cannot collide with the layout's `title` or `position`.
    columns_by_alias = {f"cell_{index}": name for index, name in enumerate(headers)}
    safe_title = file_safe(lit(title)).alias("title")
    table_df = numbered_df.select(
        safe_title,
        col("position_in_workbook").alias("position"),
        *(col(name).alias(alias) for alias, name in columns_by_alias.items()),
    )
    titles_df = single_row_df(df.sparkSession, safe_title)
    sheets_df = render_sheets(
        table_df,
        titles_df,
        {alias: headers[name] for alias, name in columns_by_alias.items()},
    )
    return save_workbooks(sheets_df, folder)


def render_sheets(
    df: DataFrame,
    titles_df: DataFrame,
    headers: Mapping[str, str],
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Render rows as sheet XML for `save_workbooks`. Sheets of different reports can be unioned.

    `df` has a file-safe `title`, a 1-based `position` per title, and the columns in `headers`.
    Every `title` in `titles_df` gets a workbook, even if it has no rows.
    """
    row_index = col("position") - 1
    paginated_df = df.withColumns(
        {
            "part": floor(row_index / rows_per_sheet) + 1,
            "line": row_index % rows_per_sheet + 2,
        }
    )
    body_df = paginated_df.select(
        "title", "part", "line", _render_row(df.select(*headers).schema).alias("xml")
    )
    return union_all(
        _render_headers(
            union_all(paginated_df, titles_df.withColumn("part", lit(1))), headers
        ),
        body_df,
    )


def save_workbooks(sheets_df: DataFrame, folder: str) -> DataFrame:
    """Write rendered sheets to `<folder>/workbooks` and their metadata to `<folder>/index`.

    Returns the index: each `file` with its `title`, 1-based `part`, `row_count` and column
    `widths`. Input order does not affect the output, but each break in line order creates another
    chunk, so large tables should keep the order produced by `with_row_number`.
    """
    spark = sheets_df.sparkSession
    with scratch_folder(spark) as scratch_dir:
        chunks_dir = qualify_path(spark, scratch_dir)
        sorted_chunks_df = _partition_by_file(
            _spill_to_chunks(sheets_df, chunks_dir)
        ).sortWithinPartitions("line")
        assemble_fn = partial(
            _assemble_workbook,
            chunks_dir,
            create_folder(spark, f"{folder}/{WORKBOOKS_DIR}"),
        )
        written_df = sorted_chunks_df.mapInArrow(assemble_fn, sorted_chunks_df.schema)
        index_df = written_df.select("file", "title", "part", "row_count", "widths")
        return overwrite_table(index_df, folder, "index")


def _render_headers(paginated_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Build line 1 of each file: the column width and header XML, plus its index metadata."""
    widths = array(
        *(autofit_column_width(col(name), header) for name, header in headers.items())
    )
    text_bytes = octet_length(
        concat_ws("", *(col(name).cast("string") for name in headers))
    )
    max_xml_bytes = F.sum(
        text_bytes * _ESCAPE_BYTES + len(headers) * _CELL_MARKUP_BYTES
    )
    file_stats_df = paginated_df.groupBy("title", "part").agg(
        count("position").alias("row_count"),
        widths.alias("widths"),
        (max_xml_bytes > _PLAIN_ZIP_BYTES).alias("is_huge"),
    )
    col_template = '<col min="%1$d" max="%1$d" width="%2$d" customWidth="1"/>'
    col_elements = transform(
        "widths",
        lambda width, i: format_string(
            col_template, i + 1, least(width, lit(_MAX_COLUMN_WIDTH))
        ),
    )
    header_cells = "".join(
        f'<c r="{column_letters(index)}1" t="inlineStr"><is><t>{escape(header)}</t></is></c>'
        for index, header in enumerate(headers.values())
    )
    header_row_xml = lit(f'</cols><sheetData><row r="1">{header_cells}</row>')
    suffix = when(col("part") > 1, concat(lit("~"), "part"))
    return file_stats_df.withColumns(
        {
            "file": concat_ws("", "title", suffix, lit(".xlsx")),
            "line": lit(1),
            "xml": concat(lit("<cols>"), array_join(col_elements, ""), header_row_xml),
        }
    )


def _render_row(schema: StructType) -> Column:
    """Render a row as XML. A null value makes its cell expression null, which omits the cell."""
    cell_exprs = (
        f"""'<c r="{column_letters(index)}' || line || {_cell_body_sql(field)} || '</c>'"""
        for index, field in enumerate(schema)
    )
    return expr(
        f"""concat_ws('', '<row r="' || line || '">', {", ".join(cell_exprs)}, '</row>')"""
    )


def _cell_body_sql(field: StructField) -> str:
    """Build the SQL for a cell body. Inline strings keep leading zeros and are never formulas."""
    value = f"`{field.name}`"
    if isinstance(field.dataType, DateType):
        return f"""'" s="{DATE_STYLE}"><v>' || datediff({value}, DATE '{SERIAL_EPOCH}') || '</v>'"""
    if isinstance(field.dataType, NumericType):
        return f"""'"><v>' || if(abs(double({value})) < double('inf'), {value}, NULL) || '</v>'"""
    text = f"string({value})"
    for character in "&<>":
        text = f"replace({text}, '{character}', '{escape(character)}')"
    return f"""'" t="inlineStr"><is><t>' || {text} || '</t></is>'"""


def _spill_to_chunks(sheets_df: DataFrame, folder: str) -> DataFrame:
    """Spill the XML to `folder`. Return each run's first row, with the chunk name in `piece`."""
    # Adjacent rows share this key if and only if they are consecutive lines of the same file.
    run_key = concat_ws(
        "/", "title", "part", col("line") - monotonically_increasing_id()
    )
    schema = StructType(
        [*sheets_df.drop("xml").schema, StructField("piece", StringType())]
    )
    chunks_df = sheets_df.withColumn("run", run_key).mapInArrow(
        partial(_save_chunks, folder), schema
    )
    return reliable_checkpoint(chunks_df)


def _save_chunks(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(folder)
    for _, run_batches in groupby(
        _split_batches_by_run(batches), lambda batch: batch["run"][0].as_py()
    ):
        first_batch, chunk_name = next(run_batches), uuid.uuid4().hex
        xml_batches = (
            batch.select(["xml"]) for batch in chain([first_batch], run_batches)
        )
        fs.put(
            chunk_name,
            partial(_write_chunk, xml_batches, first_batch.select(["xml"]).schema),
        )
        yield first_batch.drop_columns(["xml", "run"]).take([0]).append_column(
            "piece", pa.array([chunk_name])
        )


def _split_batches_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_ends = pc.run_end_encode(batch["run"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))


def _write_chunk(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, stream: BinaryIO
) -> None:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(stream, schema, options=options) as writer:
        for batch in batches:
            writer.write_batch(batch)


def _read_chunks(folder: str, chunk_names: Iterable[str]) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(folder)
    for name in chunk_names:
        with fs.open(name) as chunk_file:
            yield from pa.ipc.open_stream(chunk_file)


def _partition_by_file(chunks_df: DataFrame) -> DataFrame:
    """Repartition to one partition per file. Spark never coalesces partitions assigned by ID."""
    # Safe to collect: one row per report and department, regardless of how many files each has.
    file_counts = dict(
        chunks_df.filter(isnotnull("file")).groupBy("title").count().collect()
    )
    if not file_counts:
        return chunks_df
    offsets = list(accumulate(file_counts.values(), initial=0))
    first_partition_id = map_from_arrays(lit(list(file_counts)), lit(offsets[:-1]))[
        col("title")
    ]
    return chunks_df.repartitionById(
        offsets[-1], (first_partition_id + col("part") - 1).cast("int")
    )


def _assemble_workbook(
    pieces: str, folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's chunks into one workbook, then yield its metadata row."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    chunk_names = (
        name
        for batch in chain([first_batch], batches)
        for name in batch["piece"].to_pylist()
    )
    fragments = (
        _concat_to_bytes(batch["xml"]) for batch in _read_chunks(pieces, chunk_names)
    )
    write_fn = partial(write_workbook, fragments, first_batch["is_huge"][0].as_py())
    TaskFileSystem(folder).put(first_batch["file"][0].as_py(), write_fn)
    yield first_batch.take([0])


def _concat_to_bytes(strings: pa.Array) -> bytes:
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings)
    return (
        pc.binary_join(list_array, pa.scalar("", strings.type))[0]
        .as_buffer()
        .to_pybytes()
    )
