"""Landing folders, where downloaded workbooks are staged for ingestion.

A downloader puts the workbooks under `files/` and records them in the Parquet table
`download_log`: `file`, the path relative to `files/`; `file_id`, the download order; and the
export's owner. A manually populated folder needs no log. Its files are read in path order, and
registers are expected at `<department>/<unit>.xlsx` or `<department>/<unit>/<any name>`, with
characters that are invalid in a path percent-encoded.

Only paths are distributed across tasks. Each file is opened by the task that decodes it, so
workbook content is never shuffled, and files that Spark's own listing treats as hidden, such as
`_copy.xlsx`, are still read.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    format_string,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from rxtally.operators.frames import single_row_df
from rxtally.operators.ordering import with_row_number
from rxtally.sinks.files import TaskFileSystem
from rxtally.sinks.tables import overwrite_table
from rxtally.storage import create_folder, exists, qualify_path, scratch_folder

_FILES_DIR = "files"
_DOWNLOAD_LOG_DIR = "download_log"
_NUM_SHARDS = 32
_FILES_PER_TASK = 200
_FILES_PER_BATCH = 8


def read_landing(
    spark: SparkSession, folder: str, sub_folders: bool = True
) -> DataFrame:
    """Return one row per download, with its metadata and `content` (null if missing or empty).

    If `sub_folders` is False, only the top-level files of a manually populated folder are read.
    """
    if exists(spark, f"{folder}/{_DOWNLOAD_LOG_DIR}") and exists(
        spark, f"{folder}/{_FILES_DIR}"
    ):
        return _with_content(
            spark.read.parquet(f"{folder}/{_DOWNLOAD_LOG_DIR}"),
            f"{folder}/{_FILES_DIR}",
        )
    return _with_content(_build_log_from_paths(spark, folder, sub_folders), folder)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each non-empty file's `content`, with its relative path as `file`."""
    relative_path = substr("path", lit(len(qualify_path(spark, folder)) + 2))
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder).select(relative_path.alias("file"), "content")


@contextmanager
def restored_landing(archive: DataFrame) -> Iterator[str]:
    """Restore archived downloads to a temporary landing folder, to replay a nightly load."""
    shard = pmod(xxhash64("file_id"), lit(_NUM_SHARDS))
    files_df = archive.withColumn(
        "file", format_string("%02d/%d.xlsx", shard, "file_id")
    )
    with scratch_folder(archive.sparkSession) as folder:
        overwrite_table(
            extract_files(files_df, f"{folder}/{_FILES_DIR}"), folder, _DOWNLOAD_LOG_DIR
        )
        yield folder


def extract_files(files_df: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's `content` to its `file`, and return the rows without `content`."""
    write_fn = partial(
        _write_file_batches, create_folder(files_df.sparkSession, folder)
    )
    return files_df.mapInArrow(write_fn, files_df.drop("content").schema)


def _write_file_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(folder)
    for batch in batches:
        for name, content in zip(batch["file"], batch["content"]):
            fs.put(
                name.as_py(),
                lambda stream, data=content.as_buffer(): stream.write(data),
            )
        yield batch.drop_columns("content")


def _with_content(log_df: DataFrame, folder: str) -> DataFrame:
    spark = log_df.sparkSession
    num_files = log_df.count()
    num_partitions = max(
        min(num_files, spark.sparkContext.defaultParallelism),
        num_files // _FILES_PER_TASK,
        1,
    )
    schema = StructType([*log_df.schema, StructField("content", BinaryType())])
    repartitioned_df = log_df.repartition(num_partitions, "file")
    return repartitioned_df.mapInArrow(
        partial(_read_file_batches, qualify_path(spark, folder)), schema
    )


def _read_file_batches(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs = TaskFileSystem(folder)
    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            entries = batch.slice(start, _FILES_PER_BATCH)
            contents = [fs.get(name) or None for name in entries["file"].to_pylist()]
            yield entries.append_column("content", pa.array(contents, pa.binary()))


def _build_log_from_paths(
    spark: SparkSession, folder: str, sub_folders: bool
) -> DataFrame:
    """Build a download log from a file listing, for folders that have no log."""
    qualified_path = qualify_path(spark, folder)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = TaskFileSystem(qualified_path).names(sub_folders)
        yield pa.record_batch({"file": pa.array(names, pa.string())})

    paths_df = single_row_df(spark, lit(0)).mapInArrow(list_files, "file string")
    files_df = with_row_number(paths_df, [], ["file"], "file_id")
    path_segments = transform(
        split(regexp_replace("file", r"(?i)\.xlsx$", ""), "/"), _percent_decode
    )
    owner_segments = when(size(path_segments) > 1, path_segments)
    return files_df.select(
        "file_id",
        "file",
        owner_segments[0].alias("department"),
        owner_segments[1].alias("unit"),
    )


def _percent_decode(step: Column) -> Column:
    """Percent-decode a path segment, preserving `+` and any `%` that does not start an escape."""
    escaped = regexp_replace(step, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
