"""Helpers for running vectorized Python UDFs over a text column in size-bounded chunks."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from rxtally.llm.arrays import chunk_slices

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and the default batch size is 10,000 rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Slice `texts` into consecutive chunks of about `chunk_bytes`, never splitting a text."""
    return chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, chunk_bytes
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` as a struct-returning Arrow UDF. Other columns stay in the JVM."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_chunk_slices(texts, chunk_bytes):
                yield func(texts[chunk])
        release_memory()

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so Spark doesn't inline the UDF into a filter and evaluate it twice.
    return arrow_udf(apply_in_chunks, schema).asNondeterministic()(text)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing any with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    field_names = temp_df.schema[temp_col].dataType.names
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
