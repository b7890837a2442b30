"""Read and write a corpus as shards of range-coded token ids, sorted by `doc_id`.

A published version contains `shard-<number>.tokens` files and a Parquet table, `manifest`, which
lists each file with its global token offset. A file consists of the magic bytes `RXTOKENS2`
followed by frames of a few megabytes. Each frame has an index, which stores a (doc_id is null,
doc_id, token count) triple per document as zlib-compressed 64-bit integers, followed by the token
ids as `range_coder` blocks. Every index and block has a 32-bit length prefix. All integers are
little-endian.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, substring

from rxtally.llm.arrays import to_list_array, lengths_to_offsets
from rxtally.llm.columns import (
    limit_arrow_batch_size,
    release_memory,
    text_chunk_slices,
)
from rxtally.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from rxtally.llm.tokenizing import TextEncoder
from rxtally.sinks.files import TaskFileSystem
from rxtally.sinks.versions import Versions
from rxtally.storage import qualify_path

SHARD_BYTES = 128 << 20
FRAME_BYTES = 5 << 20

_MAGIC = b"RXTOKENS2"
_SHARD_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
    frame_bytes: int = FRAME_BYTES,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and publish the token ids to `folder`.

    Documents are range-partitioned by `doc_id` into shards of about `shard_bytes` of text. Each
    shard is written by one task, frame by frame, and its file becomes visible only once complete.
    Returns the manifest.

    Null or empty text is stored as just `end_id`. Long texts are never truncated and may span
    several blocks. Rows with a duplicate `doc_id` are all stored, ordered by text; null ids sort
    first. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    input_df = docs.select(col("doc_id").cast("long"), "text")
    total_bytes = input_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_cores = spark.sparkContext.defaultParallelism
    # Round up to a multiple of the core count to keep every core busy, but cap the shard count so
    # that shards average at least half a frame.
    num_shards = (
        min(
            -(-total_bytes // (shard_bytes * num_cores)) * num_cores,
            2 * total_bytes // frame_bytes,
        )
        or 1
    )
    # Partitioning on a text prefix lets Spark split a skewed doc_id without sampling full texts.
    partitioned_df = input_df.repartitionByRange(
        num_shards, "doc_id", substring("text", 1, 32)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    with Versions(spark, folder).publish() as version_path:
        write_partition = partial(
            _write_shard,
            qualify_path(spark, version_path),
            definition,
            end_id,
            frame_bytes,
        )
        # The unpartitioned window is safe because there is only one row per task.
        token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
        manifest = sorted_df.mapInArrow(write_partition, _SHARD_SCHEMA).withColumn(
            "start", token_offset
        )
        manifest.write.parquet(f"{version_path}/manifest")
    return _read_manifest(spark, version_path)


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the latest version published in `folder` as `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's global token offset. `ids` is an array or, if `packed` is set, a
    binary value of little-endian unsigned 32-bit integers. A corrupt or truncated file raises
    `CorruptBlockError`.
    """
    version_path = Versions(spark, folder).current()
    if version_path is None:
        raise FileNotFoundError(f"No token files are published in {folder}")
    manifest = _read_manifest(spark, version_path)
    num_partitions = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    ids_type = "binary" if packed else "array<bigint>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    partitioned_manifest = manifest.repartitionById(
        num_partitions, col("shard").cast("int")
    )
    return partitioned_manifest.mapInArrow(
        partial(_read_shards, qualify_path(spark, version_path), packed), schema
    )


def _read_manifest(spark: SparkSession, version_path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, start bigint").parquet(
        f"{version_path}/manifest"
    )


def _write_shard(
    folder: str,
    definition: str,
    end_id: int,
    frame_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frames = (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in text_chunk_slices(batch["text"], frame_bytes)
    )
    first_frame = next(frames, None)
    if first_frame is None:
        return
    shard_id = TaskContext.get().partitionId()
    entry = {
        "shard": shard_id,
        "file": f"shard-{shard_id:07d}.tokens",
        "n_documents": 0,
        "n_tokens": 0,
    }

    def write_frames(stream: BinaryIO) -> None:
        encoder = TextEncoder(definition)
        stream.write(_MAGIC)
        for frame in chain([first_frame], frames):
            ids, offsets = encoder.encode(frame["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            for record in _encode_frame_records(
                frame["doc_id"], np.diff(offsets) + 1, ids
            ):
                stream.write(len(record).to_bytes(4, "little") + record)
            entry["n_documents"] += len(frame)
            entry["n_tokens"] += len(ids)

    TaskFileSystem(folder).put(entry["file"], write_frames)
    release_memory()
    yield pa.RecordBatch.from_pylist([entry])


def _encode_frame_records(
    doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray
) -> Iterator[bytes]:
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    yield zlib.compress(
        np.column_stack([is_null, doc_ids.fill_null(0), counts]).astype("<i8"), 1
    )
    yield from map(encode_block, np.array_split(ids, -(-len(ids) // MAX_BLOCK_IDS)))


def _read_shards(
    location: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_fs = TaskFileSystem(location)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["start"]
        with task_fs.filesystem.open_input_stream(
            f"{task_fs.path}/{entry['file']}"
        ) as stream:
            for doc_ids, counts, ids in _read_frames(stream):
                offsets = lengths_to_offsets(counts)
                columns = [
                    doc_ids,
                    start + offsets[:-1],
                    counts,
                    _split_ids_by_document(ids, offsets, packed),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                start += len(ids)
        if start - entry["start"] != entry["n_tokens"]:
            raise CorruptBlockError(
                f"{entry['file']} does not hold the ids that the manifest lists"
            )
    release_memory()


def _read_frames(stream: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise CorruptBlockError("This is not a token file")
    while index := _read_record(stream):
        try:
            is_null, doc_ids, counts = (
                np.frombuffer(zlib.decompress(index), "<i8").reshape(-1, 3).T
            )
        except zlib.error as error:
            raise CorruptBlockError("An index does not match its checksum") from error
        blocks = [
            decode_block(_read_record(stream))
            for _ in range(0, counts.sum(), MAX_BLOCK_IDS)
        ]
        yield pa.array(doc_ids, mask=is_null == 1), counts, np.concatenate(blocks)


def _read_record(stream: BinaryIO) -> bytes:
    return stream.read(int.from_bytes(stream.read(4), "little"))


def _split_ids_by_document(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> pa.Array:
    if not packed:
        return to_list_array(ids.astype(np.int64), offsets)
    buffers = [None, pa.array(offsets * 4, pa.int32()).buffers()[1], pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
