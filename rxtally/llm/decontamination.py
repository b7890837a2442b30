"""Detect and remove benchmark contamination in training text, using an FM-index per shard.

Each task splits its documents into shards and indexes the words of one shard at a time. Every
benchmark window (word n-gram) is searched in that index, so the corpus is read once and never
shuffled, and a passage shared by a million documents costs no more per document than a rare one.
Words are compared by value rather than by hash, so the result is exact.

The benchmark is tokenized once. Adjacent windows share a *core* of a few words, which is searched
first as a prefilter: if a shard does not contain the core, all of those windows can be skipped.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    concat_ws,
    isnotnull,
    length,
    lit,
    octet_length,
    substr,
    when,
    zip_with,
)

from rxtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    group_values_by_row,
    concat_ranges,
)
from rxtally.llm.columns import map_texts, text_chunk_slices, with_struct_fields
from rxtally.llm.fm_index import FMIndex
from rxtally.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from rxtally.sinks.files import TaskFileSystem
from rxtally.storage import resolve_output_folder, qualify_path

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BROADCAST_BYTES = 32 << 20

_CONTAMINATION_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<start: bigint, end: bigint>>"
)
_BLOCK_SCHEMA = "item_ids array<string>, vocabulary array<binary>, codes array<int>, bounds array<bigint>"
_END_OF_SHARD, _END_OF_TEXT, _FIRST_WORD = range(3)
_CORE_WORDS = 4
_BLOCKS_PER_FILE = 16

BlockReader = Callable[[], Iterable[pa.RecordBatch]]


class _BenchmarkBlock(NamedTuple):
    """Dictionary-encoded items: `codes` index into `vocabulary`, with item offsets in `bounds`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    codes: pa.Array
    bounds: pa.Array


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate where each `text` matches a window of a `benchmark` item (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is `window_words` consecutive words of an item, or all words of a shorter item. Adds:

    - `n_words`, the word count, and `n_hit`, the number of words covered by a matching window;
    - `item_ids`, the sorted, distinct ids of the matching items, as strings;
    - `spans`, the code point ranges to remove, with overlapping or adjacent matches merged.

    A benchmark of up to `broadcast_bytes` is serialized with the tasks. A larger one is written to
    the shared folder, from which tasks stream it block by block. It is scanned once per shard, so
    raising `shard_bytes`, up to the batch size, then saves time at the cost of memory.

    Rows are processed independently, so duplicate rows get identical results. Null and empty texts
    have no words, in both inputs. A text longer than `shard_bytes` is indexed without splitting.
    An item with a null id still produces matches but is omitted from `item_ids`. Other columns are
    preserved unless their names collide with the added columns.
    """
    return with_struct_fields(
        docs,
        _build_contamination_column(
            benchmark, window_words, shard_bytes, broadcast_bytes
        ),
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, unchanged."""
    return docs.filter(_build_contamination_column(benchmark, **options)["n_hit"] == 0)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run `find_contamination` and add `clean_text`: `text` without its spans, or null if null."""
    annotated_df = find_contamination(docs, benchmark, **options)
    return annotated_df.withColumn(
        "clean_text", _remove_spans(col("text"), col("spans"))
    )


def _build_contamination_column(
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Column:
    search_fn = partial(
        _search_shard, _make_block_reader(benchmark, broadcast_bytes), window_words
    )
    return map_texts(search_fn, "text", _CONTAMINATION_SCHEMA, shard_bytes)


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(text).cast("long"))
    clean_segments = zip_with(
        starts, ends, lambda start, end: substr(text, start + 1, end - start)
    )
    return when(text.isNotNull(), array_join(clean_segments, ""))


def _make_block_reader(benchmark: DataFrame, broadcast_bytes: int) -> BlockReader:
    items_df = benchmark.select(col("item_id").cast("string"), "text").filter(
        isnotnull("text")
    )
    row_bytes = octet_length(concat_ws("", "item_id", "text")) + 8
    if (items_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return partial(
            iter,
            list(
                _encode_benchmark_blocks(
                    items_df.toArrow().combine_chunks().to_batches()
                )
            ),
        )
    folder = resolve_output_folder(items_df.sparkSession, None, "benchmark")
    writer = items_df.mapInArrow(_encode_benchmark_blocks, _BLOCK_SCHEMA).write
    writer.option("maxRecordsPerFile", _BLOCKS_PER_FILE).parquet(folder)
    return partial(_read_blocks, qualify_path(items_df.sparkSession, folder))


def _encode_benchmark_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and dictionary-encode benchmark items, yielding one `_BLOCK_SCHEMA` row per chunk."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            words = TokenizedTexts(batch["text"][chunk], NOT_ALPHANUMERIC)
            encoded = words.spellings().cast(pa.binary()).dictionary_encode()
            fields = (
                batch["item_id"][chunk],
                encoded.dictionary,
                encoded.indices,
                words.bounds,
            )
            row = [
                to_list_array(values, np.array([0, len(values)])) for values in fields
            ]
            yield pa.record_batch(row, _BenchmarkBlock._fields)


def _read_blocks(location: str) -> Iterator[pa.RecordBatch]:
    folder = TaskFileSystem(location)
    for name in folder.names(recursive=False):
        if name.endswith(".parquet"):
            with pq.ParquetFile(
                f"{folder.path}/{name}", filesystem=folder.filesystem
            ) as parquet_file:
                yield from parquet_file.iter_batches(batch_size=1)


class _ShardIndex:
    """FM-index over a shard of texts. A sentinel ends each text, so matches never cross texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        self.owners = self.words.owners()
        encoded = self.words.spellings().dictionary_encode()
        self._vocabulary = encoded.dictionary
        symbols = encoded.indices.to_numpy() + _FIRST_WORD
        symbols = np.insert(symbols, self.words.bounds[1:], _END_OF_TEXT)
        self._markers = self.words.bounds[1:] + np.arange(len(texts))
        self._index = FMIndex(np.insert(symbols, len(symbols), _END_OF_SHARD))

    def find(
        self, block: _BenchmarkBlock, window_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's start word index and length, and the matching (text, item) pairs."""
        vocab_indices = pc.index_in(
            block.vocabulary.cast(pa.large_binary()), value_set=self._vocabulary
        )
        symbols = (
            pc.add(vocab_indices, _FIRST_WORD)
            .fill_null(-1)
            .take(block.codes)
            .to_numpy()
        )
        item_indices, group_starts, n_windows, window_lengths = _window_groups(
            block.bounds.to_numpy(), window_words
        )
        _, core_counts = self._index.search(
            symbols, group_starts + n_windows - 1, window_lengths - n_windows + 1
        )
        n_windows[core_counts == 0] = 0
        item_indices = item_indices.repeat(n_windows)
        starts = concat_ranges(group_starts, n_windows)
        lengths = window_lengths.repeat(n_windows)
        rows, counts = self._index.search(symbols, starts, lengths)
        # Deduplicate so that a phrase shared by several windows is located only once.
        matches = np.column_stack([rows, counts, lengths])[counts > 0]
        phrases, match_to_phrase = np.unique(matches, axis=0, return_inverse=True)
        positions = self._index.locate(phrases[:, 0], phrases[:, 1])
        match_starts = positions - np.searchsorted(self._markers, positions)
        phrase_indices = np.repeat(np.arange(len(phrases)), phrases[:, 1])
        phrase_text_pairs = np.unique(
            np.column_stack([phrase_indices, self.owners[match_starts]]), axis=0
        )
        phrase_item_pairs = np.unique(
            np.column_stack([match_to_phrase, item_indices[counts > 0]]), axis=0
        )
        return (
            match_starts,
            phrases[phrase_indices, 2],
            _join_sorted_pairs(phrase_text_pairs, phrase_item_pairs),
        )


def _window_groups(offsets: np.ndarray, window_words: int) -> tuple[np.ndarray, ...]:
    """Group windows by shared core; return each group's item, start, window count and window length."""
    item_lengths = np.diff(offsets)
    stride = max(window_words - _CORE_WORDS + 1, 1)
    n_windows = np.maximum(item_lengths - window_words + 1, item_lengths > 0)
    n_groups = -(-n_windows // stride)
    item_indices = np.repeat(np.arange(len(item_lengths)), n_groups)
    group_offsets = concat_ranges(np.zeros_like(n_groups), n_groups) * stride
    group_sizes = np.minimum(n_windows[item_indices] - group_offsets, stride)
    return (
        item_indices,
        offsets[item_indices] + group_offsets,
        group_sizes,
        np.minimum(item_lengths, window_words)[item_indices],
    )


def _join_sorted_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner join two sorted (key, value) tables on the key and return the distinct value pairs."""
    starts, ends = (
        np.searchsorted(right[:, 0], left[:, 0], side) for side in ("left", "right")
    )
    pairs = (
        np.repeat(left[:, 1], ends - starts),
        right[concat_ranges(starts, ends - starts), 1],
    )
    return np.unique(np.column_stack(pairs), axis=0)


def _search_shard(
    read_blocks: BlockReader, window_words: int, texts: pa.Array
) -> pa.StructArray:
    shard = _ShardIndex(texts)
    is_hit = np.zeros(len(shard.words), bool)
    item_ids = [set() for _ in range(len(texts))]
    for batch in read_blocks():
        for row in zip(*batch.columns):
            block = _BenchmarkBlock(*(cell.values for cell in row))
            match_starts, lengths, pairs = shard.find(block, window_words)
            is_hit[concat_ranges(match_starts, lengths)] = True
            matched_ids = block.item_ids.take(pairs[:, 1]).to_pylist()
            for text_index, item_id in zip(pairs[:, 0].tolist(), matched_ids):
                item_ids[text_index].add(item_id)
    word_starts, word_ends = shard.words.runs(is_hit)
    char_starts, char_ends = shard.words.character_spans(word_starts, word_ends)
    return to_struct_array(
        n_words=shard.words.counts(),
        n_hit=np.bincount(shard.owners[is_hit], minlength=len(texts)),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        spans=group_values_by_row(
            to_struct_array(start=char_starts, end=char_ends),
            shard.owners[word_starts],
            len(texts),
        ),
    )
