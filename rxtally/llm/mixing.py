"""Mix data sources according to target weights, in fixed-length blocks of words.

Each source's documents are concatenated in pseudorandom order into a word stream, which is split
into blocks. Every output shard samples how many of its slots go to each source. A source's n-th
slot across all shards gets the n-th block of a keyed permutation, so no block repeats within an
epoch. Slots and blocks are then joined on the block index.

No step needs a whole source in one partition. Stream offsets are prefix sums over hash buckets,
each shard computes its own slots, and blocks reference document ranges until their words are needed.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from rxtally.llm.arrays import concat_ranges, splitmix64
from rxtally.session import get_shuffle_partitions
from rxtally.storage import reliable_checkpoint

BLOCK_WORDS = 2048
SHARD_BLOCKS = 4096
MAX_SOURCES = 100_000

_WORD = r"[^\x20\x09-\x0D]+"
_SPACE = r"[\x20\x09-\x0D]"
_SLOT_COLUMNS = ("shard", "slot", "source_no", "epoch", "block", "length")

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[float]:
    """Allocate `total` by weight, redistributing any excess over `max_epochs` times a source's size."""
    caps = [Fraction(max_epochs) * size for size in sizes]
    weights = [Fraction(weight) for weight in weights]
    if min(weights, default=0) < 0:
        raise ValueError("Weights must not be negative")
    targets = [0.0] * len(sizes)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        target = min(caps[source], remaining * weights[source] / remaining_weight)
        targets[source] = float(target)
        remaining = remaining - target
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network on the next even bit width, cycle-walking until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(6):
            left, right = (
                right,
                left ^ splitmix64(keys[pending] + (right << 3) + round_no) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class BlockSchedule:
    """Assigns a block to each slot of each shard, given per-source sizes and quotas in words."""

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of slots each source fills."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shards(self) -> int:
        """The number of shards needed to hold all slots."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of slots each source fills before `shard` and within it.

        Bisects the shard range until one shard remains. Each lower half samples its source counts
        from a multinomial and resamples any excess over a source's slots, so the totals are met
        exactly.
        """
        start, end, counts = 0, self.shards, self.draws
        prior_counts = np.zeros_like(counts)
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            drawn = np.zeros_like(counts)
            while n_unfilled := (middle - start) * self.shard_blocks - drawn.sum():
                probabilities = (counts - drawn) / (counts - drawn).sum()
                drawn = np.minimum(
                    drawn + rng.multinomial(n_unfilled, probabilities), counts
                )
            if shard < middle:
                end, counts = middle, drawn
            else:
                start = middle
                counts = counts - drawn
                prior_counts = prior_counts + drawn
        return prior_counts, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return a shard's slot assignments. A source's partial block comes last in each epoch."""
        prior_counts, counts = self.counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        epoch, block = np.divmod(
            concat_ranges(prior_counts, counts), self._blocks(size)
        )
        remaining = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - block * self.block_words
        )
        keys = splitmix64(
            splitmix64((source << 32 | epoch).astype(np.uint64) + 1) + self.seed
        )
        full_blocks = size // self.block_words
        is_full = block < full_blocks
        block[is_full] = permute_indices(
            block[is_full], full_blocks[is_full], keys[is_full]
        )
        slot = np.random.default_rng([self.seed, shard]).permutation(len(source))
        columns = np.full_like(slot, shard), slot, source, epoch, block
        return pa.record_batch(
            [*columns, np.minimum(remaining, self.block_words)], list(_SLOT_COLUMNS)
        )

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)


@dataclass(frozen=True)
class DatasetMix:
    """A sampled mix, available as blocks of words, as documents or as a usage report."""

    docs: DataFrame
    sized: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, and the words `taken`."""
        words_taken = self.pieces.groupBy("document").agg(F.sum("words").alias("taken"))
        return self.sized.join(words_taken, "document", "left").select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            "source",
        )

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot` with the block's `source`, `words` and `doc_ids`."""
        words = regexp_extract_all("row.text", lit(_WORD), 0)
        filled_pieces = _bind_once(
            words, lambda words: transform("pieces", _make_word_filler(words))
        )
        pieces = self._rows_with_pieces().select(
            "row.source", "row.doc_id", inline(filled_pieces)
        )
        sorted_pieces = array_sort(collect_list(struct("at", "doc_id", "words")))
        return pieces.groupBy("shard", "slot", "source").agg(
            flatten(sorted_pieces["words"]).alias("words"),
            sorted_pieces["doc_id"].alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with only the sampled `text`."""
        epoch_rows = self._rows_with_pieces().select(
            "row",
            "pieces",
            "size",
            explode(array_distinct("pieces.epoch")).alias("epoch"),
        )
        epoch_pieces = F.filter("pieces", lambda piece: piece["epoch"] == col("epoch"))
        words_taken = aggregate(
            epoch_pieces["words"], lit(0).cast("long"), lambda acc, x: acc + x
        )
        spaced_words = regexp_extract_all("row.text", lit(f"{_WORD}{_SPACE}*"), 0)
        filled_pieces = _bind_once(
            spaced_words,
            lambda words: transform(epoch_pieces, _make_word_filler(words)),
        )
        sampled_text = rtrim(array_join(flatten(filled_pieces["words"]), ""))
        text = when(words_taken == col("size"), col("row.text")).otherwise(sampled_text)
        return epoch_rows.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _rows_with_pieces(self) -> DataFrame:
        piece = struct("epoch", "first", "words", "shard", "slot", "at")
        pieces_by_doc = self.pieces.groupBy("document").agg(
            array_sort(collect_list(piece)).alias("pieces"), F.max("size").alias("size")
        )
        rows = self.docs.select(_document_struct(), struct("*").alias("row"))
        row_number = F.row_number().over(
            Window.partitionBy("document").orderBy("document")
        )
        return (
            rows.withColumn("copy", row_number)
            .filter("copy = 1")
            .join(pieces_by_doc, "document")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    size_ratio: float = 1.0,
    max_epochs: float = 3,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> DatasetMix:
    """Sample a mix of `docs` (`doc_id`, `source`, `text`) with `size_ratio` times their word count.

    Text is split on ASCII whitespace. `weights` is either a mapping from source to weight (0 if
    absent) or a callable that returns weights for the list of sources in code point order, null
    last. Each source contributes its `compute_capped_targets` allocation to the nearest word, so
    only its last block and its last slot can be partial. The result depends on `seed` and the rows,
    not on their order or partitioning.

    Null is a valid source, and more than `MAX_SOURCES` sources raise `ValueError`. A null or empty
    text has size 0 and is never sampled. A long text spans multiple blocks. Rows are deduplicated on
    all three columns. Empty input yields an empty mix. Other columns appear only in `documents`.
    """
    word_count = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    doc_sizes = reliable_checkpoint(
        docs.select(_document_struct(), "source", word_count.alias("size")).distinct()
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes, source_weights, Fraction(size_ratio) * sum(sizes), max_epochs
    )
    source_columns = {
        "source": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
        "source_size": np.int64(sizes),
        "target": np.float64(targets),
    }
    sources = docs.sparkSession.createDataFrame(pa.table(source_columns))
    doc_sizes = doc_sizes.join(
        broadcast(sources), doc_sizes["source"].eqNullSafe(sources["source"])
    )
    doc_sizes = doc_sizes.drop(sources["source"])
    quotas = np.rint(targets).astype(np.int64)
    schedule = BlockSchedule(np.int64(sizes), quotas, block_words, shard_blocks, seed)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            schedule.slots(shard)
            for batch in batches
            for shard in batch["id"].to_pylist()
        )

    slot_schema = ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
    slots = docs.sparkSession.range(schedule.shards).mapInArrow(
        generate_slots, slot_schema
    )
    # Force a sort-merge join: Spark sizes `slots` from the small shard range and would broadcast it.
    pieces = _pack_blocks(doc_sizes, block_words).join(
        slots.hint("merge"), ["source_no", "block"]
    )
    words_in_slot = least("words", col("length") - col("at"))
    return DatasetMix(
        docs, doc_sizes, pieces.withColumn("words", words_in_slot).filter("words > 0")
    )


def _document_struct() -> Column:
    content_hash = xxhash64(isnull("source"), "source", "text")
    return struct("doc_id", content_hash.alias("content")).alias("document")


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    rows = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first")
    rows.sort(key=lambda row: (row[0] is None, row[0]))
    return [name for name, _ in rows], [size for _, size in rows]


def _pack_blocks(doc_sizes: DataFrame, block_words: int) -> DataFrame:
    """Pack documents into blocks, returning one row per piece of a document in a block.

    A piece is `words` words long, with offset `first` in its document and `at` in its block.
    """
    # Buckets are contiguous rank ranges, so the bucket count does not affect stream order.
    bucket_bits = get_shuffle_partitions(doc_sizes.sparkSession).bit_length() + 4
    ranked = doc_sizes.filter("size > 0").withColumn("rank", xxhash64("document"))
    ranked = ranked.withColumn("bucket", shiftright("rank", 64 - bucket_bits))
    keys = ["source_no", "bucket"]
    bucket_cumsum = F.sum(F.sum("size")).over(
        Window.partitionBy("source_no").orderBy("bucket")
    )
    bucket_offsets = ranked.groupBy(keys).agg(
        (bucket_cumsum - F.sum("size")).alias("before")
    )
    row_cumsum = F.sum("size").over(
        Window.partitionBy(keys).orderBy("rank", "document")
    )
    doc_offsets = ranked.join(bucket_offsets, keys).withColumn(
        "end", col("before") + row_cumsum
    )
    blocks = expr(
        f"sequence((end - size) div {block_words}, (end - 1) div {block_words})"
    )
    doc_start = col("end") - col("size")
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", explode(blocks)).select(
        "source_no",
        "block",
        "document",
        "size",
        (piece_start - doc_start).alias("first"),
        (piece_start - block_start).alias("at"),
        (least("end", block_start + block_words) - piece_start).alias("words"),
    )


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return `function(value)`, evaluating `value` once even inside a higher-order function."""
    return transform(array(value), function)[0]


def _make_word_filler(words: Column) -> Callable[[Column], Column]:
    def fill_words(piece: Column) -> Column:
        start = piece["first"].cast("int")
        count = piece["words"].cast("int")
        return piece.withField("words", F.slice(words, start + 1, count))

    return fill_words
