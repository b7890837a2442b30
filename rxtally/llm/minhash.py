"""Detect near-duplicate documents with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated.
2. Each document is indexed under every (coordinate, value) pair of its signature. Similar documents
   collide on at least `least_collisions` of these, so they share a posting in their *prefix*: their
   postings sorted rarest first, excluding the last `least_collisions - 1`. Postings from common
   passages fall outside most prefixes, and documents with too few shared postings are pruned.
3. Posting lists with the same minimum document id are merged into a *canopy*. A task processes a
   canopy by counting collisions between documents with overlapping prefixes, skipping pairs that
   are already connected, and verifying the rest on their full shingle sets. It returns a spanning
   forest rather than all pairs.
4. A canopy too large for one task is hash-partitioned, and its most typical document, the *anchor*,
   is replicated to every partition. Only documents left unconnected to the anchor (`is_stray`) are
   then compared with the other partitions. A group of near duplicates therefore takes time linear
   in its size, and no link is lost.

See Sarawagi and Kirpal, "Efficient Set Joins on Similarity Predicates", 2004.
"""

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rxtally.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    concat_ranges,
    reduce_rows,
)
from rxtally.llm.columns import map_texts, with_struct_fields
from rxtally.llm.shingles import SHINGLE_WORDS, ShingleSets
from rxtally.llm.tiles import TILE_KEYS, assign_probe_tiles
from rxtally.llm.words import WHITE_SPACE, TokenizedTexts
from rxtally.operators.components import find_connected_components
from rxtally.operators.frames import broadcast_if_small
from rxtally.sinks.tables import overwrite_table
from rxtally.storage import reliable_checkpoint, scratch_folder

TILE_DOCUMENTS = 1000
TILE_SHINGLES = 400_000

_SKETCH_SCHEMA = "n_shingles bigint, digest struct<high: bigint, low: bigint>, signature array<bigint>"
_FOREST_SCHEMA = "canopy bigint, doc_id bigint, root bigint, is_stray boolean"
# Sized so that a chunk's shingles stay in the CPU cache while they are permuted.
_SKETCH_BYTES = 1 << 19


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingles have Jaccard similarity >= `threshold`.

    The signatures miss a pair exactly at the threshold with a probability of at most `miss_rate`.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    coordinates: int = 64
    miss_rate: float = 1e-5

    @property
    def least_collisions(self) -> int:
        """The minimum number of coordinates on which two signatures must agree."""
        n, p = self.coordinates, self.threshold
        binomial_pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        min_collisions = sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))
        if not min_collisions:
            raise ValueError("This threshold and miss rate need more coordinates")
        return min_collisions

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle sets for a batch of texts."""
        return ShingleSets(TokenizedTexts(texts, WHITE_SPACE), self.shingle_words)

    def reached_by(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether `intersection / union` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * ratio.denominator >= union * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Group `docs` (integer `doc_id`, `text`) into connected components of near duplicates.

    Text is split on ASCII whitespace, with A to Z lowercased. Returns one row per input row:
    `doc_id`, `n_shingles`, `component_id` (the group's minimum id) and `kept` (whether that is the
    row's own id).

    A text shorter than a shingle counts as one shingle. Rows with no words (including null text) or
    a null id match nothing and are kept. Rows that share a `doc_id` are treated as one document,
    which is linked if any of their texts is. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketch = map_texts(
        lambda batch: _compute_sketches(similarity, batch),
        "text",
        _SKETCH_SCHEMA,
        _SKETCH_BYTES,
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        sketches = overwrite_table(
            with_struct_fields(texts, sketch).drop("text"), scratch_dir, "sketches"
        )
        can_link = (col("n_shingles") > 0) & isnotnull("doc_id")
        deduplicated = sketches.filter(can_link).groupBy("digest", "n_shingles")
        deduplicated = deduplicated.agg(
            F.min("doc_id").alias("doc_id"), first("signature").alias("signature")
        )
        distinct_sketches = overwrite_table(deduplicated, scratch_dir, "distinct")
        members = overwrite_table(
            _assign_canopies(distinct_sketches, similarity, scratch_dir),
            scratch_dir,
            "members",
        )
        links = _find_verified_links(
            members, texts, similarity, tile_documents, scratch_dir
        )
        representatives = distinct_sketches.select(
            "digest", col("doc_id").alias("root")
        )
        exact_links = (
            sketches.filter(can_link)
            .join(representatives, "digest")
            .select("doc_id", "root")
        )
        roots = find_connected_components(links.union(exact_links)).toDF(
            "doc_id", "root"
        )
        return reliable_checkpoint(
            sketches.join(roots, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                coalesce("root", "doc_id").alias("component_id"),
                isnull("root").alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return, unchanged, the rows whose `doc_id` is marked `kept` by `find_near_duplicate_groups`."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return rows.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        "row.*"
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    sets = similarity.sets(texts)
    high, low = sets.digests().view(np.int64).T
    signatures = sets.signatures(similarity.coordinates).view(np.int64)
    signature = to_list_array(
        signatures.ravel(), np.arange(len(texts) + 1) * similarity.coordinates
    )
    digest = to_struct_array(high=high, low=low)
    return to_struct_array(n_shingles=sets.sizes, digest=digest, signature=signature)


def _assign_canopies(
    sketches: DataFrame, similarity: SimilarityConfig, scratch_dir: str
) -> DataFrame:
    """Assign each document to its prefix's canopies, with its shared `postings` rarest first."""
    exploded = sketches.select("doc_id", "n_shingles", posexplode("signature"))
    postings = exploded.select(
        "doc_id", "n_shingles", xxhash64("pos", "col").alias("posting")
    )
    posting_stats = postings.groupBy("posting").agg(
        count("*").alias("length"), F.min("doc_id").alias("canopy")
    )
    # Materialize the aggregate so Spark can split skewed posting lists across tasks in the join.
    shared_postings = postings.join(
        overwrite_table(posting_stats.filter("length > 1"), scratch_dir, "lists"),
        "posting",
    )
    entries = sort_array(collect_list(struct("length", "posting", "canopy")))
    doc_postings = shared_postings.groupBy("doc_id", "n_shingles").agg(
        entries.alias("entries"), F.sum("length").alias("typicality")
    )
    prefix = F.slice("entries", 1, size("entries") - similarity.least_collisions + 1)
    return doc_postings.filter(size("entries") >= similarity.least_collisions).select(
        explode(array_distinct(prefix["canopy"])).alias("canopy"),
        "doc_id",
        "n_shingles",
        "typicality",
        col("entries.posting").alias("postings"),
    )


def _find_verified_links(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_documents: int,
    scratch_dir: str,
) -> DataFrame:
    """Return verified links (`doc_id`, `root`) that span each canopy's connected components."""
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    texts = overwrite_table(
        texts.join(candidate_ids, "doc_id", "left_semi").distinct(),
        scratch_dir,
        "texts",
    )

    def build_forests(tiles: DataFrame, *tile_keys: str) -> DataFrame:
        grouped = tiles.join(texts, "doc_id").groupBy("canopy", *tile_keys)
        return grouped.applyInArrow(
            lambda tile: _build_spanning_forest(similarity, tile), _FOREST_SCHEMA
        )

    shingle_load = least(col("n_shingles") / TILE_SHINGLES, lit(0.5))
    load = greatest(shingle_load, lit(1 / tile_documents))
    forest = overwrite_table(
        build_forests(_partition_canopies(members, load), "part"), scratch_dir, "forest"
    )
    unanchored = forest.filter("is_stray")
    if not unanchored.isEmpty():
        probes = members.join(unanchored, ["canopy", "doc_id"], "left_semi")
        tiles = assign_probe_tiles(probes, members, "canopy", "doc_id", load)
        role_flags = {"is_indexed": ~col("is_probe"), "is_anchor": lit(False)}
        forest = forest.union(build_forests(tiles.withColumns(role_flags), *TILE_KEYS))
    return forest.select("doc_id", "root")


def _partition_canopies(members: DataFrame, load: Column) -> DataFrame:
    """Hash-partition oversized canopies into task-sized parts, replicating the anchor to each."""
    canopies = members.groupBy("canopy").agg(
        ceil(F.sum(load)).alias("parts"),
        F.max(struct("typicality", "doc_id"))["doc_id"].alias("anchor"),
    )
    joined = members.join(
        broadcast_if_small(canopies.filter("parts > 1")), "canopy", "left"
    )
    is_anchor = col("doc_id").eqNullSafe(col("anchor"))
    hash_partition = array(pmod(xxhash64("doc_id"), "parts"))
    partitions = when(is_anchor, sequence(lit(0), col("parts") - 1)).otherwise(
        hash_partition
    )
    role_flags = {
        "is_anchor": is_anchor,
        "is_probe": lit(True),
        "is_indexed": lit(True),
    }
    return joined.withColumns(role_flags).withColumn("part", explode(partitions))


class _IntersectionCounter:
    """Computes intersection sizes between sets, ignoring values that occur in only one set."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        codes = pa.array(values).dictionary_encode().indices.to_numpy()
        counts = np.bincount(codes)
        is_shared = counts[codes] > 1
        self.shared_sizes = reduce_rows(np.add, is_shared, offsets)
        self._values, self._bounds = codes[is_shared], lengths_to_offsets(
            self.shared_sizes
        )
        self._marks = np.zeros(len(counts), bool)

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_values = self._values[self._bounds[probe] : self._bounds[probe + 1]]
        sizes = self.shared_sizes[candidates]
        self._marks[probe_values] = True
        is_common = self._marks[
            self._values[concat_ranges(self._bounds[candidates], sizes)]
        ]
        self._marks[probe_values] = False
        return reduce_rows(np.add, is_common, lengths_to_offsets(sizes))


def _build_spanning_forest(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Map each document in a tile to the minimum id reachable through verified links."""
    sets = similarity.sets(tile["text"].combine_chunks())
    shingle_counter = _IntersectionCounter(sets.values, sets.bounds)
    postings = tile["postings"].combine_chunks()
    min_collisions = similarity.least_collisions
    collision_counter = _IntersectionCounter(
        postings.flatten().to_numpy(), lengths_to_offsets(postings.value_lengths())
    )
    can_link = similarity.reached_by(shingle_counter.shared_sizes, sets.sizes) & (
        sets.sizes > 0
    )
    prefixes = [
        row[: len(row) - min_collisions + 1].tolist()
        for row in postings.to_numpy(False)
    ]
    inverted_index = defaultdict(list)
    for row in np.flatnonzero(can_link & tile["is_indexed"].to_numpy()).tolist():
        for posting in prefixes[row]:
            inverted_index[posting].append(row)
    inverted_index = {
        posting: np.array(rows) for posting, rows in inverted_index.items()
    }
    roots = tile["doc_id"].to_numpy().copy()
    for probe in np.flatnonzero(can_link & tile["is_probe"].to_numpy()).tolist():
        posting_lists = [
            inverted_index[posting]
            for posting in prefixes[probe]
            if posting in inverted_index
        ]
        candidates = np.flatnonzero(
            np.bincount(np.concatenate([[probe], *posting_lists]))
        )
        candidates = candidates[roots[candidates] != roots[probe]]
        if len(candidates):
            candidates = candidates[
                collision_counter.between(probe, candidates) >= min_collisions
            ]
            overlap = shingle_counter.between(probe, candidates)
            is_match = similarity.reached_by(
                overlap, sets.sizes[probe] + sets.sizes[candidates] - overlap
            )
            merged_roots = roots[np.append(candidates[is_match], probe)]
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    anchor_roots = roots[tile["is_anchor"].to_numpy()]
    is_unanchored = (
        (roots != anchor_roots[0]) if len(anchor_roots) else np.zeros(len(roots), bool)
    )
    forest = tile.select(["canopy", "doc_id"]).append_column("root", [roots])
    return forest.append_column("is_stray", [is_unanchored])
