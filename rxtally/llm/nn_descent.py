"""Near-duplicate embedding detection with NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures", 2011. Identical vectors are deduplicated into one node, and two nodes are *linked* if
their similarity meets the threshold. Each iteration groups nodes into small *cells* and runs a
local join in each. A cell holds a node's forward and reverse neighbours, so neighbours of
neighbours are compared. Leaves of new random projection trees provide additional cells, which
initialise the graph and help it escape local optima. Linked nodes merge their cells under their
*hub*, the smallest node id they link to, so a tight cluster is joined once, not once per member.

A neighbour list that fills up with links doubles in capacity, up to `max_neighbours`. Iteration
stops when recall against a brute-force sample is high enough and few new links are being added,
for both saturated and unsaturated nodes. If the graph has not converged after `max_iterations`,
all pairs are compared. A component whose lists remain saturated is a *dense cluster*. Links within
and between dense clusters are counted exactly without being materialised, and clusters that turn
out to be linked are merged.

The graph stores ids only. Vectors are stored once and shuffled only to the cells that compare them.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import acos

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    max_by,
    pmod,
    posexplode,
    sha2,
    struct,
    try_divide,
    unhex,
    xxhash64,
)

from rxtally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    reduce_rows,
    is_run_start,
)
from rxtally.llm.tiles import TILE_KEYS, assign_probe_tiles
from rxtally.llm.vectors import CosineMetric
from rxtally.operators.components import find_connected_components
from rxtally.operators.frames import broadcast_if_small
from rxtally.sinks.tables import overwrite_table
from rxtally.storage import reliable_checkpoint, scratch_folder

log = logging.getLogger(__name__)

_CANDIDATE_SCHEMA = "node bigint, hub bigint, neighbours array<bigint>, margins array<float>, copies array<bigint>"
# Lists are sorted nearest first, so the first `links` entries are the linked neighbours.
# `floor` is the lowest margin in a full list.
_GRAPH_SCHEMA = f"{_CANDIDATE_SCHEMA}, links bigint, floor float"
_ENTRY_COLUMNS = ("neighbours", "margins", "copies")
_NO_FLOOR = -3.0
_GRAPH_CELL_TREE_ID = -1
_CODE_BITS = 48
_TILE_NODES = 1000
# In radians. Exceeds the rounding error of an angle computed from its cosine.
_ANGLE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class NNDescentConfig:
    """Settings for building the nearest-neighbour graph."""

    neighbours: int = 8
    max_neighbours: int = 64
    cell_size: int = 256
    trees_per_iteration: int = 4
    audit_nodes: int = 2000
    target_recall: float = 0.99
    settled_growth: float = 0.002
    max_iterations: int = 12
    audit_linked_nodes: int = 200


def find_embedding_duplicates(
    vectors: DataFrame, threshold: float, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Find near-duplicate embeddings by linking pairs with cosine similarity >= `threshold`.

    `vectors` must have an integer `vec_id`, an `embedding` and a `label`; other columns are
    ignored. Only vectors with the same label and dimension are compared, in double precision.
    No pair below the threshold is ever linked.

    Returns one row per `vec_id` with `n_links`, the number of directly linked vectors;
    `component_id`, the smallest id in its connected component; `kept`, whether that is its own id;
    and `audited_recall`, the recall measured on a sample of nodes.

    A vector has no links if it, its id or its label is null, or if it is empty, all zeros, or has a
    null or non-finite element. Rows with the same id are deduplicated, keeping the greatest
    (label, embedding). Ties between equidistant neighbours are broken by the smaller id.
    """
    metric = CosineMetric(
        threshold, vectors.select("embedding").dtypes[0][1] == "array<float>"
    )
    deduplicated = vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = deduplicated.agg(F.max(struct("label", "embedding")).alias("row"))
    packed_vector = metric.packed(col("row.embedding")).alias("vector")
    with scratch_folder(vectors.sparkSession) as scratch_dir:
        rows = overwrite_table(
            deduplicated.select("vec_id", "row.label", packed_vector),
            scratch_dir,
            "rows",
        )
        unique_vectors = rows.dropna(subset=["vec_id", "vector"]).filter(
            isnotnull("label")
        )
        unique_vectors = unique_vectors.groupBy("label", "vector").agg(
            F.min("vec_id").alias("node"), count("*").alias("weight")
        )
        keyed_vectors = unique_vectors.withColumn(
            "space", xxhash64("label", length("vector"))
        )
        nodes = overwrite_table(keyed_vectors, scratch_dir, "nodes")
        ground_truth = _sample_ground_truth(
            nodes.drop("label"), metric, descent, scratch_dir
        )
        graph = _descend(
            nodes.drop("label"), ground_truth, metric, descent, scratch_dir
        )
        digest = unhex(sha2("vector", 256)).alias("digest")
        node_digests = nodes.select("node", "label", digest)
        id_to_node = rows.select("vec_id", "label", digest).join(
            node_digests, ["label", "digest"]
        )
        node_results = _compute_node_results(nodes, graph, metric, descent, scratch_dir)
        vector_results = id_to_node.select("vec_id", "node").join(node_results, "node")
        component_id = coalesce("root", "vec_id")
        return reliable_checkpoint(
            rows.join(vector_results, "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
                lit(_estimate_recall(node_results, ground_truth)).alias(
                    "audited_recall"
                ),
            )
        )


def _slice_linked_entries(column_name: str) -> Column:
    return F.slice(column_name, 1, col("links").cast("int"))


def _descend(
    nodes: DataFrame,
    ground_truth: DataFrame,
    metric: CosineMetric,
    descent: NNDescentConfig,
    scratch_dir: str,
) -> DataFrame:
    """Run NN-descent and return the graph. Nodes never compared with another node have no row."""
    graph = None
    for iteration in range(descent.max_iterations):
        previous_graph = graph
        candidates = _generate_candidates(
            _assign_cells(nodes, previous_graph, iteration, metric, descent),
            metric,
            descent,
        )
        graph = overwrite_table(
            _merge_candidates(previous_graph, candidates, descent),
            scratch_dir,
            f"graph-{iteration}",
        )
        if previous_graph is not None and _has_converged(
            graph, previous_graph, ground_truth, descent
        ):
            return graph
    log.warning(
        "The neighbour graph did not settle, so all pairs of each label are compared"
    )
    return overwrite_table(
        _merge_candidates(
            None, _generate_exact_candidates(nodes, metric, descent), descent
        ),
        scratch_dir,
        "graph",
    )


def _has_converged(
    graph: DataFrame,
    previous_graph: DataFrame,
    ground_truth: DataFrame,
    descent: NNDescentConfig,
) -> bool:
    """Check that link growth and recall meet their targets for saturated and unsaturated nodes."""
    link_counts = graph.filter("links > 0").select("node", "links")
    previous_counts = previous_graph.filter("links > 0").select(
        "node", col("links").alias("known")
    )
    link_counts = (
        link_counts.join(previous_counts, "node", "left")
        .join(ground_truth, "node", "full")
        .fillna(0)
    )
    expected_links = least("true_links", lit(descent.max_neighbours))
    is_saturated = greatest("links", "true_links") >= descent.max_neighbours
    stats_by_saturation = link_counts.groupBy(is_saturated.alias("is_saturated")).agg(
        F.sum(col("links") - col("known")) / greatest(F.sum("links"), lit(1)),
        coalesce(avg(try_divide("links", expected_links)), lit(1.0)),
    )
    stats = stats_by_saturation.toDF("is_saturated", "growth", "recall").collect()
    log.info("Progress of the neighbour graph: %s", stats)
    return all(
        row.growth <= descent.settled_growth and row.recall >= descent.target_recall
        for row in stats
    )


def _assign_cells(
    nodes: DataFrame,
    graph: DataFrame | None,
    iteration: int,
    metric: CosineMetric,
    descent: NNDescentConfig,
) -> DataFrame:
    """Assign nodes to cells, sorted and range-partitioned so that large cells cause no skew."""
    nodes_with_paths = nodes.withColumn(
        "paths", _tree_paths(metric, iteration, descent.trees_per_iteration)
    )
    members = nodes_with_paths.select(
        *nodes.columns, posexplode("paths").alias("tree", "cell")
    )
    defaults = {"floor": lit(_NO_FLOOR).cast("float"), "hub": col("node")}
    if graph is None:
        members = members.withColumns(defaults)
    else:
        assignments = members.select("node", "tree", "cell").unionByName(
            _build_graph_cells(graph)
        )
        members = assignments.join(nodes, "node").join(
            graph.select("node", *defaults), "node", "left"
        )
        members = members.withColumns(
            {name: coalesce(name, defaults[name]) for name in defaults}
        )
    sort_keys = "space", "tree", "cell", xxhash64("node", "tree", lit(iteration))
    return members.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def _tree_paths(metric: CosineMetric, seed: int, num_trees: int) -> Column:
    """Return a node's path in each random projection tree, encoded as one bit per hyperplane."""

    def compute_paths(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), num_trees), np.int64)
        for row_indices, unit_vectors in metric.units(vectors):
            shape = unit_vectors.shape[1], num_trees * _CODE_BITS
            sign_bits = (
                unit_vectors @ np.random.default_rng(seed).standard_normal(shape) > 0
            )
            codes[row_indices] = sign_bits.reshape(-1, num_trees, _CODE_BITS) @ (
                1 << np.arange(_CODE_BITS)
            )
        return to_list_array(codes.ravel(), np.arange(len(vectors) + 1) * num_trees)

    return arrow_udf(compute_paths, "array<bigint>").asNondeterministic()("vector")


def _build_graph_cells(graph: DataFrame) -> DataFrame:
    neighbourhood = concat(array("node", "hub"), "neighbours")
    forward_members = graph.select(
        col("hub").alias("cell"), explode(neighbourhood).alias("node")
    )
    # Links are stored at both endpoints, so only unlinked neighbours need reverse edges.
    unlinked_neighbours = F.slice(
        "neighbours", col("links").cast("int") + 1, F.size("neighbours")
    )
    members = forward_members.union(graph.select(explode(unlinked_neighbours), "node"))
    return members.distinct().withColumn("tree", lit(_GRAPH_CELL_TREE_ID))


def _generate_candidates(
    cells: DataFrame, metric: CosineMetric, descent: NNDescentConfig
) -> DataFrame:
    """Return a candidate list for each cell member whose neighbours or hub could improve."""
    return cells.mapInArrow(
        partial(_run_local_joins, metric, descent), _CANDIDATE_SCHEMA
    )


def _generate_exact_candidates(
    nodes: DataFrame, metric: CosineMetric, descent: NNDescentConfig
) -> DataFrame:
    """Compare all pairs of nodes within each `space` and return only linked candidates."""

    def join_tile(tile: pa.Table) -> pa.Table:
        tile_config = replace(descent, cell_size=len(tile))
        empty_array = np.zeros(0, np.int64)
        empty_batch = _to_record_batch(
            empty_array,
            empty_array,
            empty_array,
            (empty_array, empty_array.astype(np.float32), empty_array),
        )
        candidate_batches = _run_local_joins(
            metric, tile_config, tile.combine_chunks().to_batches()
        )
        return pa.Table.from_batches([empty_batch, *candidate_batches])

    tiles = assign_probe_tiles(nodes, nodes, "space", "node", lit(2 / _TILE_NODES))
    # Both sides are partitioned identically, so mirrored tiles are duplicates and diagonal tiles
    # contain each node twice.
    tiles = tiles.filter(
        "probe_part < member_part OR probe_part = member_part AND is_probe"
    )
    floor = lit(-float(np.finfo(np.float32).tiny)).cast("float")
    single_cell_columns = {
        "tree": lit(0),
        "cell": lit(0),
        "floor": floor,
        "hub": col("node"),
    }
    return (
        tiles.withColumns(single_cell_columns)
        .groupBy("space", *TILE_KEYS)
        .applyInArrow(join_tile, _CANDIDATE_SCHEMA)
    )


def _run_local_joins(
    metric: CosineMetric, descent: NNDescentConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each cell, splitting large cells into random chunks of `cell_size`."""
    for batch in batches:
        space, tree, cell, node, floor, hub, weight = (
            batch[name].to_numpy()
            for name in ("space", "tree", "cell", "node", "floor", "hub", "weight")
        )
        is_cell_start = is_run_start(space, tree, cell * (tree == _GRAPH_CELL_TREE_ID))
        for row_indices, unit_vectors in metric.units(batch["vector"]):
            for members in _batch_cells_by_size(
                is_cell_start[row_indices], descent.cell_size
            ):
                margins = metric.margins(unit_vectors[members], unit_vectors[members])
                member_rows = row_indices[members]
                new_hubs = np.where(
                    margins >= 0,
                    node[member_rows][:, None],
                    hub[member_rows][..., None],
                ).min(axis=2)
                is_candidate = _select_candidates(margins, floor[member_rows], descent)
                cell_idx, _, neighbour_idx = np.nonzero(is_candidate)
                entries = (
                    node[member_rows[cell_idx, neighbour_idx]],
                    margins[is_candidate],
                    weight[member_rows[cell_idx, neighbour_idx]],
                )
                lengths = is_candidate.sum(axis=2)
                candidates = _to_record_batch(
                    node[member_rows].ravel(),
                    new_hubs.ravel(),
                    lengths.ravel(),
                    entries,
                )
                yield candidates.filter(
                    ((lengths > 0) | (new_hubs < hub[member_rows])).ravel()
                )


def _batch_cells_by_size(
    is_cell_start: np.ndarray, cell_size: int
) -> Iterator[np.ndarray]:
    """Yield a matrix of member indices for each distinct cell size, with one row per cell."""
    indices = np.arange(len(is_cell_start))
    starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_cell_start)) % cell_size == 0
    )
    sizes = np.diff(starts, append=len(indices))
    return (
        starts[sizes == size, None] + np.arange(size)
        for size in np.unique(sizes[sizes > 1])
    )


def _select_candidates(
    margins: np.ndarray, floors: np.ndarray, descent: NNDescentConfig
) -> np.ndarray:
    """Return a mask of each member's links and nearest neighbours with margins above its floor."""
    size = floors.shape[1]
    margins[:, np.arange(size), np.arange(size)] = _NO_FLOOR
    sorted_margins = np.sort(margins)
    kth_margin, max_kth_margin = (
        sorted_margins[..., -min(k, size)]
        for k in (descent.neighbours, descent.max_neighbours)
    )
    cutoff = np.maximum(np.minimum(kth_margin, 0), max_kth_margin)
    return (margins >= cutoff[..., None]) & (margins > floors[..., None])


def _to_record_batch(
    nodes: np.ndarray,
    hubs: np.ndarray,
    lengths: np.ndarray,
    entries: tuple[np.ndarray, ...],
) -> pa.RecordBatch:
    list_arrays = (
        to_list_array(values, lengths_to_offsets(lengths)) for values in entries
    )
    return pa.record_batch(
        [nodes, hubs, *list_arrays], ["node", "hub", *_ENTRY_COLUMNS]
    )


def _merge_candidates(
    graph: DataFrame | None, candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Merge candidates into the graph, keeping the nearest neighbours of each node."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last node may continue in the next batch, so carry over only its best entries so far.
        pending = []
        for batch in batches:
            carried_over = [
                last_row.select(batch.schema.names).cast(batch.schema)
                for last_row in pending
            ]
            merged = _select_top_neighbours(
                pa.concat_batches([*carried_over, batch]), descent
            )
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    combined = (
        candidates
        if graph is None
        else candidates.union(graph.select(candidates.columns))
    )
    return (
        combined.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(merge_partition, _GRAPH_SCHEMA)
    )


def _select_top_neighbours(
    candidates: pa.RecordBatch, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Reduce candidate lists to one graph row per node. The input must be sorted by node."""
    nodes = candidates["node"].to_numpy()
    node_starts = np.flatnonzero(is_run_start(nodes))
    candidate_counts = np.add.reduceat(
        candidates["neighbours"].value_lengths().to_numpy(), node_starts
    )
    node_indices = offsets_to_row_indices(lengths_to_offsets(candidate_counts))
    neighbours, margins, copies = (
        candidates[name].flatten().to_numpy() for name in _ENTRY_COLUMNS
    )
    id_order = np.lexsort((neighbours, node_indices))
    distinct = id_order[is_run_start(node_indices[id_order], neighbours[id_order])]
    ranked = distinct[np.lexsort((-margins[distinct], node_indices[distinct]))]
    offsets = lengths_to_offsets(
        np.bincount(node_indices[ranked], minlength=len(node_starts))
    )
    link_counts = reduce_rows(np.add, margins[ranked] >= 0, offsets)
    doublings = (
        np.ceil(np.log2((link_counts + 1) / descent.neighbours))
        .clip(0)
        .astype(np.int64)
    )
    capacities = np.minimum(descent.neighbours << doublings, descent.max_neighbours)
    lengths = np.minimum(np.diff(offsets), capacities)
    selected = ranked[concat_ranges(offsets[:-1], lengths)]
    floors = reduce_rows(np.minimum, margins[selected], lengths_to_offsets(lengths))
    floors[lengths < capacities] = _NO_FLOOR
    hubs = np.minimum.reduceat(candidates["hub"].to_numpy(), node_starts)
    top_neighbours = _to_record_batch(
        nodes[node_starts],
        hubs,
        lengths,
        (neighbours[selected], margins[selected], copies[selected]),
    )
    return top_neighbours.append_column(
        "links", np.minimum(link_counts, lengths)
    ).append_column("floor", floors)


def _sample_ground_truth(
    nodes: DataFrame, metric: CosineMetric, descent: NNDescentConfig, scratch_dir: str
) -> DataFrame:
    """Compute exact link counts for a sample of nodes by brute force.

    Returns the sampled nodes that have links, with their count (`true_links`) and total weight
    (`true_copies`). The sample starts at about `audit_nodes` and grows until it contains
    `audit_linked_nodes` linked but unsaturated nodes, or until it covers every node.
    """

    def count_links(tile: pa.Table) -> pa.Table:
        [(_, unit_vectors)] = metric.units(tile["vector"].combine_chunks())
        node, weight, is_probe = (
            tile[name].to_numpy() for name in ("node", "weight", "is_probe")
        )
        is_link = metric.margins(unit_vectors[is_probe], unit_vectors[~is_probe]) >= 0
        is_link &= node[is_probe, None] != node[~is_probe]
        links = is_link.sum(axis=1)
        copies = is_link @ weight[~is_probe]
        counts = pa.table({"node": node[is_probe], "links": links, "copies": copies})
        return counts.filter(links > 0)

    num_nodes = nodes.count()
    sample_size = max(descent.audit_nodes, 1)
    aggregations = F.sum("links").alias("true_links"), F.sum("copies").alias(
        "true_copies"
    )
    while True:
        sample = nodes.filter(
            pmod(xxhash64("node", "space"), lit(max(num_nodes, 1))) < sample_size
        )
        tiles = assign_probe_tiles(sample, nodes, "space", "node", lit(1 / _TILE_NODES))
        tile_counts = tiles.groupBy("space", *TILE_KEYS).applyInArrow(
            count_links, "node bigint, links bigint, copies bigint"
        )
        ground_truth = overwrite_table(
            tile_counts.groupBy("node").agg(*aggregations),
            scratch_dir,
            f"audit-{sample_size}",
        )
        num_unsaturated = ground_truth.filter(
            col("true_links") < descent.max_neighbours
        ).count()
        if sample_size >= num_nodes or num_unsaturated >= descent.audit_linked_nodes:
            return ground_truth
        sample_size = (
            sample_size * 2 * descent.audit_linked_nodes // (num_unsaturated + 1)
        )


def _estimate_recall(node_results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the mean link recall of the sampled nodes, excluding their own exact duplicates."""
    recall = (col("n_links") - col("weight") + 1) / col("true_copies")
    sampled_results = node_results.join(broadcast_if_small(ground_truth), "node")
    return sampled_results.agg(coalesce(avg(recall), lit(1.0))).first()[0]


def _compute_node_results(
    nodes: DataFrame,
    graph: DataFrame,
    metric: CosineMetric,
    descent: NNDescentConfig,
    scratch_dir: str,
) -> DataFrame:
    """Return each `node` with its connected component's `root` and its per-vector `n_links`."""
    edge_targets = array_append(_slice_linked_entries("neighbours"), col("hub"))
    linked_nodes = graph.filter("links > 0")
    components = find_connected_components(
        linked_nodes.select("node", explode(edge_targets))
    )
    linked_weight = aggregate(
        _slice_linked_entries("copies"), lit(0).cast("long"), lambda acc, x: acc + x
    )
    link_stats = linked_nodes.select(
        "node", "links", "floor", linked_weight.alias("copies")
    )
    node_results = nodes.join(link_stats, "node", "left").join(
        components, "node", "left"
    )
    node_results = node_results.select(
        "node",
        "space",
        "weight",
        "floor",
        coalesce("root", "node").alias("root"),
        (coalesce("copies", lit(0)) + col("weight") - 1).alias("n_links"),
        (col("links") >= descent.max_neighbours).alias("is_saturated"),
    )
    node_results = overwrite_table(node_results, scratch_dir, "rooted")
    if not node_results.filter("is_saturated").isEmpty():
        partial_counts = _count_dense_cluster_links(
            node_results, nodes.select("node", "vector"), metric, scratch_dir
        )
        exact_counts = partial_counts.groupBy("node").agg(
            (F.sum("links") - 1).alias("counted")
        )
        node_results = node_results.join(exact_counts, "node", "left")
        node_results = node_results.withColumn(
            "n_links", coalesce("counted", "n_links")
        )
        cross_cluster_edges = partial_counts.filter("root != host").select(
            "root", "host"
        )
        if not cross_cluster_edges.isEmpty():
            merged_roots = overwrite_table(
                find_connected_components(cross_cluster_edges).toDF("root", "joined"),
                scratch_dir,
                "joined",
            )
            node_results = node_results.join(
                broadcast_if_small(merged_roots), "root", "left"
            )
            node_results = node_results.withColumn("root", coalesce("joined", "root"))
        node_results = overwrite_table(node_results, scratch_dir, "recounted")
    return node_results.select("node", "root", "weight", "n_links")


def _count_dense_cluster_links(
    node_results: DataFrame, vectors: DataFrame, metric: CosineMetric, scratch_dir: str
) -> DataFrame:
    """Return partial counts of the exact `links` from each `node` in cluster `root` to `host`.

    By the triangle inequality, core nodes (those within half the threshold angle of a saturated
    centre) are all linked to each other. Only non-core nodes and candidates from other clusters are
    compared with the whole cluster, in tiles. The counts include a node's own weight.
    """
    centres = node_results.filter("is_saturated").groupBy("root")
    centres = centres.agg(max_by("node", "floor").alias("node")).join(vectors, "node")
    centres = overwrite_table(
        centres.select("root", col("vector").alias("centre")), scratch_dir, "centres"
    )
    cluster_nodes = (
        node_results.join(centres, "root", "left_semi")
        .join(vectors, "node")
        .join(centres, "root")
    )
    angle = _angle_to_centre(metric).alias("angle")
    cluster_nodes = cluster_nodes.select(
        "root", "space", "node", "weight", "vector", angle
    )
    is_core = col("angle") < acos(metric.threshold) / 2 - _ANGLE_TOLERANCE
    cluster_nodes = overwrite_table(cluster_nodes, scratch_dir, "crowds").withColumn(
        "is_core", is_core
    )
    members = cluster_nodes.drop("space", "angle").withColumn("host", col("root"))
    cross_cluster_candidates = _find_cross_cluster_candidates(
        cluster_nodes, centres, metric, scratch_dir
    ).select(members.columns)
    probes = members.filter("NOT is_core").union(
        overwrite_table(cross_cluster_candidates, scratch_dir, "visitors")
    )
    tiles = assign_probe_tiles(probes, members, "host", "node", lit(1 / _TILE_NODES))
    tile_counts = tiles.groupBy("host", *TILE_KEYS).applyInArrow(
        lambda tile: _count_tile_links(metric, tile),
        "node bigint, root bigint, host bigint, links bigint",
    )
    core_nodes = members.filter("is_core")
    core_weights = broadcast_if_small(
        core_nodes.groupBy("root").agg(F.sum("weight").alias("links"))
    )
    partial_counts = (
        core_nodes.join(core_weights, "root")
        .select(tile_counts.columns)
        .union(tile_counts)
    )
    return overwrite_table(partial_counts, scratch_dir, "shares")


def _angle_to_centre(metric: CosineMetric) -> Column:
    return F.acos(greatest(least(metric.cosine("vector", "centre"), lit(1)), lit(-1)))


def _find_cross_cluster_candidates(
    cluster_nodes: DataFrame, centres: DataFrame, metric: CosineMetric, scratch_dir: str
) -> DataFrame:
    """Pair each node with every dense cluster (`host`) of smaller id that is within link range."""
    max_link_angle = acos(metric.threshold) + _ANGLE_TOLERANCE

    def find_nearby_clusters(tile: pa.Table) -> pa.Table:
        [(_, unit_vectors)] = metric.units(tile["centre"].combine_chunks())
        root, radius, is_probe = (
            tile[name].to_numpy() for name in ("root", "radius", "is_probe")
        )
        centre_angles = np.arccos(
            (unit_vectors[is_probe] @ unit_vectors[~is_probe].T).clip(-1, 1)
        )
        is_near = (
            centre_angles <= radius[is_probe, None] + radius[~is_probe] + max_link_angle
        )
        probe_idx, member_idx = np.nonzero(
            is_near & (root[is_probe, None] > root[~is_probe])
        )
        return pa.table(
            {"root": root[is_probe][probe_idx], "host": root[~is_probe][member_idx]}
        )

    radii = cluster_nodes.groupBy("root", "space").agg(F.max("angle").alias("radius"))
    cluster_bounds = overwrite_table(
        radii.join(centres, "root"), scratch_dir, "extents"
    )
    tiles = assign_probe_tiles(
        cluster_bounds, cluster_bounds, "space", "root", lit(1 / _TILE_NODES)
    )
    cluster_pairs = tiles.groupBy("space", *TILE_KEYS).applyInArrow(
        find_nearby_clusters, "root bigint, host bigint"
    )
    target_clusters = cluster_bounds.select(
        col("root").alias("host"), "centre", "radius"
    )
    cluster_pairs = overwrite_table(
        cluster_pairs.join(target_clusters, "host"), scratch_dir, "near-crowds"
    )
    candidates = cluster_nodes.join(broadcast_if_small(cluster_pairs), "root")
    return candidates.filter(_angle_to_centre(metric) <= col("radius") + max_link_angle)


def _count_tile_links(metric: CosineMetric, tile: pa.Table) -> pa.Table:
    """Sum the weights of each node's linked neighbours in a tile, omitting nodes with no links."""
    [(_, unit_vectors)] = metric.units(tile["vector"].combine_chunks())
    node, root, host, weight, is_probe, is_core = (
        tile[name].to_numpy()
        for name in ("node", "root", "host", "weight", "is_probe", "is_core")
    )
    is_link = metric.margins(unit_vectors[is_probe], unit_vectors[~is_probe]) >= 0
    is_link |= node[is_probe, None] == node[~is_probe]
    links = np.zeros(len(tile), np.int64)
    links[is_probe] = is_link @ weight[~is_probe]
    # Avoid double counting: non-core nodes already count their within-cluster links as probes.
    is_link &= (root != host)[is_probe, None] | is_core[~is_probe]
    links[~is_probe] = weight[is_probe] @ is_link
    return pa.table({"node": node, "root": root, "host": host, "links": links}).filter(
        links > 0
    )
