"""Test NN-Descent links and duplicate groups against a brute-force all-pairs comparison."""

import numpy as np

from rxtally.llm.nn_descent import (
    NNDescentConfig,
    _has_converged,
    find_embedding_duplicates,
)
from tests.llm.support import sort_by_key, table
from tests.support.brute_force import connected_components

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
THRESHOLD = 0.93


def sample_cluster(
    rng: np.random.Generator, centre: np.ndarray, count: int, noise: float
) -> np.ndarray:
    scale = noise * np.linalg.norm(centre) / len(centre) ** 0.5
    return centre + rng.normal(0, scale, (count, len(centre)))


def brute_force_duplicates(points: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= THRESHOLD) & (
        labels[:, None] == labels
    )
    roots = connected_components(np.flatnonzero(row).tolist() for row in adjacency)
    return [
        (vec_id, row.sum() - 1, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, row in enumerate(adjacency)
    ]


def run_nn_descent(
    spark, points: np.ndarray, labels: np.ndarray, config: NNDescentConfig
) -> list:
    vectors_df = table(
        spark, VECTORS_SCHEMA, zip(range(len(points)), points.tolist(), labels.tolist())
    )
    return sort_by_key(
        find_embedding_duplicates(vectors_df, THRESHOLD, config), "vec_id"
    )


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(17)
    centres = rng.normal(size=(4, 16))
    angles = np.arange(12) * 0.3
    points = np.vstack(
        [
            rng.normal(size=(80, 16)),
            sample_cluster(rng, centres[0], 70, 0.03),
            sample_cluster(rng, centres[0], 40, 0.3).repeat(2, axis=0),
            sample_cluster(rng, centres[1], 12, 0.2),
            centres[[2] * 30],
            np.pad(
                np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14))
            ),
        ]
    )
    points = rng.permutation(points).astype(np.float32)
    labels = (rng.random(len(points)) < 0.15).astype(int)
    actual = run_nn_descent(
        spark, points, labels, NNDescentConfig(neighbours=4, max_neighbours=16)
    )
    assert [row[:4] for row in actual] == brute_force_duplicates(points, labels)


def test_reported_recall_matches_actual_recall(spark):
    rng = np.random.default_rng(18)
    clusters = [
        sample_cluster(rng, centre, 4, 0.26) for centre in rng.normal(size=(600, 24))
    ]
    points = rng.permutation(np.vstack(clusters)).astype(np.float32)
    labels = np.zeros(len(points), int)
    # With leaves this small, the trees alone find fewer than half of the links.
    actual = run_nn_descent(
        spark, points, labels, NNDescentConfig(cell_size=32, trees_per_iteration=1)
    )
    expected = brute_force_duplicates(points, labels)
    assert all(
        row.n_links <= expected_row[1] for row, expected_row in zip(actual, expected)
    )
    recall = sum(row.n_links for row in actual) / sum(
        expected_row[1] for expected_row in expected
    )
    assert recall >= 0.98 and abs(actual[0].audited_recall - recall) < 0.01


def test_invalid_vectors_have_no_links(spark):
    unit_vector = [1.0, 0.0]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        (None, unit_vector, 1),
        (0, unit_vector, 1),
        (0, unit_vector, 1),
        (1, [3e38, -0.0], 1),
        (2, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(3, unit_vector, 2), (4, unit_vector, None), (5, unit_vector, None)]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 6)
    ]
    vectors_df = table(
        spark, f"{VECTORS_SCHEMA}, node string", [(*row, "own") for row in rows]
    )
    actual = [
        row[:4]
        for row in sort_by_key(
            find_embedding_duplicates(vectors_df, THRESHOLD), "vec_id"
        )
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(2, 18)]
    assert actual == [
        (None, 0, None, True),
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]


def test_empty_input_returns_no_links(spark):
    assert (
        find_embedding_duplicates(table(spark, VECTORS_SCHEMA, []), THRESHOLD).collect()
        == []
    )


def test_threshold_comparison_uses_double_precision(spark):
    cosines = THRESHOLD + 1e-12, THRESHOLD - 1e-12
    above, below = ([cosine, (1 - cosine**2) ** 0.5] for cosine in cosines)
    rows = [(0, [1.0, 0.0], 1), (1, above, 1), (2, [1.0, 0.0], 2), (3, below, 2)]
    vectors_df = table(spark, VECTORS_SCHEMA.replace("float", "double"), rows)
    actual = [
        row[:3]
        for row in sort_by_key(
            find_embedding_duplicates(vectors_df, THRESHOLD), "vec_id"
        )
    ]
    assert actual == [(0, 1, 0), (1, 1, 0), (2, 0, 2), (3, 0, 3)]


def test_node_candidates_can_span_arrow_batches(spark):
    rng = np.random.default_rng(19)
    clusters = [
        sample_cluster(rng, centre, 3, 0.05) for centre in rng.normal(size=(10, 16))
    ]
    points = np.vstack(clusters).astype(np.float32)
    labels = np.zeros(30, int)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 2000)
    try:
        actual = run_nn_descent(
            spark, points, labels, NNDescentConfig(trees_per_iteration=16)
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert [row[:4] for row in actual] == brute_force_duplicates(points, labels)


def test_merges_dense_clusters_connected_by_a_single_bridge_link(spark):
    cluster_angles = [
        centre + np.linspace(-0.2, 0.2, 100) for centre in (0, 30, 60, 120)
    ]
    angles = np.radians(np.concatenate([*cluster_angles, [5, 25, 35, 55, 55]]))
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    labels = np.zeros(len(points), int)
    actual = run_nn_descent(spark, points, labels, NNDescentConfig())
    assert [row[:4] for row in actual] == brute_force_duplicates(points, labels)
    assert {row.component_id for row in actual} == {0, 300} and actual[
        0
    ].audited_recall == 1


def generate_isolated_pairs(
    rng: np.random.Generator, count: int, dim: int
) -> np.ndarray:
    """Generate well-separated vector pairs with cosine similarity just above the threshold."""
    planes = np.linalg.qr(rng.normal(size=(count, dim, 2))).Q
    cosine = THRESHOLD + 0.001
    return np.vstack([planes[..., 0], planes @ [cosine, (1 - cosine**2) ** 0.5]])


def test_finds_rare_pairs_when_audit_sample_has_no_links(spark):
    rng = np.random.default_rng(20)
    points = np.vstack(
        [generate_isolated_pairs(rng, 3, 96), rng.normal(size=(3000, 96))]
    )
    config = NNDescentConfig(
        cell_size=2, trees_per_iteration=1, audit_nodes=5, max_iterations=3
    )
    actual = run_nn_descent(
        spark, points.astype(np.float32), np.zeros(len(points), int), config
    )
    assert [row.n_links for row in actual] == [1] * 6 + [0] * 3000


def test_dense_cluster_does_not_mask_missing_links_in_convergence_check(spark):
    cluster_rows = [(node, 64) for node in range(2, 2000)]
    all_rows = [(0, 1), (1, 1), *cluster_rows]
    ground_truth_df = table(spark, "node bigint, true_links bigint", all_rows)
    partial_df, complete_df = (
        table(spark, "node bigint, links bigint", rows)
        for rows in (cluster_rows, all_rows)
    )
    assert not _has_converged(
        partial_df, partial_df, ground_truth_df, NNDescentConfig()
    )
    assert not _has_converged(
        complete_df, partial_df, ground_truth_df, NNDescentConfig()
    )
    assert _has_converged(complete_df, complete_df, ground_truth_df, NNDescentConfig())


def test_falls_back_to_exact_search_when_not_converged(spark):
    rng = np.random.default_rng(21)
    points = np.vstack([generate_isolated_pairs(rng, 600, 24), np.ones(24)]).astype(
        np.float32
    )
    labels = np.arange(len(points)) // 1200
    config = NNDescentConfig(cell_size=16, trees_per_iteration=1, max_iterations=1)
    actual = run_nn_descent(spark, points, labels, config)
    assert [row[:4] for row in actual] == brute_force_duplicates(points, labels)
