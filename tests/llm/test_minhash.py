"""Test MinHash near-duplicate groups against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from rxtally.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_key,
    documents,
    random_text,
    table,
    words,
)
from tests.support.brute_force import connected_components

STRICT_SIMILARITY = SimilarityConfig(threshold=0.85)


def brute_force_duplicates(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in tokenized
    ]
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 85 * (len(a) + len(b) - len(a & b))
    ]
    roots = connected_components([*edges, *((doc_id,) for doc_id in range(len(texts)))])
    return [
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def generate_corpus() -> list[str | None]:
    rng = random.Random(12)
    base_words = words(rng, 150)
    chain_words = words(rng, 400)
    boundary_words = words(rng, 104)
    shared_prefix = random_text(rng, 90)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Ba  KO", "ba\nko", "ba ko li"]
    # Exact duplicates, near duplicates above and below the threshold, and a chain with disjoint ends.
    for num_edits in [0] * 10 + [1] * 40 + [2, 3, 4] * 12:
        edited = list(base_words)
        for i in rng.sample(range(len(base_words)), num_edits):
            edited[i] = random_text(rng, 1) + "x"
        texts += [" ".join(edited)] + [" ".join(edited) + " more"] * (num_edits == 4)
    texts += [" ".join(chain_words[i : i + 100]) for i in range(0, 300, 6)]
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(4, 60))}" for _ in range(40)
    ]
    # Sets of 100, 85 and 72 shingles: Jaccard similarity exactly at the threshold and just below it.
    texts += [" ".join(boundary_words[:size]) for size in (104, 89, 76)]
    long_text = random_text(rng, 40_000)
    texts += [
        long_text,
        long_text + " end",
        long_text[:100_000] + " " + random_text(rng, 20_000),
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("tile_documents", [1000, 12])
def test_groups_match_brute_force(spark, tile_documents):
    texts = generate_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), STRICT_SIMILARITY, tile_documents
    )
    assert sort_by_key(groups_df) == brute_force_duplicates(texts)


def test_collision_threshold_is_derived_from_miss_rate():
    assert (
        SimilarityConfig(threshold=1.0).least_collisions
        == SimilarityConfig().coordinates
    )
    assert (
        SimilarityConfig(threshold=0.5, coordinates=10, miss_rate=0.02).least_collisions
        == 2
    )
    with pytest.raises(ValueError, match="more coordinates"):
        assert SimilarityConfig(threshold=0.05).least_collisions


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    text = random_text(random.Random(13), 100)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text + " more"),
        (3, None),
        (4, None),
    ]
    docs_df = table(
        spark, "doc_id bigint, text string, kept int", [(*row, 7) for row in rows]
    )
    deduplicated = sort_by_key(drop_near_duplicates(docs_df))
    assert deduplicated == [(*row, 7) for row in rows if row[0] != 2]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
