"""Test that FM-index decontamination finds exactly the same matches as a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxtally.llm.arrays import lengths_to_offsets
from rxtally.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from rxtally.llm.fm_index import FMIndex, build_suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_key,
    documents,
    random_text,
    table,
    words,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, int, list[str]]:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        width = min(len(item), 10)
        windows = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + width]) in windows:
                matched_positions |= set(range(i, i + width))
                matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
    )


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=5), min_size=1),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(symbols, patterns):
    text = [*symbols, 3, 0]
    expected_suffix_array = sorted(range(len(text)), key=lambda i: text[i:])
    assert build_suffix_array(np.array(text)).tolist() == expected_suffix_array
    assert build_suffix_array(np.array(text) << 60).tolist() == expected_suffix_array
    index = FMIndex(np.array(text), sample_every=5)
    lengths = np.array(list(map(len, patterns)))
    rows, counts = index.search(
        np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, positions in zip(
        patterns, np.split(index.locate(rows, counts), counts.cumsum())
    ):
        assert sorted(positions) == [
            i for i in range(len(text)) if text[i:][: len(pattern)] == pattern
        ]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "broadcast_bytes": 0}])
def test_contamination_matches_brute_force(spark, options):
    rng = random.Random(1)
    passages = [words(rng, size) for size in (25, 14, 10, 9, 3)]
    items = [(10 - n, " ".join(passage)) for n, passage in enumerate(passages)]
    items += [
        items[0],
        (11, items[1][1]),
        (None, "naïve Éclair"),
        (12, None),
        (13, "?"),
        (14, "a a"),
    ]
    texts = [*EDGE_CASE_TEXTS, "a a a a", random_text(rng, 30_000) + " " + items[0][1]]
    for _ in range(60):
        passage = rng.choice(passages)
        excerpt = passage[rng.randrange(3) :][: rng.randint(8, 20)]
        texts.append(
            f"{random_text(rng, rng.randrange(4))} {', '.join(excerpt).upper()}!{random_text(rng, 2)}"
        )
    # Split one item across two adjacent documents: a match must not cross the document boundary.
    texts += [" ".join(passages[2][:5]), " ".join(passages[2][5:])]

    actual = sort_by_key(
        find_contamination(
            documents(spark, texts), table(spark, ITEMS_SCHEMA, items), **options
        )
    )
    expected = [reference_contamination(text, items) for text in texts]
    assert [(row.n_words, row.n_hit, row.item_ids) for row in actual] == expected
    assert 10 < sum(n_hit > 0 for _, n_hit, _ in expected) < 60


@pytest.mark.parametrize("window_words", [1, 4, 5, 10])
def test_detects_each_item_window_in_isolation(spark, window_words):
    items = [[f"i{size}w{i}" for i in range(size)] for size in range(1, 27)]
    windows = [
        (item_id, item[i : i + window_words])
        for item_id, item in enumerate(items)
        for i in range(max(len(item) - window_words + 1, 1))
    ]
    docs_df = documents(spark, (" ".join(window) for _, window in windows))
    benchmark_df = table(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    # Put each text in its own shard so that a seed match cannot come from another window.
    actual = sort_by_key(
        find_contamination(docs_df, benchmark_df, window_words, shard_bytes=1)
    )
    expected = [(len(window), [str(item_id)]) for item_id, window in windows]
    assert [(row.n_hit, row.item_ids) for row in actual] == expected


def test_overlapping_and_adjacent_matches_are_removed_as_one_span(spark):
    benchmark_df = table(spark, ITEMS_SCHEMA, [(1, "b c"), (2, "c d"), (3, "e")])
    cleaned = sort_by_key(
        remove_contaminated_spans(
            documents(spark, ["😀é B, c d e! f e", None, "f"]), benchmark_df
        )
    )
    assert [tuple(span) for span in cleaned[0].spans] == [(3, 11), (15, 16)]
    assert [row.clean_text for row in cleaned] == ["😀é ! f ", None, "f"]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    rows = [(1, "a b", "own", 0), (1, "a b", "own", 0), (None, "c", "own", 0)]
    docs_df = table(
        spark, "doc_id bigint, text string, n_hit string, `item.id` int", rows
    )
    benchmark_df = table(spark, f"{ITEMS_SCHEMA}, doc_id int", [(7, "b", 1)])
    assert [
        row.n_hit for row in sort_by_key(find_contamination(docs_df, benchmark_df))
    ] == [0, 1, 1]
    assert drop_contaminated_documents(docs_df, benchmark_df).collect() == [rows[2]]
    assert drop_contaminated_documents(docs_df, benchmark_df.limit(0)).count() == 3
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
