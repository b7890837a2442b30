"""Test that source mixing meets its targets and its blocks, documents and usage are consistent."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rxtally.llm.mixing import (
    BlockSchedule,
    compute_capped_targets,
    mix_sources,
    permute_indices,
)
from rxtally.llm.queries import rotating_weights
from tests.llm.support import sort_by_key, table
from tests.support.tables import get_physical_plan

SCHEMA = "doc_id bigint, source string, text string, size string, row int"


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_targets([10, 100, 1000], [5, 2, 1], 1110, 3) == [30, 300, 780]
    assert compute_capped_targets([0, 50, 50], [5, 3, 1], 100, 3) == [0, 75, 25]
    assert compute_capped_targets([10, 90], [1, 0], 100, 3) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 256, 1000])
def test_each_key_produces_a_permutation(size):
    first, second = (
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1 << 40, 1 << 50)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or sorted(first) != first != second


@given(st.lists(st.tuples(st.integers(0, 90), st.floats(0, 3)), min_size=1, max_size=5))
@settings(deadline=None, max_examples=50)
def test_slots_meet_quotas_without_duplicates_within_an_epoch(sources):
    sizes, quotas = np.array([(size, int(size * epochs)) for size, epochs in sources]).T
    schedule = BlockSchedule(sizes, quotas, block_words=8, shard_blocks=5, seed=1)
    shards = [schedule.slots(shard).to_pylist() for shard in range(schedule.shards)]
    assert all(
        sorted(slot["slot"] for slot in shard) == [0, 1, 2, 3, 4]
        for shard in shards[:-1]
    )
    slots = sum(shards, [])
    assert len(
        {(slot["source_no"], slot["epoch"], slot["block"]) for slot in slots}
    ) == len(slots)
    for source, (size, quota) in enumerate(zip(sizes, quotas)):
        source_slots = [slot for slot in slots if slot["source_no"] == source]
        assert sum(slot["length"] for slot in source_slots) == quota
        assert all(8 * slot["block"] + slot["length"] <= size for slot in source_slots)


def test_each_shard_approximates_target_proportions():
    schedule = BlockSchedule(
        np.array([10**6] * 2), np.array([30_000, 10_000]), 1, 1000, seed=0
    )
    slots = pa.Table.from_batches(
        map(schedule.slots, range(schedule.shards))
    ).to_pandas()
    proportions = slots.groupby("shard")["source_no"].mean()
    assert proportions.between(0.17, 0.33).all() and proportions.nunique() > 10


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build rows whose words encode their doc ID and position. `tiny` hits its cap; `blank` is empty."""
    rng = random.Random(6)
    sizes = [("large", 3000), ("tiny", 7), ("blank", 0), *[(None, 40)] * 10]
    sizes += [
        (rng.choice(["large", "large", "é"]), rng.randrange(60)) for _ in range(80)
    ]
    generated_rows = [
        (
            doc_id,
            source,
            "".join(f"{doc_id}/{i}" + rng.choice(" \n") for i in range(size)),
            "own",
            0,
        )
        for doc_id, (source, size) in enumerate(sizes)
    ]
    return [*generated_rows, (200, "large", None, "own", 0)]


def run_mix_sources(docs_df):
    return mix_sources(docs_df, rotating_weights, block_words=16, shard_blocks=20)


def test_usage_blocks_and_documents_match_targets(spark, rows):
    mix = run_mix_sources(table(spark, SCHEMA, rows + rows[:5]))
    usage = sort_by_key(mix.usage())
    assert [row.size for row in usage] == [len((row[2] or "").split()) for row in rows]
    sources = ["blank", "large", "tiny", "é", None]
    sizes = [
        sum(row.size for row in usage if row.source == source) for source in sources
    ]
    targets = compute_capped_targets(sizes, [5, 2, 1, 5, 2], sum(sizes), 3)
    for source, size, target in zip(sources, sizes, targets):
        source_usage = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_usage} == {
            (size, target)
        }
        assert sum(row.taken for row in source_usage) == round(target)

    blocks = mix.blocks().collect()
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert max(block_word_counts.values()) == 3
    assert sum(len(block.words) != 16 for block in blocks) <= 3 * len(sources)
    sampled_words_by_doc = Counter(
        int(word.split("/")[0]) for word in block_word_counts.elements()
    )
    assert [row.taken for row in usage] == [
        sampled_words_by_doc[row.doc_id] for row in usage
    ]
    mixed_docs = mix.documents().collect()
    assert (
        Counter(word for row in mixed_docs for word in row.text.split())
        == block_word_counts
    )
    assert [tuple(row) for row in mixed_docs if row.source == "tiny"] == [rows[1]] * 3


def test_mix_is_independent_of_partitioning_and_row_order(spark, rows):
    expected = sort_by_key(run_mix_sources(table(spark, SCHEMA, rows)).usage())
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "70")
    assert (
        sort_by_key(
            run_mix_sources(
                table(other_session, SCHEMA, rows[::-1]).repartition(5)
            ).usage()
        )
        == expected
    )


def test_slots_are_never_broadcast(spark, rows):
    pieces_df = run_mix_sources(table(spark, SCHEMA, rows)).pieces
    [block_join] = re.findall(
        r"(\w+Join) \[source_no\S+ block", get_physical_plan(pieces_df)
    )
    assert block_join == "SortMergeJoin"


def test_unweighted_sources_and_empty_input_produce_no_rows(spark, rows):
    tiny_only_mix = mix_sources(table(spark, SCHEMA, rows), {"tiny": 1}, max_epochs=2)
    assert [row.doc_id for row in tiny_only_mix.documents().collect()] == [1, 1]
    empty_mix = run_mix_sources(table(spark, SCHEMA, []))
    assert (
        empty_mix.usage().collect()
        == empty_mix.blocks().collect()
        == empty_mix.documents().collect()
        == []
    )
