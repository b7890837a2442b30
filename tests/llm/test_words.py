"""Test the vectorised word and shingle helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxtally.llm.arrays import chunk_slices
from rxtally.llm.sampling import collect_training_sample
from rxtally.llm.shingles import ShingleSets
from rxtally.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, TokenizedTexts
from tests.llm.support import documents

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "語",
    "😀",
    " ",
    "\n",
    ",",
    "\x00",
    "abcdefgh",
    "x" * 31,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@given(TEXTS)
@settings(deadline=None)
def test_tokens_match_regex_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    matches = [
        list(re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")) for text in texts
    ]
    expected_tokens = [
        match[0].encode().lower() for text_matches in matches for match in text_matches
    ]
    assert tokenized.counts().tolist() == [
        len(text_matches) for text_matches in matches
    ]
    assert tokenized.spellings().to_pylist() == expected_tokens
    indices = np.arange(len(tokenized))
    expected_spans = [
        match.span() for text_matches in matches for match in text_matches
    ]
    assert list(zip(*tokenized.character_spans(indices, indices + 1))) == expected_spans
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected_tokens))
        == len(set(zip(hashes, expected_tokens)))
    )


@given(TEXTS)
@settings(deadline=None)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts):
    shingles = ShingleSets(
        TokenizedTexts(pa.array(texts, pa.string()), WHITE_SPACE), width=2
    )
    hashed = [
        set(shingles.values[a:b].tolist())
        for a, b in zip(shingles.bounds, shingles.bounds[1:])
    ]
    token_lists = [(text or "").encode().lower().split() for text in texts]
    expected = [
        {tuple(tokens[i : i + 2]) for i in range(max(len(tokens) - 1, bool(tokens)))}
        for tokens in token_lists
    ]
    assert shingles.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_chunks_cover_all_rows_within_budget(sizes, budget):
    chunks = [sizes[chunk] for chunk in chunk_slices(np.array(sizes, int), budget)]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk[:-1]) <= budget for chunk in chunks)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = documents(spark, ["x" * 100] * 200 + [None, "", "y" * 900])
    strata = [
        docs_df.select("doc_id").filter(f"doc_id % 2 = {parity}") for parity in (0, 1)
    ]
    assert (
        len(collect_training_sample(docs_df, strata, max_rows=7, max_bytes=10**6)) <= 14
    )
    byte_limited_sample = collect_training_sample(
        docs_df, strata, max_rows=500, max_bytes=1000
    )
    assert byte_limited_sample["text"].to_pylist() == ["x" * 100] * 20
    assert (
        collect_training_sample(
            docs_df.union(docs_df).repartition(5), strata, 500, 1000
        )
        == byte_limited_sample
    )
