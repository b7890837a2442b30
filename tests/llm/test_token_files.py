"""Tests for lossless token ID encoding and storage, and for corruption detection."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxtally.llm.range_coder import (
    MAX_BLOCK_IDS,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from rxtally.llm.token_files import read_token_files, write_token_files
from rxtally.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_key,
    documents,
    random_text,
    table,
    build_end_of_word_vocabulary,
)

END_OF_TEXT_ID = 1
TEXT_FRAGMENTS = [
    "Ab",
    " ",
    "\n",
    ".",
    "'s",
    "'",
    "7",
    "É",
    "́",
    "ΑΣ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@given(st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1)), st.integers(1, 200))
@settings(deadline=None, max_examples=40)
def test_encode_decode_round_trip(ids, repeats):
    assert decode_block(encode_block(np.array(ids * repeats))).tolist() == ids * repeats


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    noise = rng.integers(64, size=200_000)
    pairs = np.random.default_rng(1).permutation(64 * 64)[:150]
    streams = {
        6.5: noise,
        3.5: np.minimum(rng.geometric(0.3, len(noise)), 64),
        2.0: np.cumsum(noise % 2 + 1) % 64,
        1.5: np.resize(np.column_stack(np.divmod(pairs, 64)), len(noise)),
    }
    for max_bits_per_id, ids in streams.items():
        block = encode_block(ids)
        assert np.array_equal(decode_block(block), ids)
        assert 8 * len(block) / len(ids) < max_bits_per_id


def test_bigram_context_compresses_large_vocabulary():
    rng = np.random.default_rng(2)
    successors = rng.integers(5000, size=(5000, 8)).tolist()
    ids = [0]
    for choice in rng.integers(8, size=500_000).tolist():
        ids.append(successors[ids[-1]][choice])
    block = encode_block(np.array(ids))
    assert decode_block(block).tolist() == ids
    # An ID costs over 12 bits without context, and 3 once the previous ID's successors are known.
    assert 8 * len(block) / len(ids) < 6


def test_detects_truncation_or_corruption_at_any_offset():
    block = encode_block(np.arange(40) % 7)
    for offset in range(len(block)):
        # Simulate corruption by truncating the block or flipping a bit.
        for corrupted in (
            block[:offset],
            block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    encoder = TextEncoder(tokenizer_json, remembered_pieces=300)
    assert encoder.remembers == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_token_files_store_all_rows_in_order(spark, out_dir):
    rng = random.Random(5)
    tokenizer = Tokenizer.from_file(build_end_of_word_vocabulary())
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(200)) for _ in range(80)),
    ]
    rows = [
        (None, "ba"),
        (-(2**63), "ko"),
        (-5, "li"),
        (-5, "li"),
        (-5, "mu"),
        *enumerate(texts),
    ]
    shuffled_rows = [(*row, "own") for row in rng.sample(rows, len(rows))]
    docs_df = table(spark, "doc_id bigint, text string, start string", shuffled_rows)
    manifest_df = write_token_files(
        docs_df,
        out_dir,
        build_end_of_word_vocabulary(),
        END_OF_TEXT_ID,
        10_000,
        frame_bytes=3000,
    )

    stored_rows = sort_by_key(read_token_files(spark, out_dir), "start")
    start = 0
    assert manifest_df.count() > 2 and len(stored_rows) == len(rows)
    for row, (doc_id, text) in zip(stored_rows, rows):
        ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_TEXT_ID,
        ]
        assert tuple(row) == (doc_id, start, len(ids), ids)
        start += len(ids)

    # Simulate corruption by truncating one file.
    token_file = next(Path(out_dir).rglob("*.tokens"))
    token_file.write_bytes(token_file.read_bytes()[:-9])
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, out_dir).collect()


def test_text_longer_than_block_is_not_truncated(spark, out_dir):
    num_tokens = MAX_BLOCK_IDS + 10
    write_token_files(
        documents(spark, ["a " * num_tokens]),
        out_dir,
        build_end_of_word_vocabulary(),
        END_OF_TEXT_ID,
    )
    [row] = read_token_files(spark, out_dir, packed=True).collect()
    token_id = Tokenizer.from_file(build_end_of_word_vocabulary()).token_to_id("a</w>")
    assert np.array_equal(
        np.frombuffer(row.ids, "<u4"), [token_id] * num_tokens + [END_OF_TEXT_ID]
    )


def test_empty_input_replaces_previous_output(spark, out_dir):
    for texts in (["ba"], []):
        write_token_files(
            documents(spark, texts),
            out_dir,
            build_end_of_word_vocabulary(),
            END_OF_TEXT_ID,
        )
        assert read_token_files(spark, out_dir).count() == len(texts)
