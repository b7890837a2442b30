"""Test per-section token counts against a reference built on Hugging Face tokenizer offsets."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from rxtally.llm.token_attribution import (
    ATTRIBUTION_RULES,
    attribute_tokens,
    concat_fields_with_sections,
)
from rxtally.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_key,
    documents,
    random_text,
    table,
)

SECTIONED_DOCS_SCHEMA = "doc_id bigint, text string, parts array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def ranks() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("byte_bpe_50k.json")
    )
    reference_tokenizer.post_processor, reference_tokenizer.encode_special_tokens = (
        None,
        True,
    )
    return reference_tokenizer


def counted(
    tokenizer: Tokenizer, text: str, spans: list[tuple], rule: str
) -> list[tuple]:
    counts = [[0, 0] for _ in spans]
    for start, end in tokenizer.encode(text).offsets:
        overlaps = [
            min(end, span_end) - max(start, span_start)
            for span_start, span_end in spans
        ]
        if overlapping := [
            section for section, overlap in enumerate(overlaps) if overlap > 0
        ]:
            majority_section = overlaps.index(max(overlaps))
            assigned_section = {
                "first": overlapping[0],
                "last": overlapping[-1],
                "majority": majority_section,
            }[rule]
            counts[assigned_section][0] += 1
            counts[assigned_section][1] += overlaps[assigned_section] < end - start
    return [(*span, *count) for span, count in zip(spans, counts)]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_attribution_matches_reference_for_each_rule(spark, ranks, tokenizer, rule):
    rng, rows = random.Random(10), []
    for doc_id in range(120):
        text = random_text(
            rng,
            rng.randrange(15),
            ["the", "ation", "é", "語", "😀", "\n", "<|endoftext|>"],
        )
        boundaries = sorted(rng.choices(range(len(text) + 1), k=rng.randrange(25)))
        rows.append(
            (
                doc_id,
                text,
                [
                    ("part", *span)
                    for span in pairwise(boundaries)
                    if rng.random() < 0.8
                ],
            )
        )
    result_df = attribute_tokens(
        table(spark, SECTIONED_DOCS_SCHEMA, rows), ranks, col("parts"), rule
    )
    for row in result_df.collect():
        expected = counted(tokenizer, row.text, [part[1:] for part in row.parts], rule)
        assert [section[1:] for section in row.section_tokens] == expected
        assert row.n_tokens == len(tokenizer.encode(row.text))
        assert row.n_unattributed == row.n_tokens - sum(
            count for _, _, count, _ in expected
        )


def test_line_sections_cover_all_tokens_of_edge_case_and_long_texts(
    spark, ranks, tokenizer
):
    long_texts = [
        random_text(random.Random(11), 50_000),
        " " * 1_100_000 + "x",
        "ab" * 200_000,
    ]
    texts = [*EDGE_CASE_TEXTS, *long_texts, "one\n\n\ntwo\n"]
    result = sort_by_key(attribute_tokens(documents(spark, texts), ranks))
    assert [row.n_tokens for row in result] == [
        len(tokenizer.encode(text or "")) for text in texts
    ]
    assert {row.n_unattributed for row in result} == {0} and result[
        0
    ].section_tokens == []
    expected_lines = [
        ("1", 0, 4, 2, 1),
        ("2", 4, 5, 0, 0),
        ("3", 5, 6, 1, 0),
        ("4", 6, 10, 2, 0),
    ]
    assert result[-1].section_tokens == expected_lines


def test_clips_invalid_section_bounds(spark, ranks):
    parts = [("late", 4, 99), ("early", None, 5), ("backwards", 3, 1), (None, 50, None)]
    docs_df = table(
        spark,
        SECTIONED_DOCS_SCHEMA,
        [(0, "a b c d", parts), (1, "e", None), (2, None, parts[:1])],
    )
    result = sort_by_key(attribute_tokens(docs_df, ranks, col("parts")))
    expected_sections = [
        ("early", 0, 5, 3),
        ("backwards", 5, 5, 0),
        ("late", 5, 7, 1),
        (None, 7, 7, 0),
    ]
    assert [section[:4] for section in result[0].section_tokens] == expected_sections
    assert [(row.n_tokens, row.n_unattributed) for row in result] == [
        (4, 0),
        (1, 1),
        (0, 0),
    ]


def test_handles_field_sections_duplicate_rows_column_collisions_and_empty_input(
    spark, ranks
):
    records_df = table(
        spark, "title string, n_tokens string", [("Hello", "world again")] * 2
    )
    null_string = lit(None).cast("string")
    text, sections = concat_fields_with_sections(
        " ", title=col("title"), body=col("n_tokens"), note=null_string
    )
    docs_df = records_df.withColumn("text", text)
    first, second = attribute_tokens(docs_df, ranks, sections).collect()
    assert first == second and (first.n_tokens, first.n_unattributed) == (4, 1)
    counts = [
        (section.n_tokens, section.n_crossing) for section in first.section_tokens
    ]
    assert counts == [(1, 0), (2, 1), (0, 0)]
    assert attribute_tokens(docs_df.limit(0), ranks).collect() == []
