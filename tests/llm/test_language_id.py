"""Test Kneser-Ney models against a recursive reference, and language ID on held-out texts."""

import random
import re
from collections import Counter
from math import log2

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rxtally.llm.kneser_ney import compute_surprisals
from rxtally.llm.language_id import (
    drop_rejected_documents,
    fit_language_models,
    identify_languages,
)
from tests.llm.support import SYLLABLES, sort_by_key, documents, random_text, table

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages. The first two use the same alphabet.
SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "жи ко ля му нé 語 𐐨ы".split(),
}


def char_ngrams(text: str) -> list[str]:
    normalized = "   " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [normalized[i : i + 4] for i in range(len(normalized) - 3)]


def reference_cross_entropy(train_texts: list[str], text: str) -> float:
    counts = {
        4: Counter(
            ngram for train_text in train_texts for ngram in char_ngrams(train_text)
        )
    }
    for order in (3, 2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 2**-16
        order_counts = counts[len(ngram)]
        count_of_counts = Counter(order_counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        if not context_counts:
            return backoff_prob
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    return np.mean([-log2(probability(ngram)) for ngram in char_ngrams(text)])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(14)
    langs = list(SYLLABLES_BY_LANGUAGE) * 200
    return [
        (n, random_text(rng, rng.randint(6, 60), SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def models(spark, rows):
    invalid_rows = [(0, "qwxy qwxy", None), (0, None, "aa"), (0, "123 !", "dd")]
    return fit_language_models(table(spark, LABELLED_SCHEMA, rows[:450] + invalid_rows))


def test_cross_entropy_matches_reference(spark, rows, models):
    texts = ["BAKO, li 12 zaq!", "ba"]
    train_texts = [text for _, text, lang in rows[:450] if lang == "aa"]
    actual = sort_by_key(identify_languages(documents(spark, texts), models))
    expected = [reference_cross_entropy(train_texts, text) for text in texts]
    assert [row.cross_entropy for row in actual] == pytest.approx(expected, rel=1e-5)


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, rows, models):
    rng = random.Random(15)
    unknown_lang_rows = [
        (n, random_text(rng, 30, "the qu ick wh yf ox".split()), None)
        for n in range(20)
    ]
    docs_df = table(spark, LABELLED_SCHEMA, rows[450:] + unknown_lang_rows)
    for row in identify_languages(docs_df, models).collect():
        assert (
            row.lang_pred == row.lang
            or row.lang is None
            and row.lang_pred in SYLLABLES_BY_LANGUAGE
        )
        assert row.rejected == (row.lang is None) == (row.score < 0.5)
    assert sort_by_key(drop_rejected_documents(docs_df, models)) == rows[450:]


def test_keeps_rare_ngrams_regardless_of_language_count(spark):
    rng = random.Random(17)
    # One synthetic language with many rare n-grams, alongside many single-word languages.
    train_texts = [
        random_text(rng, 100, "abcdefghijklmnopqrstuvwxyz") for _ in range(40)
    ]
    rows = [(0, text, "rich") for text in train_texts] + [
        (0, "жи", f"l{n}") for n in range(150)
    ]
    models = fit_language_models(table(spark, LABELLED_SCHEMA, rows))
    text = train_texts[0][:40]
    actual = identify_languages(documents(spark, [text]), models).first()
    assert actual.cross_entropy == pytest.approx(
        reference_cross_entropy(train_texts, text), rel=1e-5
    )


def test_pruned_model_probabilities_sum_to_one(spark, rows):
    pruned = fit_language_models(table(spark, LABELLED_SCHEMA, rows), max_grams=600)
    for context in ("bak", " ba", "qqq"):
        packed_context = int.from_bytes(context.encode("utf-16-le"), "little")
        ngrams = np.arange(2**16, dtype=np.uint64) << 48 | packed_context
        assert np.exp2(-compute_surprisals(pruned.models, ngrams)).sum(
            axis=1
        ) == pytest.approx(1, abs=1e-5)


def test_handles_edge_case_long_and_duplicate_texts(spark, models):
    rng = random.Random(16)
    mostly_bb_text = (
        random_text(rng, 5000)
        + " "
        + random_text(rng, 200_000, SYLLABLES_BY_LANGUAGE["bb"])
    )
    docs_df = documents(spark, [None, "", "12 ?! 😀 ́", mostly_bb_text])
    actual = sort_by_key(
        identify_languages(
            docs_df.union(docs_df).withColumn("score", lit("own")), models
        )
    )
    assert actual[::2] == actual[1::2]
    assert [(row.lang_pred, row.score, row.rejected) for row in actual[:6]] == [
        ("und", 0, True)
    ] * 6
    assert actual[-1].lang_pred == "bb"


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = table(spark, LABELLED_SCHEMA, [(0, "ba ko", "zz"), (1, "ba ko", "aa")])
    predictions_df = identify_languages(docs_df, fit_language_models(docs_df))
    assert {row.lang_pred for row in predictions_df.collect()} == {"aa"}


def test_predicts_undetermined_without_training_data(spark):
    empty_df = table(spark, LABELLED_SCHEMA, [])
    models = fit_language_models(empty_df)
    assert (
        identify_languages(documents(spark, ["ba"]), models).first().lang_pred == "und"
    )
    assert identify_languages(empty_df, models).collect() == []
