"""Test the CRF against brute-force enumeration, and toxicity scoring on held-out documents."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rxtally.llm.arrays import lengths_to_offsets
from rxtally.llm.crf import ChainCRF
from rxtally.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_by_key,
    documents,
    random_text,
    table,
    words,
)

# Synthetic words used in place of real insults.
INSULTS = ["grumph", "snorkle", "blatwig", "fénwick"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize("cohesion", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(cohesion):
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(rng.integers(0, 8, 60))
    model = ChainCRF(rng.normal(0, 2, 30), -0.5, cohesion)
    features = rng.integers(30, size=(2, offsets[-1]))
    unary_marginals, pairwise_marginals = model.marginals(features, offsets)
    for start, end in pairwise(offsets):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        pairs = tags[:, 1:] * tags[:, :-1]
        scores = model.weights[features[:, start:end]].sum(axis=0) + model.bias
        potentials = np.exp(tags @ scores + cohesion * pairs.sum(axis=1))
        assert unary_marginals[start:end] == pytest.approx(
            potentials @ tags / potentials.sum()
        )
        assert pairwise_marginals[start:end][:-1] == pytest.approx(
            potentials @ pairs / potentials.sum()
        )


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Return random texts, with three insults in every fifth one."""
    rng, texts = random.Random(2), []
    for doc_id in range(500):
        doc_words = words(rng, rng.randint(10, 120)) + rng.choices(
            INSULTS, k=3 * (doc_id % 5 == 0)
        )
        texts.append(" ".join(rng.sample(doc_words, len(doc_words))))
    return texts


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(350)]
    edge_case_labels = [labels[0], (400, None), (None, 1), (9999, 1)]
    return fit_toxicity_model(
        documents(spark, corpus), table(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_predicts_labels_and_spans_for_held_out_documents(spark, corpus, model):
    for row in sort_by_key(score_toxicity(documents(spark, corpus), model))[350:]:
        assert row.predicted == (row.doc_id % 5 == 0) == (row.score >= 0.5)
        flagged_text = " ".join(row.text[span.start : span.end] for span in row.spans)
        assert flagged_text.split() == [
            word for word in row.text.split() if word in INSULTS
        ]


def test_scores_edge_case_long_and_duplicate_texts(spark, model):
    long_text = random_text(random.Random(3), 60_000)
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, long_text + " GRUMPH! ba snorkle" * 20]
    )
    scored_rows = sort_by_key(
        score_toxicity(docs_df.union(docs_df).withColumn("score", lit("own")), model)
    )
    assert scored_rows[::2] == scored_rows[1::2]
    assert [row.predicted for row in scored_rows[::2]] == [0] * (
        len(EDGE_CASE_TEXTS) + 1
    ) + [1]
    assert (
        scored_rows[0].score == 0
        and scored_rows[-1].spans[0].start == len(long_text) + 1
    )
    assert score_toxicity(docs_df.limit(0), model).collect() == []


def test_benign_prefix_of_insult_is_not_flagged(spark, corpus):
    texts = [
        f"{text} gru" if doc_id % 23 == 0 else text
        for doc_id, text in enumerate(corpus)
    ]
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(len(texts))],
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    assert (
        score_toxicity(documents(spark, ["gru ba gru ko gru"]), model)
        .first()
        .toxic_words
        < 0.3
    )


def test_learns_toxic_phrases_from_span_annotations(spark):
    rng, texts, labels = random.Random(4), [], []
    for doc_id in range(1500):
        prefix = random_text(rng, 60)
        is_toxic = doc_id % 3 == 0
        texts.append(
            f"{prefix} {['dim wug', 'dim', 'wug'][doc_id % 3]} {random_text(rng, 60)}"
        )
        labels.append(
            (doc_id, int(is_toxic), [(len(prefix) + 1, len(prefix) + 8)] * is_toxic)
        )
    schema = f"{LABELS_SCHEMA}, spans array<struct<start: bigint, end: bigint>>"
    model = fit_toxicity_model(
        documents(spark, texts), table(spark, schema, labels[:1400])
    )
    held_out = sort_by_key(score_toxicity(documents(spark, texts), model))[1400:]
    assert [row.predicted for row in held_out] == [
        toxic for _, toxic, _ in labels[1400:]
    ]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, corpus, labels):
    docs_df = documents(spark, corpus[:10])
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * 10
