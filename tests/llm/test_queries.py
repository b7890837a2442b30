"""End-to-end tests for the corpus queries and pipeline on full tables."""

import runpy
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rxtally.llm import queries
from rxtally.sql import build_duckdb_sql
from tests.llm.support import build_end_of_word_vocabulary
from tests.support.brute_force import roc_area
from tests.support.tables import assert_same_rows


def run_in_duckdb(query_name: str, documents: pd.DataFrame, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.register("documents", documents)
    connection.register("benchmark", pd.read_parquet(f"{data_dir}/benchmark.parquet"))
    return connection.sql(build_duckdb_sql(query_name)).to_arrow_table()


@pytest.fixture(scope="module")
def corpus(hospital) -> str:
    """Return the corpus data directory, which is shared with the hospital tables."""
    return hospital


@pytest.fixture(scope="module")
def documents(corpus) -> pd.DataFrame:
    return pd.read_parquet(f"{corpus}/documents.parquet")


@pytest.mark.parametrize(
    "query", [queries.benchmark_leaks, queries.near_duplicate_documents]
)
def test_query_matches_duckdb_sql(spark, corpus, documents, query):
    assert_same_rows(
        query(spark, corpus), run_in_duckdb(query.__name__, documents, corpus)
    )


def test_cli_help_lists_queries(monkeypatch, capsys):
    monkeypatch.setattr("sys.argv", ["rxtally.llm", "--help"])
    with pytest.raises(SystemExit, match="0"):
        runpy.run_module("rxtally.llm", run_name="__main__")
    help_text = capsys.readouterr().out
    assert "benchmark_leaks" in help_text and "read_table" not in help_text


def test_predicts_toxicity_of_held_out_documents(spark, corpus, documents, tmp_path):
    labels = pd.read_parquet(f"{corpus}/labels.parquet")
    is_held_out = labels["doc_id"].map(
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    # Flip the held-out labels so that the test fails if they leak into training.
    labels.assign(toxic=labels["toxic"] ^ is_held_out.astype("int32")).to_parquet(
        tmp_path / "labels.parquet"
    )
    documents.to_parquet(tmp_path / "documents.parquet")
    scores = queries.toxicity_scores(spark, str(tmp_path)).toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    assert (len(scores), len(held_out)) == (len(documents), is_held_out.sum())
    assert roc_area(held_out["toxic"] == 1, held_out["score"]) >= 0.85
    assert (held_out["toxic"] == held_out["predicted"]).mean() >= 0.95


def test_identifies_languages_of_held_out_documents(spark, corpus, documents):
    predictions = queries.document_languages(spark, corpus).toPandas().merge(documents)
    held_out = predictions[predictions["held_out"]]
    assert (
        len(predictions) == len(documents) and predictions["score"].between(0, 1).all()
    )
    assert (held_out["lang_pred"] == held_out["lang"]).mean() >= 0.99
    assert held_out["rejected"].mean() <= 0.02


def test_line_token_counts_sum_to_document_totals(spark, corpus, documents):
    lines_by_doc = queries.line_token_counts(spark, corpus).toPandas().groupby("doc_id")
    assert lines_by_doc["n_tokens"].sum().equals(lines_by_doc["doc_tokens"].max())
    assert (
        lines_by_doc["end"].max().tolist()
        == documents.sort_values("doc_id")["text"].str.len().tolist()
    )


def test_pipeline_applies_every_stage(spark, corpus, documents, tmp_path):
    # Add synthetic texts that should be rejected: an unknown script, one without letters and a null.
    invalid_docs = pd.DataFrame(
        {"doc_id": [-1, -2, -3], "text": ["жи ко ля му " * 20, "1 2 3", None]}
    )
    input_docs = pd.concat([documents, invalid_docs.assign(n_chars=0)])
    input_docs.to_parquet(tmp_path / "documents.parquet", index=False)
    pd.read_parquet(f"{corpus}/benchmark.parquet").to_parquet(
        tmp_path / "benchmark.parquet"
    )
    tokens = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).toPandas()
    stages = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(stage.columns) == list(documents.columns) for stage in stages)
    lang_filtered, deduplicated, decontaminated, mixed = stages

    assert lang_filtered["doc_id"].min() >= 0 and len(lang_filtered) >= 0.98 * len(
        documents
    )
    groups = run_in_duckdb(
        "near_duplicate_documents", lang_filtered, corpus
    ).to_pandas()
    kept_ids = set(groups[groups["kept"]]["doc_id"])
    assert set(deduplicated["doc_id"]) <= kept_ids and 0.98 * len(kept_ids) <= len(
        deduplicated
    ) < len(lang_filtered)
    contamination = run_in_duckdb("benchmark_leaks", deduplicated, corpus).to_pandas()
    assert contamination["contaminated"].any()
    assert set(decontaminated["doc_id"]) == set(
        contamination[~contamination["contaminated"]]["doc_id"]
    )

    word_counts = [
        stage["text"].map(lambda text: len(text.encode().split())).sum()
        for stage in stages
    ]
    assert abs(word_counts[3] - word_counts[2]) <= decontaminated["source"].nunique()
    assert (
        mixed["doc_id"].nunique() < len(decontaminated)
        and 1 < mixed["doc_id"].value_counts().max() <= 3
    )
    assert mixed["n_chars"].equals(mixed["text"].str.len())

    encodings = Tokenizer.from_file(build_end_of_word_vocabulary()).encode_batch(
        mixed["text"].tolist()
    )
    expected_checksums = (
        zlib.crc32(np.array([*encoding.ids, 1], "<u4")) for encoding in encodings
    )
    actual_checksums = Counter(zip(tokens["doc_id"], tokens["ids_crc32"]))
    assert actual_checksums == Counter(zip(mixed["doc_id"], expected_checksums))
