"""Queries that run each corpus operator on a full input table with production settings."""

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    inline_outer,
    length,
    sha2,
    size,
    to_json,
)

from rxtally.llm.decontamination import find_contamination
from rxtally.llm.language_id import fit_language_models, identify_languages
from rxtally.llm.main_text import extract_main_text, fit_block_labeller
from rxtally.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from rxtally.llm.mixing import mix_sources
from rxtally.llm.nn_descent import find_embedding_duplicates
from rxtally.llm.token_attribution import attribute_tokens
from rxtally.llm.token_files import read_token_files, write_token_files
from rxtally.llm.tokenizing import resolve_tokenizer_path
from rxtally.llm.toxicity import fit_toxicity_model, score_toxicity
from rxtally.operators.frames import repartition_if_few_splits
from rxtally.storage import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_ID = 1
TOKEN_COUNT_VOCABULARY = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet corpus table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source by cycling through `SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    contamination = find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and spans, holding out 20% of labels from training."""
    is_held_out = _is_in_fold(0, of=5)
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", "toxic")
    )
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "toxic_words",
        to_json("spans").alias("spans"),
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as range-coded token ids and read back a summary of each document."""
    return publish_tokens(read_table(spark, data_dir, "documents"), out_dir)


def publish_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    folder = resolve_output_folder(docs.sparkSession, out_dir, "token_files")
    write_token_files(
        docs, folder, resolve_tokenizer_path(TRAINING_VOCABULARY, tokenizer_dir), END_ID
    )
    stored_tokens = read_token_files(docs.sparkSession, folder, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used from each document when mixing sources with the production weights."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).usage()


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        repartition_if_few_splits(pages, "page_id"), fit_block_labeller(pages)
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document line. A document with no lines gets one row of zeros."""
    tokenizer_path = resolve_tokenizer_path(TOKEN_COUNT_VOCABULARY, tokenizer_dir)
    token_counts = attribute_tokens(_read_documents(spark, data_dir), tokenizer_path)
    lines = token_counts.select(
        "doc_id", col("n_tokens").alias("doc_tokens"), inline_outer("section_tokens")
    )
    numeric_columns = ["start", "end", "n_tokens", "n_crossing", "doc_tokens"]
    numbered_lines = lines.select(
        "doc_id", col("name").cast("long").alias("line"), *numeric_columns
    )
    return numbered_lines.fillna(0, ["line", *numeric_columns])


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, of=4)
    predictions = identify_languages(
        docs, fit_language_models(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
        "cross_entropy",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate embeddings within each label at a cosine similarity threshold of 0.93."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_splits(read_table(spark, data_dir, "documents"), "doc_id")


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
