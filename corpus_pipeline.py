"""Pipeline that turns raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last returns a DataFrame with the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rxtally.llm.decontamination import drop_contaminated_documents
from rxtally.llm.language_id import drop_rejected_documents, fit_language_models
from rxtally.llm.minhash import drop_near_duplicates
from rxtally.llm.mixing import mix_sources
from rxtally.llm.queries import publish_tokens, read_table, rotating_weights
from rxtally.sinks.tables import overwrite_table
from rxtally.storage import resolve_output_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the language models fitted on the corpus."""
    return drop_rejected_documents(docs, fit_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping each cluster's lowest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-gram with a benchmark item or contain all of a shorter one."""
    return drop_contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the mixture weights, trimming each to its sampled blocks."""
    mixed_df = mix_sources(docs, rotating_weights).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Publish the token files and return each document's location in them."""
    return publish_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each result as a table named after its stage."""
    output_folder = resolve_output_folder(spark, out_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = overwrite_table(stage(spark, docs, sf_dir), output_folder, name)
    return docs
