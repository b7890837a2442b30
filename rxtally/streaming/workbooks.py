"""Streaming ingestion of register workbooks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from rxtally.operators.frames import broadcast_if_small, repartition_if_few_splits
from rxtally.sources.manifest import UNIT_KEY
from rxtally.sources.tables import REGISTER_WORKBOOKS
from rxtally.sources.workbooks import (
    REGISTER_EXPORT_LAYOUT,
    data_rows,
    decode_workbooks,
    get_file_outcomes,
    get_rejected_files,
    with_digest,
)
from rxtally.storage import resolve_output_folder
from rxtally.streaming import tables
from rxtally.streaming.runner import run_stream


def stream_register_workbooks(
    files_df: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Append each distinct workbook's lines to `<folder>/lines` and return the per-unit load summary.

    `loaded_files` records the digest of every loaded file, so duplicates are skipped across batches.
    Unreadable files are written to `quarantine/register_files` and do not fail the stream.
    """
    spark = files_df.sparkSession
    decoded_df = decode_workbooks(
        with_digest(repartition_if_few_splits(files_df, "file_id")),
        REGISTER_EXPORT_LAYOUT,
    )
    lines_table = tables.LOADED_LINES.open(spark, folder)
    files_table = tables.LOADED_FILES.open(spark, folder)
    quarantine_table = tables.REJECTED_FILES.open(spark, folder)
    summary_table = tables.UNIT_LOAD_SUMMARY.open(spark, folder)

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        outcomes_df = get_file_outcomes(batch_df)
        readable_df = outcomes_df.filter(isnull("error"))
        deduplicated_df = readable_df.groupBy(tables.FILE_DEDUP_KEY).agg(
            F.min("file_id").alias("file_id")
        )
        existing_df = files_table.read(
            before=batch_id, keys=deduplicated_df.select(tables.FILE_DEDUP_KEY)
        )
        files_table.upsert(
            batch_id,
            deduplicated_df.join(existing_df, tables.FILE_DEDUP_KEY, "left_anti"),
        )
        is_new = lit(True).alias("is_new")
        new_files_df = broadcast_if_small(
            files_table.changes(batch_id).select("file_id", is_new)
        )
        lines_table.upsert(
            batch_id, data_rows(batch_df).join(new_files_df, "file_id", "left_semi")
        )
        quarantine_table.upsert(batch_id, get_rejected_files(batch_df))
        summary_table.upsert(
            batch_id,
            _summarize_files_by_unit(outcomes_df.join(new_files_df, "file_id", "left")),
        )

    run_stream(decoded_df, process_batch, folder, every)
    return summary_table.read()


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each register workbook exactly once and maintain running load totals per unit."""
    folder = resolve_output_folder(spark, out_dir, "stream_workbook_ingest")
    return stream_register_workbooks(
        REGISTER_WORKBOOKS.stream(spark, data_dir), folder, every
    )


def _summarize_files_by_unit(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.groupBy(UNIT_KEY).agg(
        count("*").alias("file_count"),
        count("error").alias("broken_files"),
        count_if(isnull("error") & isnull("is_new")).alias("repeat_files"),
        F.sum(when(col("is_new"), col("data_rows")).otherwise(0)).alias("line_count"),
    )
