"""Incremental detection of new rows in a feed.

A high-water mark on landing time is not reliable: one feed may lag behind the other, and a file may
be submitted long after it landed. Progress is therefore tracked per export, meaning the rows that
landed as one file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, count, struct, xxhash64

from rxtally.operators.frames import broadcast_if_small
from rxtally.operators.grouping import READ_ORDER

EXPORT_SCHEMA = "export struct<src_seq: bigint, landed_at: timestamp_ntz>, row_count bigint, checksum bigint"


def summarize_exports(feed_df: DataFrame) -> DataFrame:
    """Return a row count and checksum per `export`, used to detect added rows."""
    return feed_df.groupBy(_export_key()).agg(
        count("*").alias("row_count"), bit_xor(xxhash64("src_row")).alias("checksum")
    )


def filter_by_exports(feed_df: DataFrame, exports_df: DataFrame) -> DataFrame:
    """Return the rows that belong to the given exports."""
    export_keys_df = broadcast_if_small(exports_df.select("export"))
    return (
        feed_df.select("*", _export_key())
        .join(export_keys_df, "export", "left_semi")
        .drop("export")
    )


def get_new_rows(feed_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return rows whose read-order key is not in `processed_df`, comparing only changed exports."""
    changed_exports_df = summarize_exports(feed_df).subtract(
        summarize_exports(processed_df)
    )
    changed_files_df = broadcast_if_small(
        changed_exports_df.select("export.src_seq").distinct()
    )
    incoming_df, existing_df = (
        df.join(changed_files_df, "src_seq", "left_semi")
        for df in (feed_df, processed_df)
    )
    return incoming_df.join(
        broadcast_if_small(existing_df.select(*READ_ORDER)), [*READ_ORDER], "left_anti"
    )


def _export_key() -> Column:
    return struct("src_seq", "landed_at").alias("export")
