"""Parquet outputs. Each function writes a named table in a job's folder and reads it back."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from rxtally.functions.layout import file_safe
from rxtally.operators.frames import union_all

log = logging.getLogger(__name__)

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def overwrite_table(
    df: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with `df`. To recover from an interrupted write, rerun the job."""
    path = f"{folder}/{table}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def overwrite_table_by_category(
    df: DataFrame, folder: str, table: str, category_col: str, kinds: int
) -> DataFrame:
    """Overwrite a table partitioned by a low-cardinality column with `kinds` distinct values.

    Each task keeps one writer open per value. By default, Spark would sort all the task's rows.
    """
    conf = df.sparkSession.conf
    original_max_writers = conf.get(_MAX_WRITERS_CONF)
    # Spark falls back to sorting as soon as the limit is reached.
    conf.set(_MAX_WRITERS_CONF, max(kinds + 1, int(original_max_writers)))
    try:
        return overwrite_table(df, folder, table, [category_col])
    finally:
        conf.set(_MAX_WRITERS_CONF, original_max_writers)


def overwrite_table_by_owner(
    df: DataFrame, folder: str, table: str, owner_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Overwrite a table partitioned by `owner_col`, such as a department or a cabinet.

    Partition folders use a sanitized form of the name; the original value stays in the data. Each
    file is sorted by `order_by`. There is no shuffle, so the caller controls the number of files.
    """
    partition_col = f"{owner_col}_folder"
    with_partition_df = df.withColumn(partition_col, file_safe(col(owner_col)))
    sorted_df = with_partition_df.sortWithinPartitions(partition_col, *order_by)
    return overwrite_table(sorted_df, folder, table, [partition_col]).drop(
        partition_col
    )


def report_dropped_rows(
    counts_by_feed: Mapping[str, DataFrame], folder: str
) -> DataFrame:
    """Write and log dropped-row counts per feed, from DataFrames with `reason` and `row_count`.

    Dropped rows affect the compliance metric, so every job that cleans a feed writes this report.
    """
    feed_dfs = (
        df.select(lit(feed).alias("feed"), "reason", "row_count")
        for feed, df in counts_by_feed.items()
    )
    dropped_df = union_all(*feed_dfs).filter(isnotnull("reason"))
    counts_df = dropped_df.groupBy("feed", "reason").agg(
        F.sum("row_count").alias("row_count")
    )
    report_df = overwrite_table(counts_df, folder, "dropped_rows")
    if log.isEnabledFor(logging.INFO):
        # Safe to collect: there are at most five reasons per feed.
        log.info("Dropped rows: %s", sorted(map(tuple, report_df.collect())))
    return report_df
