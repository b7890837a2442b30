"""Run streaming queries that write to stored tables with exactly-once semantics.

Rows can arrive weeks late and must not be dropped, so the streams set no watermark and their state
grows with the number of keys. State is stored on disk in RocksDB unless the session overrides it.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from rxtally.storage import scratch_folder

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    updates_df: DataFrame,
    process_batch: Callable[[int, DataFrame], None],
    folder: str,
    every: str | None,
    precompute: bool = True,
) -> None:
    """Run the stream, calling `process_batch` with each micro-batch's ID and updated rows.

    If `every` is None, the call returns once all available data is processed; with a trigger
    interval such as "1 minute" it keeps running. Progress is checkpointed to `<folder>/checkpoint`.
    On restart Spark replays the unfinished batch with the same ID, so `process_batch` must be
    idempotent.

    With `precompute`, each batch is first materialized to a scratch table. This updates the
    streaming state exactly once, whether `process_batch` reads the rows many times or not at all.
    It can be disabled for a stateless stream whose rows are read once.
    """
    spark = updates_df.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not precompute:
            process_batch(batch_id, batch_df)
            return
        with scratch_folder(spark) as scratch_dir:
            batch_df.write.parquet(f"{scratch_dir}/batch")
            process_batch(
                batch_id,
                spark.read.schema(batch_df.schema).parquet(f"{scratch_dir}/batch"),
            )

    writer = (
        updates_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(on_batch)
    )
    with _use_rocksdb_state_store(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle every duplicate of a key to one task, whereas an aggregation
    combines them map-side. A key is new if its earliest and latest batch timestamps are equal.
    """
    timestamped_df = df.select(*columns, current_timestamp().alias("batch_time"))
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped_df.groupBy(*columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply RocksDB defaults. A query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
