"""Bucketed intermediate tables, which can be grouped and joined by key without another shuffle."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from rxtally.operators.frames import union_all
from rxtally.operators.grouping import first_row_per_group

# Small enough for one task to sort comfortably in memory.
ROWS_PER_BUCKET = 500_000

_SAMPLES_PER_BUCKET = 200


@dataclass(frozen=True)
class Buckets:
    """Layout for bucketing a table by `key`. It affects performance, never the result."""

    key: str
    count: int
    busy_keys: list

    @classmethod
    def to_fit(cls, df: DataFrame, key: str, key_expr: Column) -> "Buckets":
        """Choose a bucket count for `df` and sample it for hot keys that would fill a bucket."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        fraction = min(_SAMPLES_PER_BUCKET / ROWS_PER_BUCKET, 1.0)
        sample_counts_df = (
            df.sample(fraction, seed=0).groupBy(key_expr.alias(key)).count().dropna()
        )
        hot_key_rows = sample_counts_df.filter(
            col("count") > fraction * ROWS_PER_BUCKET
        ).collect()
        return cls(
            key,
            max(parallelism, df.count() // ROWS_PER_BUCKET + 1),
            [row[key] for row in hot_key_rows],
        )

    def fold_busy(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Pre-aggregate the hot keys with `first_row_per_group` to avoid skewed tasks."""
        if not self.busy_keys:
            return df
        is_hot_key = col(self.key).isin(self.busy_keys).eqNullSafe(True)
        return union_all(
            df.filter(~is_hot_key),
            first_row_per_group(df.filter(is_hot_key), [self.key, *keys]),
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by key into one partition per bucket."""
        return df.repartition(self.count, self.key)

    def keep(self, partitioned_df: DataFrame, output_dir: str) -> DataFrame:
        """Like `materialize`, but write a bucketed table so that Spark retains the partitioning."""
        spark = partitioned_df.sparkSession
        table_name = _generate_unique_name()
        writer = partitioned_df.write.format("parquet").bucketBy(self.count, self.key)
        writer.saveAsTable(
            table_name, path=f"{output_dir}/{table_name}", compression="zstd"
        )
        try:
            return spark.table(table_name)
        finally:
            # The table is external, so dropping it removes only the catalog entry.
            spark.sql(f"DROP TABLE {table_name}")


def materialize(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` to Parquet and read it back, using far less storage than a checkpoint."""
    path = f"{output_dir}/{_generate_unique_name()}"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _generate_unique_name() -> str:
    return f"rxtally_{uuid.uuid4().hex}"
