"""Merge-on-read tables that support batch upserts on plain Parquet."""

from collections import defaultdict
from collections.abc import Callable, Collection
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import LongType, StructField, StructType

from rxtally.functions.dates import week_start
from rxtally.operators.frames import broadcast_if_small, empty_df
from rxtally.sinks.versions import Versions
from rxtally.storage import list_child_names, create_folder

MergeFn = Callable[[DataFrame], DataFrame]

BATCHES_PER_SNAPSHOT = 16

_WEEK_PARTITION_PREFIX = "week="
_UNDATED_PARTITION = "undated"


def latest_by_key(*keys: str) -> MergeFn:
    """Return a merge function that keeps only the latest batch's rows for each key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*keys))
        return df.withColumn("last", latest_batch).filter("batch = last").drop("last")

    return merge


def sum_by_key(*keys: str) -> MergeFn:
    """Return a merge function that sums the counts for each key across batches."""

    def merge(df: DataFrame) -> DataFrame:
        count_cols = df.drop(*keys, "batch").columns
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in count_cols))

    return merge


class UpsertTable:
    """A table that takes numbered batches of changes, each exactly once and all or nothing.

    A batch is stored beside the earlier ones, so its cost depends on its own size only. Readers
    get the batches combined by `merge`, which sees their number in the column `batch`; without a
    `merge` the table is append-only. Every so often the merged rows are kept as a snapshot, so that
    a reader never has more than a few batches to combine.

    With `day`, rows are filed under the week of that expression, which must follow from the keys of
    `merge`. Weeks are then read, compacted and replaced one by one. Otherwise all rows are one
    week.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge_fn: MergeFn | None = None,
        day: Column | str | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge_fn
        self.day = day
        self.batches_per_snapshot = batches_per_snapshot
        self._changes = Versions(spark, f"{folder}/changes")
        self._snapshots = Versions(spark, f"{folder}/snapshots")
        self._listed_weeks: dict[str, list[str]] = {}

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return list(self._changes.finished)

    def next_batch(self) -> int:
        """Return the next batch ID after all committed batches and snapshots."""
        return max(self._changes.finished + self._snapshots.finished, default=-1) + 1

    def weeks_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct week partitions of `df`. The list is small at any row count."""
        if self.day is None:
            return [_UNDATED_PARTITION]
        return [week for (week,) in df.select(self._week()).distinct().collect()]

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed. Batch IDs must be increasing."""
        if batch_id in self.batches():
            return
        self._write(self._changes, batch_id, df)
        paths_by_week = self._folders(inf) if self.merge else {}
        if weeks_to_compact := [
            week
            for week in paths_by_week
            if len(paths_by_week[week]) > self.batches_per_snapshot
        ]:
            self._write(
                self._snapshots,
                batch_id,
                self.read(weeks=weeks_to_compact),
                weeks_to_compact,
            )

    def replace_weeks(self, weeks: Collection[str], df: DataFrame) -> None:
        """Atomically overwrite the `weeks` partitions with `df`, whose rows must fall in them."""
        self._write(self._snapshots, self.next_batch(), df, weeks)

    def read(
        self,
        before: float = inf,
        keys: DataFrame | None = None,
        weeks: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table or selected `weeks`, optionally as it was before batch `before`.

        If `keys` is given, only matching rows are read. It holds values for a subset of the key
        columns, which must be enough to evaluate `day`. The filter is applied before the merge, so
        a small batch does not shuffle a large table.
        """
        paths_by_week = self._folders(before)
        if keys is not None and paths_by_week:
            weeks = self.weeks_of(keys)
        selected_weeks = list(paths_by_week) if weeks is None else weeks
        df = self._scan(
            [path for week in selected_weeks for path in paths_by_week[week]]
        )
        if keys is not None and paths_by_week:
            df = df.join(broadcast_if_small(keys), keys.columns, "left_semi")
        return (self.merge(df) if self.merge else df).select(self.schema.names)

    def changes(self, *batch_ids: int) -> DataFrame:
        """Return the unmerged rows written by the given batches."""
        version_paths = map(self._changes.path, batch_ids)
        paths = [
            f"{path}/{_WEEK_PARTITION_PREFIX}{week}"
            for path in version_paths
            for week in self._weeks_in(path)
        ]
        return self._scan(paths).drop("batch")

    def _week(self) -> Column:
        week_cols = [] if self.day is None else [week_start(self.day).cast("string")]
        return coalesce(*week_cols, lit(_UNDATED_PARTITION)).alias("week")

    def _scan(self, paths: list[str]) -> DataFrame:
        file_schema = StructType(
            [*self.schema.fields, StructField("batch", LongType())]
        )
        reader = self.spark.read.schema(file_schema)
        return reader.parquet(*paths) if paths else empty_df(self.spark, file_schema)

    def _folders(self, before: float) -> dict[str, list[str]]:
        """Map each week to the paths of its latest snapshot and subsequent changes."""
        paths_by_week = defaultdict(list)
        commits = [
            (batch_id, False)
            for batch_id in self._changes.finished
            if batch_id < before
        ]
        commits += [
            (batch_id, True)
            for batch_id in self._snapshots.finished
            if batch_id < before
        ]
        for batch_id, is_snapshot in sorted(commits):
            version_path = (self._snapshots if is_snapshot else self._changes).path(
                batch_id
            )
            for week in self._weeks_in(version_path):
                previous_paths = [] if is_snapshot else paths_by_week[week]
                paths_by_week[week] = [
                    *previous_paths,
                    f"{version_path}/{_WEEK_PARTITION_PREFIX}{week}",
                ]
        return paths_by_week

    def _weeks_in(self, version_path: str) -> list[str]:
        if version_path not in self._listed_weeks:
            partition_dirs = (
                name
                for name in list_child_names(self.spark, version_path)
                if name.startswith(_WEEK_PARTITION_PREFIX)
            )
            self._listed_weeks[version_path] = [
                name.removeprefix(_WEEK_PARTITION_PREFIX) for name in partition_dirs
            ]
        return self._listed_weeks[version_path]

    def _write(
        self,
        versions: Versions,
        batch_id: int,
        df: DataFrame,
        weeks: Collection[str] = (),
    ) -> None:
        batch_col = lit(batch_id).cast("long").alias("batch")
        output_df = df.select(*self.schema.names, batch_col, self._week())
        if self.day is not None:
            # Rebalancing coalesces small weeks and splits large ones. Sorting by day enables data skipping.
            output_df = output_df.hint("rebalance", "week").sortWithinPartitions(
                "week", self.day
            )
        output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(versions.path(batch_id), partitionBy="week")
        for week in weeks:
            # An empty week still needs a partition folder to supersede its earlier contents.
            create_folder(
                self.spark, f"{versions.path(batch_id)}/{_WEEK_PARTITION_PREFIX}{week}"
            )
        versions.finish(batch_id)
