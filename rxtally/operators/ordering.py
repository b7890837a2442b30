"""Distributed row numbering for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from rxtally.operators.frames import broadcast_if_small
from rxtally.storage import reliable_checkpoint


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "position",
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group, sorted by `order`.

    A window would sort a whole department in one task. Instead, rows are evenly range-partitioned
    and numbered locally; only the partition sizes go through a window. The partitions are
    checkpointed because their boundaries come from a sample and must not change between the two
    passes. Keys must not be null.
    """
    partitioned_df = reliable_checkpoint(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy("slice"))
    offsets_df = (
        partitioned_df.groupBy(*keys, "slice")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(*keys, "slice", (cumulative_size - col("last_serial")).alias("shift"))
    )
    row_number = (col("serial") + col("shift")).alias(output_col)
    return partitioned_df.join(broadcast_if_small(offsets_df), [*keys, "slice"]).select(
        *df.columns, row_number
    )
