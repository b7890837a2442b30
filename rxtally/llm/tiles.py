"""Tiled cross joins that compare probe rows with all rows of a large group in bounded tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from rxtally.operators.frames import broadcast_if_small

TILE_KEYS = ("probe_part", "member_part")


def assign_probe_tiles(
    probes: DataFrame,
    members: DataFrame,
    group_col: str,
    key_col: str,
    row_load: Column,
) -> DataFrame:
    """Replicate rows into tiles so that each probe-member pair in a group shares exactly one tile.

    `row_load` is the fraction of a tile's per-side capacity that one row uses. Each side of a group
    is hash-partitioned on `key_col` into as many partitions as it needs. Adds `is_probe` and the
    `TILE_KEYS` columns. Groups with no probes or no members are dropped.
    """
    rows = probes.withColumn("is_probe", lit(True))
    rows = rows.unionByName(members.withColumn("is_probe", lit(False)))
    is_probe = col("is_probe")
    partition_counts = rows.groupBy(group_col).agg(
        ceil(F.sum(when(is_probe, row_load))).alias("probe_parts"),
        ceil(F.sum(when(~is_probe, row_load))).alias("member_parts"),
    )
    tiled = rows.join(broadcast_if_small(partition_counts.dropna()), group_col)
    for tile_key, is_partitioned_side in zip(TILE_KEYS, (is_probe, ~is_probe)):
        num_partitions = col(f"{tile_key}s")
        hash_partition = array(pmod(xxhash64(key_col), num_partitions))
        all_partitions = sequence(lit(0), num_partitions - 1)
        tiled = tiled.withColumn(
            tile_key,
            explode(
                when(is_partitioned_side, hash_partition).otherwise(all_partitions)
            ),
        )
    return tiled.drop("probe_parts", "member_parts")
