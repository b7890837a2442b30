"""Skew-resistant aggregations and joins for data in which one key holds many of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from rxtally.session import get_shuffle_partitions

# "First" always refers to export order: file position, then row position within the file.
READ_ORDER = ("src_seq", "src_row")

# Salts are hash-partitioned, so each task needs many of them to balance the load.
_SALTS_PER_TASK = 32


def first_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = READ_ORDER,
    **aggregations: Column
) -> DataFrame:
    """Return the first row of each group by a unique `order`, plus any named aggregations.

    This is implemented as an aggregation to benefit from partial aggregation before the shuffle.
    Each column is aggregated separately, which lets Spark prune the unused ones from the scan.
    """
    sort_key = struct(*order)
    first_values = [
        (
            F.min(sort_key)[col_name]
            if col_name in order
            else min_by(col_name, sort_key)
        ).alias(col_name)
        for col_name in df.columns
        if col_name not in keys and col_name not in aggregations
    ]
    return df.groupBy(*keys).agg(
        *first_values,
        *(expr.alias(col_name) for col_name, expr in aggregations.items())
    )


def deduplicate_with_drop_counts(
    validated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `first_row_per_group` to a validated feed, with a `row_count` covering every input row.

    Rows with a rejection `reason` get null keys, so they collapse to one row per reason and never
    match in a join.
    """
    masked_keys = {key: when(isnull("reason"), col(key)) for key in keys}
    return first_row_per_group(
        validated_df.withColumns(masked_keys), [*keys, "reason"], row_count=count("*")
    )


def with_salt(df: DataFrame, *spread_by: str) -> DataFrame:
    """Add a `salt` that spreads a group across all tasks and is deterministic on task retry."""
    num_salts = get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
    return df.withColumn("salt", pmod(xxhash64(*spread_by), lit(num_salts)))


def with_group_min(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group minimum of `value_col` without shuffling a whole group into one task.

    Groups are salted. The window sees only one row per salt, and the join back includes the salt.
    `df` is read twice, so it should be materialized or cheap to compute. Keys must not be null.
    """
    salted_df = with_salt(df, value_col)
    group_min_df = (
        salted_df.groupBy(*keys, "salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return salted_df.join(group_min_df, [*keys, "salt"]).drop("salt")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `lookup_df`, which has one row per key, using salting to avoid skew.

    Lookup rows are replicated only to the salts that occur for their key, so non-skewed keys cost
    nothing extra. `df` is read twice, so it should be materialized or cheap to compute.
    """
    salted_df = with_salt(df, *spread_by)
    replicated_df = (
        salted_df.select(*keys, "salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "salt"], "left").drop("salt")
