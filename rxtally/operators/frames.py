"""General-purpose DataFrame helpers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, lit
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def single_row_df(spark: SparkSession, *literals: Column) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(1, numPartitions=1).select(*literals)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return single_row_df(spark, *null_cols).limit(0)


def append_row(df: DataFrame, **values: object) -> DataFrame:
    """Append one row of literal values to `df`."""
    literals = (lit(value).alias(col_name) for col_name, value in values.items())
    return union_all(df, single_row_df(df.sparkSession, *literals))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Eagerly collect a narrow lookup table and mark it for broadcast, unless it exceeds `max_rows`.

    Spark cannot predict that an aggregate of a large table is small, and would shuffle the other
    side of a join before finding out. Above the limit, Spark chooses the join strategy as usual.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def repartition_if_few_splits(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores, unless it is a batch scan with more splits than cores.

    Input splits are sized for reading. When a row takes far longer to process than to read, as a
    workbook does, a small input would otherwise run in one task and leave the cluster idle.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    if not scan_df.isStreaming and scan_df.rdd.getNumPartitions() > parallelism:
        return scan_df
    return scan_df.repartition(parallelism, key)


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns so that each is evaluated at most once per row.

    Predicate pushdown inlines a projected expression into the filter, so a parsed date would be
    parsed again for every condition on it. Exploding a one-element array blocks pushdown for that
    column. Filters on other columns are still pushed down, so later columns are never evaluated
    for rows that are filtered out on an earlier one.
    """
    for col_name, expr in columns.items():
        df = df.withColumn(col_name, expr).withColumn(
            col_name, explode(array(col_name))
        )
    return df
