"""Data quality checks for values that could silently distort matching or counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    explode,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    upper,
    when,
)

from rxtally.functions.names import insurance_number
from rxtally.functions.sketches import distinct_sketch
from rxtally.functions.statuses import is_valid, is_void
from rxtally.operators.bookings import PATIENT_DAY_KEY, get_valid_bookings
from rxtally.operators.frames import (
    broadcast_if_small,
    union_all,
    with_columns_no_pushdown,
)
from rxtally.operators.prescriptions import parse_lines, usable_lines
from rxtally.rules import ABSENT, VOID_STATUSES
from rxtally.sources.tables import BOOKING_ROWS, REGISTER_ROWS
from rxtally.storage import reliable_checkpoint

# Register columns in which a very frequent value suggests a placeholder.
MONITORED_COLUMNS = ("patient_raw", "insurance_id", "doctor", "drug")

# A heavy hitter accounts for at least 1 in this many of its column's non-null values.
HEAVY_HITTER_ONE_IN = 500


def find_duplicate_rx_numbers(register_rows: DataFrame) -> DataFrame:
    """Find prescription numbers that appear on multiple lines.

    `versions` counts the distinct combinations of patient, day and drug.
    """
    # Duplicates are rare, so find them from `rx_number` alone before parsing any lines.
    numbered_rows = register_rows.filter(isnotnull("rx_number"))
    duplicates = reliable_checkpoint(
        numbered_rows.groupBy("rx_number").count().filter("count > 1").drop("count")
    )
    lines = parse_lines(
        numbered_rows.join(broadcast_if_small(duplicates), "rx_number", "left_semi")
    )
    version = struct("patient", "day", upper("drug"))
    duplicate_stats = lines.groupBy("rx_number").agg(
        F.count("*").alias("line_count"),
        count_distinct("unit").alias("unit_count"),
        count_distinct(version).alias("versions"),
    )
    kind = when(col("versions") == 1, "double_entry").otherwise("conflict")
    return duplicate_stats.withColumn("kind", kind)


def find_names_with_multiple_numbers(lines: DataFrame) -> DataFrame:
    """Find patient names used with multiple insurance numbers.

    `shared_days` counts the days on which the name appears with more than one number.
    """
    number = insurance_number("insurance_id").cast("long")
    numbered_lines = with_columns_no_pushdown(lines, number=number).filter(
        isnotnull("number")
    )
    line_counts = numbered_lines.groupBy(*PATIENT_DAY_KEY, "number").count()
    # A placeholder name can have arbitrarily many numbers, so count them rather than collect them.
    per_number_or_day = line_counts.groupingSets(
        [["patient", "number"], PATIENT_DAY_KEY], "patient", "number", "day"
    ).agg(F.sum("count").alias("lines"), F.count("*").alias("sightings"))
    is_day_group = isnotnull("day")
    return (
        per_number_or_day.groupBy("patient")
        .agg(
            F.count("number").alias("numbers"),
            F.sum(when(is_day_group, col("lines"))).alias("line_count"),
            count_if(is_day_group & (col("sightings") > 1)).alias("shared_days"),
        )
        .filter(col("numbers") > 1)
    )


def profile_statuses(bookings: DataFrame) -> DataFrame:
    """Return usage statistics and the classification of each status, flagging likely typos."""
    status = col("status")
    usage = (
        bookings.filter(status.isNotNull())
        .groupBy(status)
        .agg(
            F.count("*").alias("bookings"),
            count_distinct("cabinet").alias("cabinet_count"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    treated_as = (
        when(status == ABSENT, "absent")
        .when(is_void(status), "void")
        .otherwise("valid")
    )
    resembles_invalid = upper(trim(status)).isin(
        [value.upper() for value in (ABSENT, *VOID_STATUSES)]
    )
    return usage.withColumns(
        {"treated_as": treated_as, "lookalike": is_valid(status) & resembles_invalid}
    )


def profile_text_columns(df: DataFrame, feed: str) -> DataFrame:
    """Compute counts, max length and approximate cardinality of each string column in one scan."""
    profiles = (_profile_column(name) for name, dtype in df.dtypes if dtype == "string")
    aggregated = df.agg(array(*profiles).alias("profiles"))
    return aggregated.select(lit(feed).alias("feed"), inline("profiles"))


def find_heavy_hitters(
    df: DataFrame,
    columns: Sequence[str] = MONITORED_COLUMNS,
    one_in: int = HEAVY_HITTER_ONE_IN,
) -> DataFrame:
    """Find upper-cased values that make up at least 1/`one_in` of their column's non-null values.

    The first pass keeps a fixed number of counters per column (Karp, Shenker and Papadimitriou)
    and has no false negatives. The second pass counts only those candidates, so neither pass
    shuffles the full set of distinct values.
    """
    unpivoted = (
        df.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .select("column_name", upper("value").alias("value"))
    )
    candidates = _find_heavy_hitter_candidates(df, list(columns), one_in)
    # Safe to broadcast: each column has at most 2 * `one_in` candidates.
    flagged = unpivoted.join(broadcast(candidates), ["column_name", "value"], "left")
    candidate_or_null = when(col("is_candidate"), col("value")).alias("value")
    count = col("count_estimate")
    return (
        flagged.groupBy("column_name", candidate_or_null)
        .agg(F.count("*").alias("count_estimate"))
        .withColumn("filled", F.sum(count).over(Window.partitionBy("column_name")))
        .filter(isnotnull("value") & (count * one_in >= col("filled")))
        .drop("filled")
    )


def reused_prescription_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate prescription numbers, classified as harmless double entries or conflicts."""
    return find_duplicate_rx_numbers(REGISTER_ROWS.read(spark, data_dir))


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that are unsafe join keys because one booking could match different people."""
    return find_names_with_multiple_numbers(
        usable_lines(REGISTER_ROWS.read(spark, data_dir))
    )


def status_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the booking statuses in use. New or misspelled ones silently count as valid."""
    return profile_statuses(get_valid_bookings(BOOKING_ROWS.read(spark, data_dir)))


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of both feeds to help detect export layout changes."""
    return union_all(
        profile_text_columns(BOOKING_ROWS.read(spark, data_dir), "booking"),
        profile_text_columns(REGISTER_ROWS.read(spark, data_dir), "register"),
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return very frequent names, insurance numbers, doctors and drugs, such as placeholders."""
    return find_heavy_hitters(REGISTER_ROWS.read(spark, data_dir))


def _profile_column(name: str) -> Column:
    column = col(name)
    return struct(
        lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        count_if(trim(column) == "").alias("blank_count"),
        F.max(length(column)).alias("max_length"),
        hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
    )


def _find_heavy_hitter_candidates(
    df: DataFrame, columns: list[str], one_in: int
) -> DataFrame:
    """Return candidate heavy hitters per column. Nulls, however many, use only one counter."""
    uppercased = df.select(*(upper(name).alias(name) for name in columns))
    frequent_items = uppercased.freqItems(columns, support=0.5 / one_in).toDF(*columns)
    return frequent_items.unpivot([], columns, "column_name", "values").select(
        "column_name", explode("values").alias("value"), lit(True).alias("is_candidate")
    )
