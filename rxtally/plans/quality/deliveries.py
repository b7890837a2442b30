"""Delivery checks for the exports: completeness, duplicates, unit coverage and timeliness."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    lit,
    when,
)

from rxtally.functions.dates import parse_day, weekdays_in_span
from rxtally.functions.indicator import division_of
from rxtally.operators.bookings import get_valid_bookings
from rxtally.operators.frames import repartition_if_few_splits, union_all
from rxtally.operators.grouping import with_group_min
from rxtally.operators.prescriptions import usable_lines
from rxtally.operators.series import fill_calendar, find_streaks
from rxtally.periods import DateRange, year_to_date
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sources.manifest import UNIT_KEY, read_current_manifest, listed_units
from rxtally.sources.tables import (
    BOOKING_ROWS,
    BOOKING_WORKBOOKS,
    REGISTER_ROWS,
    REGISTER_WORKBOOKS,
)
from rxtally.sources.workbooks import (
    BOOKING_EXPORT_LAYOUT,
    REGISTER_EXPORT_LAYOUT,
    SheetLayout,
    decode_workbooks,
    get_file_outcomes,
    with_digest,
)
from rxtally.storage import reliable_checkpoint


def classify_downloads(
    booking_files: DataFrame, register_files: DataFrame
) -> DataFrame:
    """Return each file's `verdict`, `data_rows` count and `first_copy`.

    `first_copy` is the lowest `file_id` with the same content in the same feed.
    """
    outcomes = reliable_checkpoint(
        union_all(
            _inspect_files(booking_files, "booking", BOOKING_EXPORT_LAYOUT),
            _inspect_files(register_files, "register", REGISTER_EXPORT_LAYOUT),
        )
    )
    verdict = (
        when(isnotnull("error"), "unreadable")
        .when(col("first_copy") != col("file_id"), "repeat")
        .when(col("data_rows") == 0, "empty")
        .otherwise("ok")
    )
    return with_group_min(outcomes, ["feed", "digest"], "file_id", "first_copy").select(
        "feed", "file_id", verdict.alias("verdict"), "data_rows", "first_copy"
    )


def check_manifest_coverage(
    manifest: DataFrame, register_rows: DataFrame, files: DataFrame
) -> DataFrame:
    """Return coverage metrics for every unit found in the manifest, register rows or files."""
    unit_occurrences = union_all(
        listed_units(manifest).select(*UNIT_KEY, lit("manifest").alias("seen_in")),
        register_rows.select(*UNIT_KEY, lit("line").alias("seen_in")),
        files.select(*UNIT_KEY, lit("file").alias("seen_in")),
    )
    seen_in = col("seen_in")
    units = unit_occurrences.groupBy(UNIT_KEY).agg(
        bool_or(seen_in == "manifest").alias("listed"),
        count_if(seen_in == "line").alias("line_count"),
        count_if(seen_in == "file").alias("file_count"),
    )
    same_name_count = count("*").over(Window.partitionBy("unit"))
    return units.withColumns(
        {"division": division_of("unit"), "shared_name": same_name_count > 1}
    )


def find_delivery_gaps(
    manifest: DataFrame, register_rows: DataFrame, date_range: DateRange
) -> DataFrame:
    """Find consecutive weekdays in `date_range` on which a listed unit has no register lines."""
    # Each unit has few distinct date strings per day, so aggregate first to parse each only once.
    raw_date_counts = register_rows.groupBy(*UNIT_KEY, "issued_raw").count()
    daily_counts = raw_date_counts.groupBy(
        *UNIT_KEY, parse_day("issued_raw").alias("day")
    ).agg(F.sum("count").alias("lines"))
    listed_counts = listed_units(manifest).join(daily_counts, UNIT_KEY, "left")
    calendar = fill_calendar(
        listed_counts, UNIT_KEY, weekdays_in_span(date_range), ["lines"]
    )
    gaps = find_streaks(calendar, UNIT_KEY, col("lines") == 0)
    return gaps.withColumnRenamed("days", "missing_days")


def profile_arrival_delays(arrivals: DataFrame) -> DataFrame:
    """Summarize the delay in days between `day` and `landed_at`, per `feed` and `source`.

    The 99th percentile is exact: it is computed from a histogram with one row per day of delay.
    """
    days_late = greatest(datediff(col("landed_at").cast("date"), "day"), lit(0))
    histogram = arrivals.groupBy("feed", "source", days_late.alias("delay")).count()
    source_window = Window.partitionBy("feed", "source")
    row_count = F.sum("count")
    reaches_p99 = (
        row_count.over(source_window.orderBy("delay")) * 100
        >= row_count.over(source_window) * 99
    )
    return (
        histogram.withColumn("is_covering", reaches_p99)
        .groupBy("feed", "source")
        .agg(
            row_count.alias("row_count"),
            F.sum(when(col("delay") > 0, col("count")).otherwise(0)).alias("late_rows"),
            F.min(when(col("is_covering"), col("delay"))).alias("p99_days"),
            F.max("delay").alias("max_days"),
        )
    )


def audit_workbook_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each download as unreadable, duplicate, empty or OK before a run."""
    return classify_downloads(
        BOOKING_WORKBOOKS.read(spark, data_dir),
        REGISTER_WORKBOOKS.read(spark, data_dir),
    )


def audit_manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify units with no deliveries, no manifest entry, a shared name or no division."""
    return check_manifest_coverage(
        read_current_manifest(spark, data_dir),
        REGISTER_ROWS.read(spark, data_dir),
        REGISTER_WORKBOOKS.read(spark, data_dir),
    )


def missing_export_days(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return year-to-date weekday ranges for which a listed unit delivered no prescriptions."""
    manifest = read_current_manifest(spark, data_dir)
    register_rows = REGISTER_ROWS.read(spark, data_dir)
    return find_delivery_gaps(manifest, register_rows, year_to_date(today))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per cabinet and unit, to help size the lookback window for reloads."""
    bookings = get_valid_bookings(
        BOOKING_ROWS.read(spark, data_dir).filter(isnotnull("cabinet"))
    )
    lines = usable_lines(REGISTER_ROWS.read(spark, data_dir))
    return profile_arrival_delays(
        union_all(
            bookings.withColumns({"feed": lit("booking"), "source": col("cabinet")}),
            lines.withColumns({"feed": lit("register"), "source": col("unit")}),
        )
    )


def _inspect_files(files: DataFrame, feed: str, layout: SheetLayout) -> DataFrame:
    hashed_files = with_digest(
        repartition_if_few_splits(files.select("file_id", "content"), "file_id")
    )
    return get_file_outcomes(decode_workbooks(hashed_files, layout)).withColumn(
        "feed", lit(feed)
    )
