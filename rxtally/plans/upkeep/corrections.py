"""Apply late corrections to the booking table, its status history and the indicator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    max_by,
    median,
    when,
)

from rxtally.functions.dates import parse_day
from rxtally.functions.indicator import unit_percent
from rxtally.functions.statuses import is_valid
from rxtally.operators.arrivals import get_new_rows
from rxtally.operators.bookings import (
    PATIENT_DAY_KEY,
    get_past_no_shows,
    get_valid_bookings,
)
from rxtally.operators.corrections import (
    BOOKING_KEY,
    with_correction_columns,
    merge_corrections,
    has_booking_key,
    get_newer_corrections,
    get_rejected_corrections,
)
from rxtally.operators.frames import broadcast_if_small, union_all
from rxtally.operators.grouping import READ_ORDER, first_row_per_group
from rxtally.operators.matching import prescribed_days
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.series import collapse_runs
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import overwrite_table
from rxtally.sinks.upserts import UpsertTable
from rxtally.sources.tables import BOOKING_CORRECTIONS, BOOKING_ROWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder


def upsert_corrections(
    booking_rows: DataFrame, corrections: DataFrame, out_dir: str
) -> DataFrame:
    """Merge new booking rows and corrections into `<out_dir>/corrected_bookings`, and return it.

    The table is filed by the week of the slot, and only weeks with a new row or a new winning
    correction are rewritten. They change in one step, so a stop leaves the old table or the new
    one. Corrections that name no booking go to `quarantine/corrections`.
    """
    spark = booking_rows.sparkSession
    new_rows = with_correction_columns(booking_rows)
    table_path = f"{out_dir}/corrected_bookings"
    table = UpsertTable(spark, table_path, new_rows.schema, day=parse_day("slot_raw"))
    overwrite_table(
        get_rejected_corrections(corrections), out_dir, "quarantine/corrections"
    )
    affected_weeks = []
    if table.next_batch():
        new_rows = reliable_checkpoint(get_new_rows(new_rows, table.read()))
        existing_rows = table.read(weeks=table.weeks_of(corrections))
        corrections = reliable_checkpoint(
            get_newer_corrections(corrections, existing_rows)
        )
        affected_weeks = table.weeks_of(union_all(new_rows, corrections))
        if not affected_weeks:
            return table.read()
    affected_rows = union_all(table.read(weeks=affected_weeks), new_rows)
    table.replace_weeks(affected_weeks, merge_corrections(affected_rows, corrections))
    return table.read()


def build_status_history(booking_rows: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 status history of corrected bookings, with `valid_from` and `valid_to`.

    The exported status is the first version and has a null `valid_from`. A correction that repeats
    the current status does not create a new version.
    """
    valid_corrections = corrections.filter(has_booking_key())
    changes = valid_corrections.groupBy(
        *BOOKING_KEY, col("changed_at").alias("valid_from")
    ).agg(max_by("status", "correction_id").alias("status"))
    corrected_keys = broadcast_if_small(
        valid_corrections.select(BOOKING_KEY).distinct()
    )
    exported_rows = first_row_per_group(
        booking_rows.join(corrected_keys, BOOKING_KEY, "left_semi"), BOOKING_KEY
    )
    timeline = union_all(changes, exported_rows.select(*BOOKING_KEY, "status"))
    return collapse_runs(timeline, BOOKING_KEY, "valid_from", "status").select(
        *BOOKING_KEY,
        col("run").cast("int").alias("version"),
        "status",
        "valid_from",
        col("next_at").alias("valid_to"),
    )


def restate_units(feeds: Reconciliation, corrections: DataFrame) -> DataFrame:
    """Count each unit's compliant visits before and after applying the corrections."""
    merged = merge_corrections(with_correction_columns(feeds.booking_rows), corrections)
    bookings = get_valid_bookings(merged).withColumn("is_added", isnull("src_seq"))
    # Bookings added by corrections sort last, so each patient-day keeps its original first booking
    # and one pass yields both the before and after results.
    deduped_bookings = first_row_per_group(
        bookings, PATIENT_DAY_KEY, ("is_added", *READ_ORDER, "correction_id")
    )
    statuses = deduped_bookings.select(*PATIENT_DAY_KEY, "exported_status", "status")
    valid_before = is_valid(col("exported_status"))
    valid_after = is_valid(col("status"))
    return (
        feeds.finished_visits.join(statuses, PATIENT_DAY_KEY, "left")
        .groupBy("unit")
        .agg(
            count("*").alias("total"),
            count_if(valid_before).alias("compliant_before"),
            count_if(valid_after).alias("compliant_after"),
            count_if(valid_after & ~valid_before).alias("gained"),
            count_if(valid_before & ~valid_after).alias("lost"),
        )
        .withColumn("pct_after", unit_percent(col("compliant_after"), col("total")))
    )


def summarize_correction_follow_up(
    feeds: Reconciliation, corrections: DataFrame
) -> DataFrame:
    """Count false no-shows per cabinet, and how many were ever corrected to a valid status."""
    no_shows = get_past_no_shows(feeds.kept_bookings, feeds.today).filter(
        isnotnull("cabinet")
    )
    false_no_shows = no_shows.join(prescribed_days(feeds.lines), PATIENT_DAY_KEY)
    resolutions = (
        corrections.filter(is_valid(col("status")))
        .groupBy(BOOKING_KEY)
        .agg(F.min("changed_at").cast("date").alias("fixed_on"))
    )
    # An exact median is cheap: Spark keeps one counter per distinct value and waits are whole days.
    return (
        false_no_shows.join(resolutions, BOOKING_KEY, "left")
        .groupBy("cabinet")
        .agg(
            count("*").alias("cases"),
            count("fixed_on").alias("resolved"),
            median(datediff("fixed_on", "day")).alias("median_wait"),
            F.min(when(isnull("fixed_on"), col("day"))).alias("oldest_open"),
        )
    )


def upsert_booking_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert staff corrections into the stored booking table and return the table."""
    merged = upsert_corrections(
        BOOKING_ROWS.read(spark, data_dir),
        BOOKING_CORRECTIONS.read(spark, data_dir),
        resolve_output_folder(spark, out_dir, "upsert_booking_corrections"),
    )
    return merged.select(*READ_ORDER, "correction_id", "site", *BOOKING_KEY, "status")


def booking_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `<out_dir>/status_history` with the audit trail of every corrected booking."""
    history = build_status_history(
        BOOKING_ROWS.read(spark, data_dir), BOOKING_CORRECTIONS.read(spark, data_dir)
    )
    return overwrite_table(
        history,
        resolve_output_folder(spark, out_dir, "booking_status_history"),
        "status_history",
    )


def indicator_restatement(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each unit's indicator after corrections, with the compliant visits gained and lost."""
    feeds = Reconciliation.load(spark, data_dir, today)
    return restate_units(feeds, BOOKING_CORRECTIONS.read(spark, data_dir))


def worklist_resolution(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return resolution counts and times per cabinet for the unmarked-attendance worklist."""
    feeds = Reconciliation.load(spark, data_dir, today)
    return summarize_correction_follow_up(
        feeds, BOOKING_CORRECTIONS.read(spark, data_dir)
    )
