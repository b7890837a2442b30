"""Row-level detail tables underlying the indicator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from rxtally.operators.bookings import (
    first_bookings,
    validate_bookings,
    get_valid_bookings,
    with_booking_state,
)
from rxtally.operators.grouping import READ_ORDER, deduplicate_with_drop_counts
from rxtally.operators.prescriptions import VISIT_KEY, validate_lines
from rxtally.operators.reconciliation import Reconciliation
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import report_dropped_rows, overwrite_table
from rxtally.sources.tables import BOOKING_ROWS, REGISTER_ROWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder

_VISIT_COLUMNS = (*READ_ORDER, "department", "unit", "patient", "day")


def clean_bookings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all bookings with a patient and a parsable slot time, including duplicates.

    All rows are parsed once and written to `<out_dir>/screened_bookings`. Counts of dropped rows
    by reason are written to `dropped_rows`.
    """
    columns = (*READ_ORDER, "site", "cabinet", "patient", "slot_ts", "day", "status")
    output_folder = resolve_output_folder(spark, out_dir, "clean_bookings")
    parsed = validate_bookings(BOOKING_ROWS.read(spark, data_dir)).select(
        *columns, "reason"
    )
    validated = overwrite_table(parsed, output_folder, "screened_bookings")
    report_dropped_rows(
        {"booking": validated.withColumn("row_count", lit(1))}, output_folder
    )
    return validated.filter(isnull("reason")).select(*columns)


def booking_states(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the first booking per patient and day, classified as active, no-show or void."""
    deduped_bookings = first_bookings(
        get_valid_bookings(BOOKING_ROWS.read(spark, data_dir))
    )
    return with_booking_state(deduped_bookings, today).select(
        "patient", "day", *READ_ORDER, "site", "cabinet", "slot_ts", "status", "state"
    )


def prescription_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row per visit, with the attributes of its first line and its line count.

    Counts of dropped rows by reason are written to `<out_dir>/dropped_rows`.
    """
    columns = (*_VISIT_COLUMNS, "insurance_id", "doctor", "category_code")
    deduped = deduplicate_with_drop_counts(
        validate_lines(REGISTER_ROWS.read(spark, data_dir)), VISIT_KEY
    )
    deduped = reliable_checkpoint(deduped.select(*columns, "reason", "row_count"))
    report_dropped_rows(
        {"register": deduped},
        resolve_output_folder(spark, out_dir, "prescription_visits"),
    )
    visits = deduped.filter(isnull("reason"))
    return visits.select(*columns, col("row_count").alias("line_count"))


def visit_compliance(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each finished visit with its compliance flag and matching booking, if any.

    Overwrites `<out_dir>/visit_compliance`, so any published count can be traced back to visits.
    """
    verdicts = Reconciliation.load(spark, data_dir, today).verdicts
    detail = verdicts.select(
        *_VISIT_COLUMNS, "doctor", "category_code", "compliant", "cabinet", "slot_ts"
    )
    return overwrite_table(
        detail,
        resolve_output_folder(spark, out_dir, "visit_compliance"),
        "visit_compliance",
    )
