"""Build week-to-date extracts from the stored feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxtally.operators.grouping import READ_ORDER
from rxtally.operators.ordering import with_row_number
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.scope import (
    filter_to_extract_window,
    filter_to_prescribing_cabinets,
    with_unit_seq,
)
from rxtally.operators.summaries import count_compliance, sum_by_division, with_score
from rxtally.periods import extract_window
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import overwrite_table_by_owner
from rxtally.sources.manifest import read_current_manifest
from rxtally.sources.tables import BOOKING_ROWS, CABINETS, REGISTER_ROWS
from rxtally.storage import cached, resolve_output_folder

# Format of the start and end dates in an export request.
REQUEST_DAY_FORMAT = "%d.%m.%Y"


def booking_extract(
    booking_rows: DataFrame, cabinets: DataFrame, today: date
) -> DataFrame:
    """Filter raw bookings to prescribing cabinets and the extract window; add `request_range`."""
    filtered = filter_to_extract_window(
        filter_to_prescribing_cabinets(booking_rows, cabinets), "slot_raw", today
    )
    request_range = extract_window(today).label(day_format=REQUEST_DAY_FORMAT)
    return filtered.drop("landed_at").withColumn("request_range", lit(request_range))


def register_extract(
    register_rows: DataFrame, manifest: DataFrame, today: date
) -> DataFrame:
    """Filter the register to listed units and the extract window; add `position` per department."""
    filtered = filter_to_extract_window(
        register_rows.drop("landed_at"), "issued_raw", today
    )
    numbered = with_row_number(
        with_unit_seq(filtered, manifest), ["department"], ["unit_seq", *READ_ORDER]
    )
    return numbered.drop("unit_seq")


def extract_week_bookings(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite `<out_dir>/booking_extract` with one weekly export per prescribing cabinet."""
    cabinets = CABINETS.read(spark, data_dir)
    extract = booking_extract(BOOKING_ROWS.read(spark, data_dir), cabinets, today)
    output_dir = resolve_output_folder(spark, out_dir, "extract_week_bookings")
    # One week is a small fraction of the feed, so repartition to avoid many small files.
    # Range partitioning lets a skewed cabinet span several partitions.
    with cached(extract):
        repartitioned = extract.repartitionByRange("cabinet", *READ_ORDER)
        return overwrite_table_by_owner(
            repartitioned, output_dir, "booking_extract", "cabinet", READ_ORDER
        )


def extract_week_prescriptions(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite `<out_dir>/register_extract` with the week's register, merged per department.

    The table stores every register column; the result includes only those that identify a line.
    """
    manifest = read_current_manifest(spark, data_dir)
    extract = register_extract(REGISTER_ROWS.read(spark, data_dir), manifest, today)
    output_dir = resolve_output_folder(spark, out_dir, "extract_week_prescriptions")
    stored = overwrite_table_by_owner(
        extract, output_dir, "register_extract", "department", ["position"]
    )
    id_columns = ("unit", "rx_number", "issued_raw", "insurance_id", "patient_raw")
    return stored.select(*READ_ORDER, "department", "position", *id_columns)


def week_indicator_score(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the indicator and its points for the reporting period, using the extract filters.

    The other reports use all data in the feeds. This one excludes earlier weeks, unlisted units
    and non-prescribing cabinets.
    """
    cabinets = CABINETS.read(spark, data_dir)
    manifest = read_current_manifest(spark, data_dir)
    lines = filter_to_extract_window(
        REGISTER_ROWS.read(spark, data_dir), "issued_raw", today
    )
    bookings = booking_extract(BOOKING_ROWS.read(spark, data_dir), cabinets, today)
    reconciliation = Reconciliation(bookings, with_unit_seq(lines, manifest), today)
    return with_score(
        sum_by_division(count_compliance(reconciliation.verdicts, "unit"))
    )
