"""Load downloaded workbooks into the booking table and the staged register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from rxtally.operators.bookings import first_bookings, get_valid_bookings
from rxtally.operators.scope import with_unit_seq
from rxtally.sinks.tables import overwrite_table, overwrite_table_by_owner
from rxtally.sources.landing import read_landing, restored_landing
from rxtally.sources.manifest import (
    UNIT_KEY,
    read_current_manifest,
    export_manifest,
    listed_units,
    read_manifest_file,
)
from rxtally.sources.tables import BOOKING_WORKBOOKS, REGISTER_WORKBOOKS
from rxtally.sources.workbooks import (
    BOOKING_EXPORT_LAYOUT,
    REGISTER_EXPORT_LAYOUT,
    data_rows,
    decode_workbooks,
    get_file_outcomes,
    get_rejected_files,
)
from rxtally.storage import cached, resolve_output_folder

# Sort by the unit's manifest order, then file download order, then source row number.
STAGED_ORDER = ("unit_seq", "file_id", "src_row")


def decode_bookings(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Decode the cabinet workbooks in a landing folder. Subfolders, such as `old`, are ignored."""
    files = read_landing(spark, landing_dir, sub_folders=False)
    available_columns = [
        name
        for name in ("file_id", "file", "landed_at", "content")
        if name in files.columns
    ]
    return decode_workbooks(files.select(available_columns), BOOKING_EXPORT_LAYOUT)


def load_bookings(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Overwrite `<out_dir>/bookings` with the rows of every workbook in a landing folder.

    Rows are stored raw, without cleaning. Unreadable files go to `quarantine/booking_files`.
    """
    with cached(decode_bookings(spark, landing_dir)) as decoded:
        return _write_bookings(decoded, out_dir).drop("file")


def sweep_bookings(
    spark: SparkSession, booking_landing: str, out_dir: str
) -> DataFrame:
    """Load a manually populated folder of booking exports and return per-file row counts.

    Writes the same tables as `load_bookings`, plus `<out_dir>/booking_files` with each file's
    `position` in the read order, its `data_rows`, and its `kept_rows` after deduplicating to the
    first valid booking per patient and day. Both counts are null for an unreadable file.
    """
    with cached(decode_bookings(spark, booking_landing)) as decoded:
        bookings = _write_bookings(decoded, out_dir).withColumnRenamed(
            "file_id", "src_seq"
        )
        deduplicated = first_bookings(get_valid_bookings(bookings))
        deduplicated_counts = deduplicated.groupBy(
            col("src_seq").alias("file_id")
        ).count()
        file_stats = (
            get_file_outcomes(decoded)
            .join(deduplicated_counts, "file_id", "left")
            .select(
                col("file").alias("file_name"),
                col("file_id").alias("position"),
                "data_rows",
                when(isnull("error"), coalesce("count", lit(0))).alias("kept_rows"),
            )
        )
        return overwrite_table(file_stats, out_dir, "booking_files")


def decode_registers(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Decode register workbooks, adding `unit_seq` and rejecting files from unlisted units."""
    files_with_seq = with_unit_seq(files, manifest, keep_unlisted=True)
    return decode_workbooks(
        files_with_seq, REGISTER_EXPORT_LAYOUT, when(isnull("unit_seq"), "unlisted")
    )


def get_staged_lines(decoded: DataFrame) -> DataFrame:
    """Select the register lines to stage from the output of `decode_registers`."""
    return data_rows(decoded).select(
        "file_id", "src_row", *UNIT_KEY, "unit_seq", *REGISTER_EXPORT_LAYOUT.columns
    )


def stage_registers(
    spark: SparkSession, landing_dir: str, manifest: DataFrame, out_dir: str
) -> DataFrame:
    """Overwrite `<out_dir>/staged_register` with the listed units' lines, merged per department.

    Unlisted and unreadable files go to `quarantine/register_files`, and listed units with no
    readable workbook are recorded in `units_without_workbook`. Neither case fails the job.
    """
    files = read_landing(spark, landing_dir).select(
        "file_id", "file", *UNIT_KEY, "content"
    )
    with cached(decode_registers(files, manifest)) as decoded:
        overwrite_table(
            get_rejected_files(decoded), out_dir, "quarantine/register_files"
        )
        loaded_units = (
            get_file_outcomes(decoded)
            .filter(isnull("error"))
            .select(UNIT_KEY)
            .distinct()
        )
        missing_units = listed_units(manifest).join(loaded_units, UNIT_KEY, "left_anti")
        overwrite_table(missing_units, out_dir, "units_without_workbook")
        lines = get_staged_lines(decoded).repartitionByRange(
            "department", *STAGED_ORDER
        )
        return overwrite_table_by_owner(
            lines, out_dir, "staged_register", "department", STAGED_ORDER
        )


def with_staged_order(staged: DataFrame) -> DataFrame:
    """Add `src_seq` to staged lines so that their read order matches `STAGED_ORDER`."""
    return staged.withColumn("src_seq", struct("unit_seq", "file_id"))


def ingest_booking_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore archived cabinet workbooks to a landing folder and load them into one table."""
    output_dir = resolve_output_folder(spark, out_dir, "ingest_booking_workbooks")
    with restored_landing(BOOKING_WORKBOOKS.read(spark, data_dir)) as landing_dir:
        return load_bookings(spark, landing_dir, output_dir)


def stage_prescription_registers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore archived register workbooks to a landing folder and stage them per department."""
    output_dir = resolve_output_folder(spark, out_dir, "stage_prescription_registers")
    with restored_landing(REGISTER_WORKBOOKS.read(spark, data_dir)) as landing_dir:
        return stage_registers(
            spark, landing_dir, read_current_manifest(spark, data_dir), output_dir
        )


def read_org_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the current manifest's departments and units, numbered in document order."""
    path = export_manifest(
        spark, data_dir, resolve_output_folder(spark, out_dir, "read_org_manifest")
    )
    return read_manifest_file(spark, path).drop("unit_seq")


def _write_bookings(decoded: DataFrame, out_dir: str) -> DataFrame:
    overwrite_table(get_rejected_files(decoded), out_dir, "quarantine/booking_files")
    return overwrite_table(data_rows(decoded).drop("landed_at"), out_dir, "bookings")
