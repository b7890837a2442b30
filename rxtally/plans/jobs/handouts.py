"""Publish and read per-department workbooks: merged registers and missing-booking reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    regexp_extract,
    regexp_replace,
)

from rxtally.functions.layout import file_safe, autofit_column_width
from rxtally.operators.frames import broadcast_if_small, union_all
from rxtally.operators.grouping import READ_ORDER
from rxtally.operators.ordering import with_row_number
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.scope import filter_to_listed_departments
from rxtally.plans.jobs.forms import MERGED_REGISTER, MISSING_BOOKING, WorkbookTemplate
from rxtally.plans.jobs.loading import with_staged_order, stage_registers
from rxtally.plans.reconciliation.reports import find_missing_bookings
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.versions import Versions
from rxtally.sinks.workbooks import ROWS_PER_SHEET, WORKBOOKS_DIR, save_workbooks
from rxtally.sources.landing import read_files, restored_landing
from rxtally.sources.manifest import read_current_manifest, get_listed_departments
from rxtally.sources.tables import REGISTER_ROWS, REGISTER_WORKBOOKS
from rxtally.sources.workbooks import (
    SheetLayout,
    get_data_rows_or_fail,
    decode_stored_workbooks,
)
from rxtally.storage import resolve_output_folder, qualify_path

# The columns of the merged register that the reconciliation needs.
ANALYSED_COLUMNS = ("unit", "issued_raw", "insurance_id", "patient_raw")


def hand_out(
    template: WorkbookTemplate,
    df: DataFrame,
    manifest: DataFrame,
    today: date,
    versioned_folder: Versions,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Publish each listed department's rows, in read order, as a new version of its workbook.

    Returns the index of the written files, with the `department` of each.
    """
    departments = get_listed_departments(manifest)
    filtered = filter_to_listed_departments(df, manifest).select(
        "department", *READ_ORDER, *template.headers
    )
    numbered = with_row_number(filtered, ["department"], READ_ORDER)
    with versioned_folder.publish() as version_dir:
        file_index = save_workbooks(
            template.render(numbered, departments, today, rows_per_sheet), version_dir
        )
    return file_index.join(
        departments.select("department", template.dated_title(today)), "title"
    )


def read_published_workbooks(
    file_index: DataFrame, version_dir: str, layout: SheetLayout
) -> DataFrame:
    """Read published workbooks, numbering `position` continuously across a department's files."""
    # The window is small: the index has one row per million lines of a department.
    cumulative_rows = F.sum("row_count").over(
        Window.partitionBy("department").orderBy("part")
    )
    row_offset = (cumulative_rows - col("row_count") - layout.banner_rows).alias(
        "shift"
    )
    expected_files = file_index.select("file", "department", row_offset)
    found_files = _list_files(
        file_index.sparkSession, f"{version_dir}/{WORKBOOKS_DIR}", file=col("file")
    )
    rows = _decode_expected_files(
        f"{version_dir}/{WORKBOOKS_DIR}", found_files, expected_files, "file", layout
    )
    position = (col("src_row") + col("shift")).alias("position")
    return rows.select("department", position, *layout.columns)


def merge_registers(
    spark: SparkSession,
    landing_dir: str,
    manifest: DataFrame,
    out_dir: str,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Stage the registers in a landing folder and publish one merged workbook per department.

    Writes a new version of `<out_dir>/merged_register` and returns the rows read back from it.
    """
    staged = with_staged_order(stage_registers(spark, landing_dir, manifest, out_dir))
    versioned_folder = Versions(spark, f"{out_dir}/{MERGED_REGISTER.name}")
    file_index = hand_out(
        MERGED_REGISTER,
        staged,
        manifest,
        date.today(),
        versioned_folder,
        rows_per_sheet,
    )
    # `unit` is never null in staged lines, so a blank cell represents an empty string.
    return read_published_workbooks(
        file_index, versioned_folder.current(), MERGED_REGISTER.layout
    ).fillna({"unit": ""})


def read_merged_registers(
    spark: SparkSession, folder: str, manifest: DataFrame
) -> DataFrame:
    """Read register rows from a folder of `<department>.xlsx` files and their `~<n>` part files.

    Only the listed departments' files and `ANALYSED_COLUMNS` are decoded. Reading fails if one of
    those departments has no readable workbook, because all its visits would go uncounted.
    """
    stem = regexp_replace("file", r"(~\d{1,9})?\.xlsx$", "")
    part_number = regexp_extract("file", r"~(\d{1,9})\.xlsx$", 1).try_cast("long")
    expected_files = get_listed_departments(manifest).withColumn(
        "stem", file_safe(col("department"))
    )
    layout = MERGED_REGISTER.layout.only(*ANALYSED_COLUMNS)
    found_files = _list_files(
        spark, folder, stem=stem, src_seq=coalesce(part_number, lit(1))
    )
    return _decode_expected_files(folder, found_files, expected_files, "stem", layout)


def compute_text_column_widths(df: DataFrame, template: WorkbookTemplate) -> DataFrame:
    """Compute the autofit `width` of each of the template's string columns, per department."""
    dtypes = dict(df.dtypes)
    string_columns = [name for name in template.headers if dtypes[name] == "string"]
    width_exprs = (
        autofit_column_width(col(name), template.headers[name]).alias(name)
        for name in string_columns
    )
    widths = df.groupBy("department").agg(*width_exprs)
    return widths.unpivot("department", string_columns, "column_name", "width")


def publish_department_workbooks(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a dated workbook of missing bookings for every listed department, even if empty.

    Returns each department's file name, row count and column widths.
    """
    reconciliation = Reconciliation.load(spark, data_dir, today)
    missing_bookings = find_missing_bookings(
        reconciliation.visits, reconciliation.kept_bookings, today
    )
    output_dir = resolve_output_folder(spark, out_dir, "publish_department_workbooks")
    versioned_folder = Versions(spark, f"{output_dir}/{MISSING_BOOKING.name}")
    file_index = hand_out(
        MISSING_BOOKING,
        missing_bookings,
        read_current_manifest(spark, data_dir),
        today,
        versioned_folder,
    )
    width_columns = ("unit_width", "date_width", "insurance_width", "patient_width")
    return file_index.groupBy("department").agg(
        min_by("file", "part").alias("file_name"),
        F.sum("row_count").alias("row_count"),
        *(F.max(col("widths")[i]).alias(name) for i, name in enumerate(width_columns)),
    )


def staged_workbook_round_trip(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Publish each listed department's full register as a workbook and read it back.

    Returns the columns that the reconciliation needs, as read from the written files.
    """
    register_rows = REGISTER_ROWS.read(spark, data_dir)
    manifest = read_current_manifest(spark, data_dir)
    output_dir = resolve_output_folder(spark, out_dir, "staged_workbook_round_trip")
    versioned_folder = Versions(spark, f"{output_dir}/{MERGED_REGISTER.name}")
    file_index = hand_out(
        MERGED_REGISTER,
        register_rows,
        manifest,
        today,
        versioned_folder,
        rows_per_sheet,
    )
    return read_published_workbooks(
        file_index,
        versioned_folder.current(),
        MERGED_REGISTER.layout.only(*ANALYSED_COLUMNS),
    )


def merge_department_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_sheet: int = ROWS_PER_SHEET,
) -> DataFrame:
    """Restore archived register workbooks to a landing folder and merge them per department."""
    output_dir = resolve_output_folder(spark, out_dir, "merge_department_workbooks")
    manifest = read_current_manifest(spark, data_dir)
    with restored_landing(REGISTER_WORKBOOKS.read(spark, data_dir)) as landing_dir:
        return merge_registers(spark, landing_dir, manifest, output_dir, rows_per_sheet)


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spreadsheet width required by each text column of each department's register."""
    return compute_text_column_widths(
        REGISTER_ROWS.read(spark, data_dir), MERGED_REGISTER
    )


def _list_files(spark: SparkSession, folder: str, **columns: Column) -> DataFrame:
    """List each file's `path` and the `columns` derived from its name, without reading content."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return read_files(spark, folder).select(*aliased_columns, col("file").alias("path"))


def _decode_expected_files(
    folder: str,
    found_files: DataFrame,
    expected_files: DataFrame,
    join_key: str,
    layout: SheetLayout,
) -> DataFrame:
    """Decode the rows of the files expected for each `department`, failing if any is missing."""
    matched_files = found_files.join(broadcast_if_small(expected_files), join_key)
    missing_files = expected_files.join(
        found_files.select(join_key), join_key, "left_anti"
    )
    files = union_all(matched_files, missing_files).drop(join_key)
    decoded = decode_stored_workbooks(
        files, qualify_path(found_files.sparkSession, folder), layout
    )
    return get_data_rows_or_fail(decoded, "department")
