"""End-to-end nightly pipeline, from stored rows or downloaded workbooks to published reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from rxtally.operators.bookings import PATIENT_DAY_KEY, validate_bookings
from rxtally.operators.frames import union_all
from rxtally.operators.grouping import READ_ORDER, deduplicate_with_drop_counts
from rxtally.operators.ordering import with_row_number
from rxtally.operators.prescriptions import VISIT_KEY, validate_lines
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.scope import filter_to_listed_departments
from rxtally.plans.jobs import forms
from rxtally.plans.jobs.handouts import hand_out, read_merged_registers
from rxtally.plans.jobs.loading import with_staged_order, load_bookings, stage_registers
from rxtally.plans.reconciliation import reports
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.files import TaskFileSystem
from rxtally.sinks.tables import (
    report_dropped_rows,
    overwrite_table,
    overwrite_table_by_owner,
)
from rxtally.sinks.versions import Versions
from rxtally.sinks.workbooks import WORKBOOKS_DIR, save_workbooks
from rxtally.sources.landing import restored_landing
from rxtally.sources.manifest import (
    read_current_manifest,
    export_manifest,
    get_listed_departments,
    read_manifest_file,
)
from rxtally.sources.tables import (
    BOOKING_ROWS,
    BOOKING_WORKBOOKS,
    REGISTER_ROWS,
    REGISTER_WORKBOOKS,
)
from rxtally.storage import reliable_checkpoint, resolve_output_folder, qualify_path

_CELL_COLUMNS = ("c1", "c2", "c3", "c4")


@dataclass(frozen=True)
class _ReportDraft:
    """A report before row numbering. All reports are cast to strings and numbered in one pass."""

    form: forms.WorkbookTemplate
    rows: DataFrame
    order: tuple[str, ...]

    def as_text(self) -> DataFrame:
        """Convert the rows to the common string schema, with a sort key named after the report."""
        department = col("department") if self.form.per_department else lit("")
        column_pairs = zip(self.form.headers, _CELL_COLUMNS)
        return self.rows.select(
            lit(self.form.name).alias("report"),
            department.alias("department"),
            struct(*self.order).alias(self.form.name),
            *(col(name).cast("string").alias(cell) for name, cell in column_pairs),
        )

    def from_text(self, numbered_rows: DataFrame) -> DataFrame:
        """Select this report's numbered rows and restore their original column names and types."""
        dtypes = dict(self.rows.dtypes)
        column_pairs = zip(self.form.headers, _CELL_COLUMNS)
        typed_columns = (
            col(cell).cast(dtypes[name]).alias(name) for name, cell in column_pairs
        )
        report_rows = numbered_rows.filter(col("report") == self.form.name)
        return report_rows.select("department", "position", *typed_columns)


def publish_reports(
    reconciliation: Reconciliation, manifest: DataFrame, out_dir: str
) -> DataFrame:
    """Publish the four reports as a new version under `<out_dir>/reports`.

    A version contains the `workbooks`, their `index`, the `dropped_rows` counts and the
    `printed_rows` table. It becomes current only after all writes succeed, and never contains files
    from another run. The dashboard workbook is then copied to the stable path `<out_dir>/dashboard`.

    Returns `printed_rows`: `report`, `department`, `position` and cells `c1` to `c4`.
    """
    departments = get_listed_departments(manifest)
    with Versions(manifest.sparkSession, f"{out_dir}/reports").publish() as version_dir:
        drafts = _build_report_drafts(
            *_deduplicate_feeds(reconciliation, version_dir), reconciliation.today
        )
        combined = union_all(*(draft.as_text() for draft in drafts))
        sort_columns = [draft.form.name for draft in drafts]
        numbered = with_row_number(combined, ["report", "department"], sort_columns)
        stored = overwrite_table(
            numbered.select("report", "department", "position", *_CELL_COLUMNS),
            version_dir,
            "printed_rows",
        )
        sheets = (
            draft.form.render(
                draft.from_text(stored), departments, reconciliation.today
            )
            for draft in drafts
        )
        save_workbooks(union_all(*sheets), version_dir)
    _update_dashboard(manifest.sparkSession, version_dir, out_dir)
    return stored


def run_from_landing(
    spark: SparkSession,
    booking_landing: str,
    register_landing: str,
    manifest_path: str,
    today: date,
    out_dir: str,
    merged_registers: bool = False,
) -> DataFrame:
    """Load two landing folders, stage the register, and publish the reports from those tables.

    Each department's staged lines are also published as a workbook in `<out_dir>/merged_register`.
    If `merged_registers` is set, `register_landing` holds such workbooks instead of unit exports.
    Each stage overwrites its own output, so a run that fails at any point is safe to rerun.
    """
    manifest = read_manifest_file(spark, manifest_path)
    raw_bookings = load_bookings(spark, booking_landing, out_dir)
    bookings = raw_bookings.withColumnRenamed("file_id", "src_seq")
    if merged_registers:
        merged = read_merged_registers(spark, register_landing, manifest)
        register = overwrite_table_by_owner(
            merged, out_dir, "staged_register", "department", READ_ORDER
        )
    else:
        register = with_staged_order(
            stage_registers(spark, register_landing, manifest, out_dir)
        )
        versioned_folder = Versions(spark, f"{out_dir}/{forms.MERGED_REGISTER.name}")
        hand_out(forms.MERGED_REGISTER, register, manifest, today, versioned_folder)
    return publish_reports(Reconciliation(bookings, register, today), manifest, out_dir)


def daily_reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile the stored feeds for the listed departments and publish all four reports."""
    manifest = read_current_manifest(spark, data_dir)
    register = filter_to_listed_departments(
        REGISTER_ROWS.read_checked(spark, data_dir), manifest
    )
    reconciliation = Reconciliation(
        BOOKING_ROWS.read_checked(spark, data_dir), register, today
    )
    output_dir = resolve_output_folder(spark, out_dir, "daily_reconciliation_run")
    return publish_reports(reconciliation, manifest, output_dir)


def workbooks_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Restore archived workbooks to landing folders and run the full pipeline on them."""
    output_dir = resolve_output_folder(spark, out_dir, "workbooks_to_reports_run")
    manifest_path = export_manifest(spark, data_dir, output_dir)
    with (
        restored_landing(BOOKING_WORKBOOKS.read(spark, data_dir)) as booking_landing,
        restored_landing(REGISTER_WORKBOOKS.read(spark, data_dir)) as register_landing,
    ):
        return run_from_landing(
            spark, booking_landing, register_landing, manifest_path, today, output_dir
        )


def _update_dashboard(spark: SparkSession, version_dir: str, out_dir: str) -> None:
    """Atomically replace the dashboard workbook, a small file with one row per division."""
    file_name = f"{forms.DASHBOARD.title}.xlsx"
    content = TaskFileSystem(qualify_path(spark, version_dir)).get(
        f"{WORKBOOKS_DIR}/{file_name}"
    )
    TaskFileSystem(qualify_path(spark, out_dir)).put(
        f"dashboard/{file_name}", lambda file: file.write(content)
    )


def _deduplicate_feeds(
    reconciliation: Reconciliation, version_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the valid, deduplicated visits and bookings, and write the dropped-row counts.

    Both are checkpointed, so each feed is scanned once for all reports and the counts.
    """
    common_columns = (*READ_ORDER, *PATIENT_DAY_KEY, "reason", "row_count")
    visits = deduplicate_with_drop_counts(
        validate_lines(reconciliation.register_rows), VISIT_KEY
    )
    visits = reliable_checkpoint(
        visits.select(*common_columns, "department", "unit", "insurance_id")
    )
    bookings = deduplicate_with_drop_counts(
        validate_bookings(reconciliation.booking_rows), PATIENT_DAY_KEY
    )
    bookings = reliable_checkpoint(
        bookings.select(*common_columns, "site", "cabinet", "slot_ts", "status")
    )
    report_dropped_rows({"booking": bookings, "register": visits}, version_dir)
    return visits.filter(isnull("reason")), bookings.filter(isnull("reason"))


def _build_report_drafts(
    visits: DataFrame, bookings: DataFrame, today: date
) -> list[_ReportDraft]:
    unit_compliance = reliable_checkpoint(
        reports.compute_unit_compliance(visits, bookings, today)
    )
    missing_bookings = reports.find_missing_bookings(visits, bookings, today)
    unmarked_attendance = reports.find_unmarked_attendance(visits, bookings, today)
    return [
        _ReportDraft(forms.MISSING_BOOKING, missing_bookings, READ_ORDER),
        _ReportDraft(forms.UNMARKED_ATTENDANCE, unmarked_attendance, READ_ORDER),
        _ReportDraft(forms.UNIT_COMPLIANCE, unit_compliance, ("unit",)),
        _ReportDraft(
            forms.DASHBOARD,
            reports.build_dashboard(unit_compliance, today),
            ("position",),
        ),
    ]
