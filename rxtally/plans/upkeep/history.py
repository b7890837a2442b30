"""History tables for both feeds, refreshed incrementally from the nightly week-to-date exports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rxtally.functions.dates import parse_day, week_start
from rxtally.operators.arrivals import get_new_rows
from rxtally.operators.frames import (
    broadcast_if_small,
    repartition_if_few_splits,
    union_all,
)
from rxtally.operators.grouping import with_group_min
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.scope import filter_to_extract_window
from rxtally.operators.summaries import count_compliance
from rxtally.periods import extract_window, get_week_start
from rxtally.plans.jobs.loading import decode_bookings, decode_registers
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import overwrite_table
from rxtally.sinks.upserts import UpsertTable
from rxtally.sources.landing import read_landing, restored_landing
from rxtally.sources.manifest import UNIT_KEY, read_current_manifest
from rxtally.sources.tables import BOOKING_WORKBOOKS, REGISTER_ROWS, REGISTER_WORKBOOKS
from rxtally.sources.workbooks import (
    data_rows,
    get_file_outcomes,
    get_rejected_files,
    with_digest,
)
from rxtally.storage import cached, reliable_checkpoint, exists, resolve_output_folder


@dataclass(frozen=True)
class FeedHistoryTable:
    """A feed's history table, partitioned by the week of its `date_text` column.

    The `owners` columns identify a source (a cabinet or unit) that exports independently.

    `origin` indicates whether a row's `src_seq` comes from an `archive` export or is the `file_id`
    of a `fresh` download. Archive rows superseded by a download are soft-deleted, so they are
    never ingested twice.
    """

    name: str
    date_text: str
    owners: list[str]

    def table(self, df: DataFrame, out_dir: str) -> UpsertTable:
        """Return the feed's `UpsertTable` under `out_dir`, using the schema of `df`."""
        day = parse_day(self.date_text)
        return UpsertTable(
            df.sparkSession, f"{out_dir}/{self.name}", df.schema, day=day
        )

    def refresh(
        self, archive_rows: DataFrame, fresh_rows: DataFrame, today: date, out_dir: str
    ) -> DataFrame:
        """Add new archive rows, replace the week to date with `fresh_rows` and return active rows.

        Only sources present in `fresh_rows` are replaced, so a failed download deletes nothing.
        Files for other weeks are not rewritten. `fresh_rows` is read twice, so it should be cached
        or cheap to recompute.
        """
        archive_rows = _with_origin(archive_rows, "archive")
        day = parse_day(self.date_text)
        table = self.table(archive_rows, out_dir)
        new_rows = (
            get_new_rows(archive_rows, _get_archive_rows(table.read()))
            if table.next_batch()
            else archive_rows
        )
        table.upsert(table.next_batch(), new_rows)

        window = extract_window(today)
        fresh_rows = filter_to_extract_window(fresh_rows, self.date_text, today).dropna(
            subset=self.owners
        )
        refreshed_sources = fresh_rows.select(
            *self.owners, lit(True).alias("is_refreshed")
        ).distinct()
        weeks = _get_refreshed_weeks(today)
        existing_rows = table.read(weeks=weeks).join(
            broadcast_if_small(refreshed_sources), self.owners, "left"
        )
        is_superseded = (col("is_refreshed") & day.isin(window.days())).eqNullSafe(True)
        existing_rows = existing_rows.withColumn(
            "is_replaced", col("is_replaced") | is_superseded
        )
        retained_rows = existing_rows.filter("origin = 'archive' OR NOT is_replaced")
        inserted_rows = _with_origin(
            fresh_rows.withColumnRenamed("file_id", "src_seq"), "fresh"
        )
        table.replace_weeks(weeks, union_all(retained_rows, inserted_rows))
        return table.read().filter("NOT is_replaced").drop("is_replaced")


BOOKINGS_HISTORY = FeedHistoryTable("bookings", "slot_raw", ["cabinet"])
REGISTER_HISTORY = FeedHistoryTable("register", "issued_raw", UNIT_KEY)


def reload_week(
    register_rows: DataFrame,
    files: DataFrame,
    manifest: DataFrame,
    today: date,
    out_dir: str,
) -> DataFrame:
    """Refresh `<out_dir>/register` from the downloads, deduplicating identical files per unit.

    Rejected files are written to `quarantine/register_files`.
    """
    null_unit_seq = lit(None).cast(manifest.schema["unit_seq"].dataType)
    archive_rows = register_rows.withColumn("unit_seq", null_unit_seq)
    with cached(decode_registers(with_digest(files), manifest)) as decoded:
        overwrite_table(
            get_rejected_files(decoded), out_dir, "quarantine/register_files"
        )
        return REGISTER_HISTORY.refresh(
            archive_rows, _get_deduplicated_file_lines(decoded), today, out_dir
        )


def refresh_history(
    archive: Reconciliation,
    booking_landing: str,
    register_landing: str,
    manifest: DataFrame,
    out_dir: str,
) -> Reconciliation:
    """Merge the landing folders into `<out_dir>/bookings` and `register`, and return both feeds.

    Fresh rows sort after all archive rows: bookings in download order, lines in staging order.
    """
    spark = manifest.sparkSession
    today = archive.today
    with cached(decode_bookings(spark, booking_landing)) as decoded:
        overwrite_table(
            get_rejected_files(decoded), out_dir, "quarantine/booking_files"
        )
        bookings = BOOKINGS_HISTORY.refresh(
            archive.booking_rows, data_rows(decoded), today, out_dir
        )
    register_files = read_landing(spark, register_landing)
    register = reload_week(
        archive.register_rows, register_files, manifest, today, out_dir
    )
    return Reconciliation(
        bookings.withColumn("src_seq", struct("origin", "src_seq")),
        register.withColumn("src_seq", struct("origin", "unit_seq", "src_seq")),
        today,
    )


def reload_register_week(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Replace the stored week with the latest nightly export and return the resulting register.

    `origin` indicates whether `source_id` is an archive file's `src_seq` or a download's `file_id`.
    """
    register = reload_week(
        REGISTER_ROWS.read(spark, data_dir),
        repartition_if_few_splits(REGISTER_WORKBOOKS.read(spark, data_dir), "file_id"),
        read_current_manifest(spark, data_dir),
        today,
        resolve_output_folder(spark, out_dir, "reload_register_week"),
    )
    line_columns = ("rx_number", "issued_raw", "patient_raw", "drug", "quantity")
    source_id = col("src_seq").alias("source_id")
    return register.select("origin", source_id, "src_row", *UNIT_KEY, *line_columns)


def refresh_history_run(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the nightly downloads into the history and return before/after counts per unit and day.

    On the initial load, the history equals the archive outside the refreshed weeks, so only those
    weeks are aggregated twice. An existing history may differ from the archive on any day.
    """
    feeds_before = Reconciliation.load(spark, data_dir, today)
    manifest = read_current_manifest(spark, data_dir)
    output_folder = resolve_output_folder(spark, out_dir, "refresh_history_run")
    history_tables = BOOKINGS_HISTORY, REGISTER_HISTORY
    is_initial_load = not any(
        exists(spark, f"{output_folder}/{table.name}") for table in history_tables
    )
    with (
        restored_landing(BOOKING_WORKBOOKS.read(spark, data_dir)) as booking_landing,
        restored_landing(REGISTER_WORKBOOKS.read(spark, data_dir)) as register_landing,
    ):
        feeds_after = refresh_history(
            feeds_before, booking_landing, register_landing, manifest, output_folder
        )
    new_counts = reliable_checkpoint(_count_by_unit_day(feeds_after))
    old_counts = (
        _derive_archive_counts(feeds_before, new_counts, output_folder)
        if is_initial_load
        else _count_by_unit_day(feeds_before)
    )
    old_counts, new_counts = (
        counts.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in ("total", "compliant")}
        )
        for suffix, counts in (("before", old_counts), ("after", new_counts))
    )
    return old_counts.join(new_counts, ["unit", "day"], "full").fillna(0)


def _count_by_unit_day(feeds: Reconciliation) -> DataFrame:
    return count_compliance(feeds.verdicts, "unit", "day")


def _derive_archive_counts(
    archive: Reconciliation, refreshed_counts: DataFrame, out_dir: str
) -> DataFrame:
    """Derive the archive's counts from those of a history initialized from it and refreshed once.

    The history's first batch is the archive partitioned by week, so only the refreshed weeks are
    read.
    """
    weeks = _get_refreshed_weeks(archive.today)
    initial_snapshot = Reconciliation(
        BOOKINGS_HISTORY.table(archive.booking_rows, out_dir).read(
            before=1, weeks=weeks
        ),
        REGISTER_HISTORY.table(archive.register_rows, out_dir).read(
            before=1, weeks=weeks
        ),
        archive.today,
    )
    unchanged_counts = refreshed_counts.filter(
        ~week_start("day").cast("string").isin(*weeks)
    )
    return union_all(unchanged_counts, _count_by_unit_day(initial_snapshot))


def _get_refreshed_weeks(today: date) -> set[str]:
    return {str(get_week_start(day)) for day in extract_window(today)}


def _with_origin(df: DataFrame, origin: str) -> DataFrame:
    return df.withColumns({"origin": lit(origin), "is_replaced": lit(False)})


def _get_archive_rows(history: DataFrame) -> DataFrame:
    return history.filter(col("origin") == "archive")


def _get_deduplicated_file_lines(decoded: DataFrame) -> DataFrame:
    files = with_group_min(
        get_file_outcomes(decoded), [*UNIT_KEY, "digest"], "file_id", "first_copy"
    )
    duplicate_file_ids = files.filter("file_id != first_copy").select("file_id")
    return data_rows(decoded).join(
        broadcast_if_small(duplicate_file_ids), "file_id", "left_anti"
    )
