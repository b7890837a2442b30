"""Counts per unit and day, updated incrementally as exports land instead of fully recomputed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, isnull, lit, timestamp_diff

from rxtally.functions.statuses import is_valid
from rxtally.operators.arrivals import (
    EXPORT_SCHEMA,
    summarize_exports,
    filter_by_exports,
)
from rxtally.operators.bookings import PATIENT_DAY_KEY, get_valid_bookings
from rxtally.operators.frames import union_all
from rxtally.operators.grouping import READ_ORDER, first_row_per_group
from rxtally.operators.prescriptions import VISIT_KEY, finished, usable_lines
from rxtally.operators.summaries import count_compliance
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.upserts import UpsertTable, latest_by_key
from rxtally.sources.tables import BOOKING_ROWS, REGISTER_ROWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder

_EVIDENCE_SCHEMA = (
    "patient string, day date, department string, issued_raw string, src_seq bigint, "
    "src_row bigint, unit string, is_valid boolean"
)
_COUNTS_SCHEMA = "unit string, day date, total bigint, compliant bigint"


def build_evidence(booking_rows: DataFrame, register_rows: DataFrame) -> DataFrame:
    """Union the compliance inputs from both feeds. Booking rows have a null department."""
    is_valid_col = is_valid(col("status")).alias("is_valid")
    return union_all(
        usable_lines(register_rows).select(*VISIT_KEY, *READ_ORDER, "unit"),
        get_valid_bookings(booking_rows).select(
            *PATIENT_DAY_KEY, *READ_ORDER, is_valid_col
        ),
    )


class ComplianceLedger:
    """Persisted counts per unit and day, with the evidence needed to update them.

    `evidence` is partitioned by week and holds the first line per visit and the first booking per
    patient and day. `counts` treats every day as complete, so it does not depend on the run date;
    readers filter out incomplete days. `loaded` tracks the exports already ingested.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.evidence = UpsertTable(
            spark, f"{folder}/evidence", _EVIDENCE_SCHEMA, _deduplicate_evidence, "day"
        )
        self.counts = UpsertTable(
            spark, f"{folder}/unit_day_counts", _COUNTS_SCHEMA, latest_by_key("day")
        )
        self.loaded = UpsertTable(
            spark,
            f"{folder}/loaded",
            f"feed string, {EXPORT_SCHEMA}",
            latest_by_key("feed", "export"),
        )

    def merge(self, batch_id: int, evidence: DataFrame) -> None:
        """Upsert a batch of `build_evidence` rows and recompute the affected days. Idempotent.

        Whole days are recomputed because a late-arriving row can replace the stored one, which may
        change a visit's compliance or move it to another unit. Days left uncounted by an
        interrupted run are recomputed as well.
        """
        self.evidence.upsert(batch_id, _deduplicate_evidence(evidence))
        pending_batch_ids = (
            n for n in self.evidence.batches() if n >= self.counts.next_batch()
        )
        affected_days_df = (
            self.evidence.changes(*pending_batch_ids).select("day").distinct()
        )
        affected_df = self.evidence.read(keys=affected_days_df)
        is_booking = isnull("department")
        bookings_df = affected_df.filter(is_booking).select(
            *PATIENT_DAY_KEY, col("is_valid").alias("compliant")
        )
        compliance_df = affected_df.filter(~is_booking).join(
            bookings_df, PATIENT_DAY_KEY, "left"
        )
        self.counts.upsert(batch_id, count_compliance(compliance_df, "unit", "day"))


def load_new_exports(
    ledger: ComplianceLedger,
    booking_rows: DataFrame,
    register_rows: DataFrame,
    batches: int,
) -> None:
    """Merge exports that are new or have grown, in up to `batches` equal landing-time intervals.

    A batch's exports are marked as loaded last. Merging is idempotent, so an interrupted run can be
    retried without data loss.
    """
    feeds = {"booking": booking_rows, "register": register_rows}
    export_summaries = (
        summarize_exports(feeds[name]).select(lit(name).alias("feed"), "*")
        for name in feeds
    )
    new_exports_df = reliable_checkpoint(
        union_all(*export_summaries).subtract(ledger.loaded.read())
    )
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    landed_seconds = coalesce(
        timestamp_diff("SECOND", epoch, col("export.landed_at")), lit(0)
    )
    min_seconds, max_seconds = new_exports_df.agg(
        F.min(landed_seconds), F.max(landed_seconds)
    ).first()
    if min_seconds is None:
        return
    time_bucket = floor(
        (landed_seconds - min_seconds) * batches / (max_seconds - min_seconds + 1)
    )
    for (bucket_id,) in sorted(new_exports_df.select(time_bucket).distinct().collect()):
        batch_id, exports_df = ledger.evidence.next_batch(), new_exports_df.filter(
            time_bucket == bucket_id
        )
        feed_dfs = (
            filter_by_exports(feeds[name], exports_df.filter(col("feed") == name))
            for name in feeds
        )
        ledger.merge(batch_id, build_evidence(*feed_dfs))
        ledger.loaded.upsert(batch_id, exports_df)


def incremental_unit_day_counts(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    batches: int = 3,
) -> DataFrame:
    """Incrementally update the stored counts per unit and day, in batches by landing time.

    A rerun on the same `out_dir` loads only exports that have arrived since, including late ones.
    """
    feeds = BOOKING_ROWS.read(spark, data_dir), REGISTER_ROWS.read(spark, data_dir)
    ledger = ComplianceLedger(
        spark, resolve_output_folder(spark, out_dir, "incremental_unit_day_counts")
    )
    load_new_exports(ledger, *feeds, batches)
    return finished(ledger.counts.read(), today)


def _deduplicate_evidence(evidence: DataFrame) -> DataFrame:
    return first_row_per_group(evidence, VISIT_KEY)
