"""Tables maintained by the streaming jobs. Any session can read them while the streams are running."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.corrections import (
    BOOKING_KEY,
    PRECEDENCE_COLUMNS,
    latest_change_agg,
)
from rxtally.sinks.upserts import MergeFn, UpsertTable, latest_by_key, sum_by_key
from rxtally.sources.manifest import UNIT_KEY

ALERT_KEY = [*PATIENT_DAY_KEY, "cabinet", "department"]
OPEN_ITEM_KEY = ["department", *PATIENT_DAY_KEY]
FILE_DEDUP_KEY = [*UNIT_KEY, "digest"]


@dataclass(frozen=True)
class StreamTableSpec:
    """A table's path relative to its stream's output directory, and its `UpsertTable` arguments."""

    name: str
    schema: str
    merge: MergeFn | None = None
    day: str | None = None

    def open(self, spark: SparkSession, folder: str) -> UpsertTable:
        """Open the table with the batches committed so far."""
        return UpsertTable(
            spark, f"{folder}/{self.name}", self.schema, self.merge, self.day
        )


def _merge_latest_statuses(rows: DataFrame) -> DataFrame:
    latest_change = latest_change_agg("status")
    return rows.groupBy(BOOKING_KEY).agg(
        *(latest_change[name].alias(name) for name in ("status", *PRECEDENCE_COLUMNS)),
        F.sum("changes").alias("changes"),
    )


def _merge_earliest_slots(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(ALERT_KEY).agg(F.min("slot_ts").alias("slot_ts"))


def _merge_open_items(items: DataFrame) -> DataFrame:
    """Keep the latest row per item. A key-only row is a tombstone that deletes the item."""
    return latest_by_key(*OPEN_ITEM_KEY)(items).filter(isnotnull("line_count"))


FIRST_BOOKINGS = StreamTableSpec(
    "first_bookings",
    "patient string, day date, src_seq bigint, src_row bigint, cabinet string, status string, "
    "seen bigint",
    latest_by_key(*PATIENT_DAY_KEY),
    "day",
)
HOURLY_LOAD = StreamTableSpec(
    "hourly_load",
    "cabinet string, hour_start timestamp_ntz, bookings bigint",
    sum_by_key("cabinet", "hour_start"),
)
LATEST_STATUSES = StreamTableSpec(
    "latest_statuses",
    "cabinet string, patient_raw string, slot_raw string, status string, changed_at timestamp_ntz, "
    "correction_id bigint, changes bigint",
    _merge_latest_statuses,
)
REJECTED_CORRECTIONS = StreamTableSpec(
    "quarantine/corrections",
    "correction_id bigint, site string, cabinet string, patient_raw string, slot_raw string, "
    "status string, changed_at timestamp_ntz, reason string",
)
ALERTS = StreamTableSpec(
    "alerts",
    "patient string, day date, cabinet string, department string, slot_ts timestamp_ntz",
    _merge_earliest_slots,
    "day",
)
PENDING_ALERTS = replace(ALERTS, name="pending_alerts")
# Events joined into alerts: absences have a null department, prescriptions a null cabinet and slot.
ALERT_EVENTS = replace(ALERTS, name="sightings")
OPEN_ITEMS = StreamTableSpec(
    "open_items",
    "department string, patient string, day date, line_count bigint, opened_at timestamp_ntz",
    _merge_open_items,
    "day",
)
BOOKED_DAYS = StreamTableSpec(
    "booked_days", "patient string, day date", latest_by_key(*PATIENT_DAY_KEY), "day"
)
LOADED_FILES = StreamTableSpec(
    "loaded_files",
    "department string, unit string, digest string, file_id bigint",
    latest_by_key(*FILE_DEDUP_KEY),
)
LOADED_LINES = StreamTableSpec(
    "lines",
    "file_id bigint, src_row bigint, department string, unit string, rx_number string, "
    "issued_raw string, doctor string, insurance_id string, patient_raw string, "
    "category_code string, address string, drug string, quantity double, landed_at timestamp_ntz",
)
REJECTED_FILES = StreamTableSpec(
    "quarantine/register_files",
    "file_id bigint, department string, unit string, file_name string, landed_at timestamp_ntz, "
    "reason string, content binary",
)
UNIT_LOAD_SUMMARY = StreamTableSpec(
    "account",
    "department string, unit string, file_count bigint, broken_files bigint, repeat_files bigint, "
    "line_count bigint",
    sum_by_key(*UNIT_KEY),
)
