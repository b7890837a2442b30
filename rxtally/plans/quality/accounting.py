"""Audit the outcome of every input row, since each dropped row affects the indicator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from rxtally.operators.bookings import (
    PATIENT_DAY_KEY,
    validate_bookings,
    with_booking_state,
)
from rxtally.operators.frames import union_all
from rxtally.operators.grouping import READ_ORDER, deduplicate_with_drop_counts
from rxtally.operators.prescriptions import VISIT_KEY, validate_lines
from rxtally.operators.reconciliation import Reconciliation
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import overwrite_table_by_category
from rxtally.sources.tables import BOOKING_ROWS, REGISTER_ROWS
from rxtally.storage import resolve_output_folder


def quarantine_invalid_rows(
    validated: DataFrame, feed: str, raw_date_column: str, out_dir: str
) -> DataFrame:
    """Write all rows of a validated feed, partitioned by `outcome`.

    A single pass writes `<out_dir>/<feed>/outcome=accepted`, `outcome=quarantined` and, for
    bookings, `outcome=subtotal`. Returns the reason and invalid value for each quarantined row.
    """
    reason = col("reason")
    outcome = (
        when(reason.isNull(), "accepted")
        .when(reason == "subtotal", "subtotal")
        .otherwise("quarantined")
    )
    stored = overwrite_table_by_category(
        validated.withColumn("outcome", outcome), out_dir, feed, "outcome", kinds=3
    )
    bad_value = when(reason == "short_name", col("patient_raw")).when(
        reason == "bad_date", col(raw_date_column)
    )
    return stored.filter(col("outcome") == "quarantined").select(
        lit(feed).alias("feed"), *READ_ORDER, "reason", bad_value.alias("bad_value")
    )


def count_row_outcomes(reconciliation: Reconciliation) -> DataFrame:
    """Count input rows by `feed` and outcome (the `fate` column), scanning each feed once."""
    patient_days = _aggregate_booking_days(reconciliation).join(
        _aggregate_register_days(reconciliation), PATIENT_DAY_KEY, "full"
    )
    state = col("state")
    reason = col("reason")
    visits = col("visits")
    is_valid = isnotnull("day")
    is_past_day = col("day") < reconciliation.today
    is_booked = state.eqNullSafe("active")
    count_exprs = {
        ("booking", "subtotal"): when(reason == "subtotal", col("bookings")),
        ("booking", "rejected"): when(reason != "subtotal", col("bookings")),
        ("booking", "repeat"): when(is_valid, col("bookings") - 1),
        ("booking", "no_show"): when(is_valid & (state == "no_show"), 1),
        ("booking", "void"): when(is_valid & (state == "void"), 1),
        ("booking", "active"): when(is_valid & is_booked, 1),
        ("register", "rejected"): when(~is_valid, col("lines")),
        ("register", "repeat"): when(is_valid, col("lines") - visits),
        ("register", "unfinished"): when(~is_past_day, visits),
        ("register", "compliant"): when(is_past_day & is_booked, visits),
        ("register", "not_compliant"): when(is_past_day & ~is_booked, visits),
    }
    total_exprs = (
        struct(lit(feed), lit(outcome), coalesce(F.sum(row_count), lit(0)))
        for (feed, outcome), row_count in count_exprs.items()
    )
    totals = patient_days.agg(array(*total_exprs).alias("fates"))
    return totals.select(inline("fates").alias("feed", "fate", "row_count"))


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid rows of both feeds and return each one's reason and invalid value."""
    bookings = validate_bookings(BOOKING_ROWS.read_checked(spark, data_dir))
    lines = validate_lines(REGISTER_ROWS.read_checked(spark, data_dir))
    output_dir = resolve_output_folder(spark, out_dir, "quarantine_bad_rows")
    return union_all(
        quarantine_invalid_rows(
            bookings.drop(*PATIENT_DAY_KEY, "slot_ts"),
            "booking",
            "slot_raw",
            output_dir,
        ),
        quarantine_invalid_rows(
            lines.drop(*PATIENT_DAY_KEY), "register", "issued_raw", output_dir
        ),
    )


def row_funnel(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count exported rows by outcome, so published counts can be reconciled with the exports."""
    return count_row_outcomes(Reconciliation.load(spark, data_dir, today))


def _aggregate_booking_days(reconciliation: Reconciliation) -> DataFrame:
    deduplicated = deduplicate_with_drop_counts(
        validate_bookings(reconciliation.booking_rows), PATIENT_DAY_KEY
    )
    return with_booking_state(deduplicated, reconciliation.today).withColumnRenamed(
        "row_count", "bookings"
    )


def _aggregate_register_days(reconciliation: Reconciliation) -> DataFrame:
    visits = deduplicate_with_drop_counts(
        validate_lines(reconciliation.register_rows), VISIT_KEY
    )
    return visits.groupBy(PATIENT_DAY_KEY).agg(
        count("*").alias("visits"), F.sum("row_count").alias("lines")
    )
