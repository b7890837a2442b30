"""Operational metrics for cabinets (prescribing rooms)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    try_divide,
)

from rxtally.functions.dates import is_off_schedule, week_start
from rxtally.operators.bookings import PATIENT_DAY_KEY, get_valid_bookings
from rxtally.operators.grouping import first_row_per_group
from rxtally.operators.matching import prescribed_days
from rxtally.operators.prescriptions import finished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.series import collapse_runs
from rxtally.rules import DEFAULT_RUN_DATE, RESCHEDULED
from rxtally.sources.tables import BOOKING_ROWS, CABINETS


def summarize_cabinet_weeks(recon: Reconciliation) -> DataFrame:
    """Count each cabinet's past bookings per week, by state.

    No-shows with a same-day prescription count as `unmarked` rather than as true no-shows in
    `true_no_show_rate`.
    """
    booking_states = finished(recon.states, recon.today).filter(isnotnull("cabinet"))
    is_active = col("state") == "active"
    is_no_show = col("state") == "no_show"
    true_no_show_rate = try_divide(
        col("no_shows") - col("unmarked"), col("active") + col("no_shows")
    )
    return (
        booking_states.join(prescribed_days(recon.lines), PATIENT_DAY_KEY, "left")
        .groupBy("cabinet", week_start("day").alias("week_start"))
        .agg(
            count("*").alias("bookings"),
            count_if(is_active).alias("active"),
            count_if(is_no_show).alias("no_shows"),
            count_if(col("state") == "void").alias("voided"),
            count_if(is_active & is_off_schedule("slot_ts")).alias("off_schedule"),
            count_if(is_no_show & col("prescribed")).alias("unmarked"),
        )
        .withColumn("true_no_show_rate", true_no_show_rate)
    )


def compute_visit_flows(flagged_visits: DataFrame, cabinets: DataFrame) -> DataFrame:
    """Count compliant visits per unit and cabinet, with their share of unit and cabinet totals."""
    flows = (
        flagged_visits.filter(isnotnull("cabinet"))
        .groupBy("unit", "cabinet")
        .agg(count("*").alias("visits"), count_distinct("patient").alias("patients"))
    )
    cabinet_flags = cabinets.groupBy("cabinet").agg(
        bool_or("prescribing").alias("prescribing")
    )
    share_cols = (
        (col("visits") / F.sum("visits").over(Window.partitionBy(key))).alias(
            f"{key}_share"
        )
        for key in ("unit", "cabinet")
    )
    is_prescribing = col("prescribing").eqNullSafe(True).alias("prescribing")
    return flows.join(cabinet_flags, "cabinet", "left").select(
        *flows.columns, *share_cols, is_prescribing
    )


def find_rescheduling_runs(bookings: DataFrame) -> DataFrame:
    """Return each patient's runs of consecutive rescheduled slots, with the following booking."""
    slots = first_row_per_group(bookings, ["patient", "slot_ts"])
    runs = collapse_runs(slots, ["patient"], "slot_ts", "status")
    days_lost = datediff(col("next_at").cast("date"), col("slot_ts").cast("date"))
    return runs.filter(col("status") == RESCHEDULED).select(
        "patient",
        col("slot_ts").alias("first_slot"),
        col("length").alias("moves"),
        col("next_at").alias("outcome_slot"),
        col("next_value").alias("outcome_status"),
        days_lost.alias("days_lost"),
    )


def cabinet_scorecard(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report weekly bookings, no-shows, off-schedule visits and unmarked attendance per cabinet."""
    return summarize_cabinet_weeks(Reconciliation.load(spark, data_dir, today))


def unit_cabinet_flows(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report which cabinets serve each unit and where compliance relies on non-prescribing ones."""
    flagged_visits = Reconciliation.load(spark, data_dir, today).verdicts
    return compute_visit_flows(flagged_visits, CABINETS.read(spark, data_dir))


def reschedule_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of each run of rescheduled bookings and the resulting delay in days."""
    return find_rescheduling_runs(
        get_valid_bookings(BOOKING_ROWS.read(spark, data_dir))
    )
