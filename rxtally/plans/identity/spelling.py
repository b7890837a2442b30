"""Find visits that fail to match a booking only because the name is spelled differently."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from rxtally.functions.indicator import unit_percent
from rxtally.functions.names import loose_name
from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.matching import flag_compliant, get_unmatched_days
from rxtally.operators.prescriptions import finished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.similarity import find_similar_pairs
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.storage import reliable_checkpoint


def rematch_by_loose_name(recon: Reconciliation) -> DataFrame:
    """Count, per unit, the non-compliant visits that would match a booking on `loose_name`."""
    raw_name = col("patient_raw")
    active_bookings = reliable_checkpoint(
        recon.active.select(*PATIENT_DAY_KEY, loose_name(raw_name).alias("loose"))
    )
    booking_keys = active_bookings.select(
        "loose", "day", (col("loose") != "").alias("is_rematched")
    ).distinct()
    return (
        flag_compliant(recon.finished_visits, active_bookings)
        .withColumn("loose", loose_name(when(~col("compliant"), raw_name)))
        .groupBy("loose", "day", "unit")
        .agg(count("*").alias("total"), count_if("compliant").alias("compliant"))
        .join(booking_keys, ["loose", "day"], "left")
        .withColumn("recovered", when(col("is_rematched"), expr("total - compliant")))
        .groupBy("unit")
        .agg(*(F.sum(name).alias(name) for name in ("total", "compliant", "recovered")))
        .fillna({"recovered": 0})
        .withColumn(
            "pct_loose", unit_percent(expr("compliant + recovered"), col("total"))
        )
    )


def suggest_bookings(unmatched_days: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match each unbooked visit to the same day's unmatched booking with the closest name.

    Expects the output of `get_unmatched_days`. `candidates` counts all unmatched bookings within
    `max_edits`; ties are broken by name.
    """
    names = unmatched_days.select(
        "day", col("patient").alias("text"), col("prescribed").alias("is_left")
    )
    best_match = F.min(struct("distance", "right"))
    return (
        find_similar_pairs(names, ["day"], max_edits)
        .groupBy(col("left").alias("patient"), "day")
        .agg(
            best_match["right"].alias("booked_name"),
            best_match["distance"].alias("distance"),
            count("*").alias("candidates"),
        )
    )


def normalised_name_rematch(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure non-compliance due only to Cyrillic Yo, homoglyphs, spacing or a missing patronymic."""
    return rematch_by_loose_name(Reconciliation.load(spark, data_dir, today))


def fuzzy_booking_matches(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Suggest the likely booking for each unmatched visit where one of the names has a typo."""
    recon = Reconciliation.load(spark, data_dir, today)
    return suggest_bookings(
        finished(get_unmatched_days(recon.lines, recon.active), today)
    )
