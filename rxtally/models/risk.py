"""Risk models for booking no-shows and for visits that bypass the cabinets.

Both models are trained on the months before the run date's month and evaluated on that month. To
avoid leakage, a row's features come only from the row itself and from strictly earlier days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    log,
    regexp_replace,
    unix_date,
    upper,
)

from rxtally.functions.dates import iso_weekday
from rxtally.models.classifier import train_and_score_holdout
from rxtally.operators.bookings import (
    PATIENT_DAY_KEY,
    first_bookings,
    get_valid_bookings,
    with_booking_state,
)
from rxtally.operators.frames import broadcast_if_small
from rxtally.operators.grouping import READ_ORDER
from rxtally.operators.prescriptions import finished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import count_compliance
from rxtally.periods import month_to_date
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sources.tables import BOOKING_ROWS
from rxtally.storage import reliable_checkpoint, resolve_output_folder

# Smoothing prior: a patient's own history outweighs the average after about this many days.
_PRIOR_DAYS = 2

# Lookback window for a unit's recent rate, and the pseudo-count added to each outcome.
_RECENT_DAYS = 14
_PRIOR_VISITS = 10

# Three Cyrillic words. A name in any other format is unlikely to match its booking.
_PLAIN_NAME_PATTERN = r"^[А-ЯЁ-]+ [А-ЯЁ]+ [А-ЯЁ]+\z"

NO_SHOW_FEATURES = ("site", "cabinet", "weekday", "hour", "earlier_yes", "earlier_no")
BYPASS_FEATURES = (
    "unit",
    "doctor",
    "category",
    "weekday",
    "unit_trend",
    "habit",
    "is_plain_name",
)


def build_no_show_examples(booking_rows: DataFrame, today: date) -> DataFrame:
    """Return finished bookings that were attended or missed, with features and a `no_show` label."""
    bookings = with_booking_state(
        first_bookings(finished(get_valid_bookings(booking_rows), today)), today
    )
    return bookings.filter(col("state") != "void").select(
        *PATIENT_DAY_KEY,
        "site",
        "cabinet",
        iso_weekday("day").cast("string").alias("weekday"),
        hour("slot_ts").cast("string").alias("hour"),
        (col("state") == "no_show").alias("no_show"),
        *_patient_history_features(col("state") == "no_show"),
    )


def build_bypass_examples(verdicts: DataFrame) -> DataFrame:
    """Return finished visits with features and a `bypassed` label."""
    visits = reliable_checkpoint(
        verdicts.select(
            *READ_ORDER,
            *PATIENT_DAY_KEY,
            "unit",
            upper("doctor").alias("doctor"),
            regexp_replace("category_code", "^0+", "").alias("category"),
            iso_weekday("day").cast("string").alias("weekday"),
            (~col("compliant")).alias("bypassed"),
        )
    )
    # A patient's visits on one day share a label, so deduplicate them to avoid label leakage.
    patient_days = visits.select(*PATIENT_DAY_KEY, "bypassed").distinct()
    history = patient_days.select(
        *PATIENT_DAY_KEY, *_patient_history_features(col("bypassed"))
    )
    unit_rate = col("unit_rate")
    # Normalizing by the unit's rate keeps this feature centered on zero as the history grows.
    bypass_propensity = col("earlier_yes") / unit_rate - col("earlier_no") / (
        1 - unit_rate
    )
    features = {
        "unit_trend": log(unit_rate / (1 - unit_rate)),
        "habit": bypass_propensity,
        "is_plain_name": col("patient").rlike(_PLAIN_NAME_PATTERN),
    }
    enriched = visits.join(history, PATIENT_DAY_KEY).join(
        _recent_unit_rates(visits), ["unit", "day"]
    )
    return reliable_checkpoint(enriched.withColumns(features))


def no_show_risk_model(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the no-show `risk` of each booking in the current month, to target reminders."""
    scores = train_and_score_holdout(
        reliable_checkpoint(
            build_no_show_examples(BOOKING_ROWS.read(spark, data_dir), today)
        ),
        is_held_out=col("day") >= month_to_date(today).first,
        label="no_show",
        features=NO_SHOW_FEATURES,
        probability="risk",
        out_dir=resolve_output_folder(spark, out_dir, "no_show_risk_model"),
    )
    return scores.select(*PATIENT_DAY_KEY, "cabinet", "no_show", "risk")


def bypass_risk_model(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predict the bypass `risk` of each visit in the current month, so it can be booked in time."""
    scores = train_and_score_holdout(
        build_bypass_examples(Reconciliation.load(spark, data_dir, today).verdicts),
        is_held_out=col("day") >= month_to_date(today).first,
        label="bypassed",
        features=BYPASS_FEATURES,
        probability="risk",
        out_dir=resolve_output_folder(spark, out_dir, "bypass_risk_model"),
    )
    return scores.select(*READ_ORDER, "unit", "bypassed", "risk")


def _patient_history_features(outcome: Column) -> list[Column]:
    """Return outcome rates over the patient's earlier days. Expects one row per patient and day.

    Uses smoothed rates because raw counts keep growing and would drift out of the training range.
    """
    patient_window = Window.partitionBy("patient").orderBy("day")
    history_window = patient_window.rowsBetween(Window.unboundedPreceding, -1)
    smoothed_day_count = count("*").over(history_window) + _PRIOR_DAYS
    return [
        (count_if(outcome).over(history_window) / smoothed_day_count).alias(
            "earlier_yes"
        ),
        (count_if(~outcome).over(history_window) / smoothed_day_count).alias(
            "earlier_no"
        ),
    ]


def _recent_unit_rates(visits: DataFrame) -> DataFrame:
    """Return `unit_rate` per unit and day: the smoothed bypass rate over the preceding weeks."""
    daily = count_compliance(
        visits.withColumn("compliant", ~col("bypassed")), "unit", "day"
    )
    lookback_window = (
        Window.partitionBy("unit")
        .orderBy(unix_date("day"))
        .rangeBetween(-_RECENT_DAYS, -1)
    )
    total, compliant = (
        coalesce(F.sum(count_col).over(lookback_window), lit(0))
        for count_col in ("total", "compliant")
    )
    rate = (total - compliant + _PRIOR_VISITS) / (total + 2 * _PRIOR_VISITS)
    return broadcast_if_small(daily.select("unit", "day", rate.alias("unit_rate")))
