"""Root-cause and gap analysis of the compliance indicator."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from rxtally.functions.indicator import (
    division_percent,
    rating_points,
    visits_to_next_band,
)
from rxtally.functions.statuses import is_valid
from rxtally.operators.bookings import PATIENT_DAY_KEY, first_bookings
from rxtally.operators.frames import union_all
from rxtally.operators.grouping import READ_ORDER, first_row_per_group
from rxtally.operators.matching import flag_compliant
from rxtally.operators.prescriptions import finished, usable_lines, aggregate_visits
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import sum_by_division, with_score
from rxtally.rules import ABSENT, CANCELLED, DEFAULT_RUN_DATE, RESCHEDULED
from rxtally.sources.tables import REGISTER_ROWS
from rxtally.storage import reliable_checkpoint


def count_failure_reasons(recon: Reconciliation) -> DataFrame:
    """Count each unit's non-compliant `visits` by `reason`, with each reason's `share`."""
    booking_states = reliable_checkpoint(
        recon.states.select(*PATIENT_DAY_KEY, "status", "state")
    )
    status = col("status")
    is_active = col("state").eqNullSafe("active")
    ever_booked = booking_states.groupBy("patient").agg(
        bool_or(is_active).alias("is_known")
    )
    reason = (
        when(status == ABSENT, "marked_absent")
        .when(status == CANCELLED, "cancelled")
        .when(status == RESCHEDULED, "rescheduled")
        .when(isnotnull("state"), "no_status")
        .when(col("is_known"), "other_day")
        .otherwise("not_booked")
    )
    noncompliant_visits = recon.finished_visits.join(
        booking_states, PATIENT_DAY_KEY, "left"
    ).filter(~is_active)
    return (
        noncompliant_visits.groupBy("patient", "unit", "status", "state")
        .count()
        .join(ever_booked, "patient", "left")
        .groupBy("unit", reason.alias("reason"))
        .agg(F.sum("count").alias("visits"))
        .withColumn(
            "share", col("visits") / F.sum("visits").over(Window.partitionBy("unit"))
        )
    )


def find_shadowed_bookings(recon: Reconciliation) -> DataFrame:
    """Return past patient-days whose first booking is invalid although a later one is valid."""
    status = col("status")
    booking_struct = struct(*READ_ORDER, "cabinet", status.alias("hidden_status"))
    first_valid = F.min(when(is_valid(status), booking_struct))
    patient_days = first_bookings(
        finished(recon.bookings, recon.today), hidden=first_valid
    )
    visit_counts = recon.finished_visits.groupBy(PATIENT_DAY_KEY).agg(
        count("*").alias("visits")
    )
    return (
        patient_days.filter(~is_valid(status) & isnotnull("hidden"))
        .select(*PATIENT_DAY_KEY, status.alias("kept_status"), "hidden.*")
        .join(visit_counts, PATIENT_DAY_KEY, "left")
        .fillna({"visits": 0})
    )


def find_repeated_patient_days(visits: DataFrame) -> DataFrame:
    """Return patient-days with multiple visits, along with the units involved and the `cause`."""
    # Both collected sets are bounded by the size of the organisation, not by the row count.
    patient_days = visits.groupBy(PATIENT_DAY_KEY).agg(
        count("*").alias("visits"),
        size(collect_set("department")).cast("long").alias("departments"),
        array_join(sort_array(collect_set("unit")), "; ").alias("units"),
    )
    cause = (
        when(col("visits") == col("departments"), "departments")
        .when(col("departments") == 1, "date_spelling")
        .otherwise("both")
    )
    return patient_days.filter(col("visits") > 1).withColumn("cause", cause)


def compare_line_and_visit_rates(recon: Reconciliation) -> DataFrame:
    """Compare prescription-level and visit-level compliance rates for each division."""
    # Lines with a null `rx_number` must not be deduplicated together, so key them by read order.
    fallback_key = when(isnull("rx_number"), struct(*READ_ORDER))
    lines = finished(recon.lines, recon.today).withColumn("own_key", fallback_key)
    prescriptions = (
        first_row_per_group(lines, ["rx_number", "own_key"])
        .groupBy(*PATIENT_DAY_KEY, "unit")
        .agg(count("*").alias("prescriptions"))
    )
    visits = recon.finished_visits.select(
        *PATIENT_DAY_KEY, "unit", lit(1).alias("visits")
    )
    flagged = flag_compliant(union_all(prescriptions, visits).fillna(0), recon.active)
    compliant_flag = col("compliant").cast("int")
    unit_counts = flagged.groupBy("unit").agg(
        F.sum("prescriptions").alias("prescriptions"),
        F.sum(compliant_flag * col("prescriptions")).alias("compliant"),
        F.sum("visits").alias("visits"),
        F.sum(compliant_flag * col("visits")).alias("compliant_visits"),
    )
    division_counts = sum_by_division(unit_counts, unit_counts.columns[1:]).filter(
        col("prescriptions") > 0
    )
    return division_counts.select(
        "division",
        "prescriptions",
        "compliant",
        division_percent(col("compliant"), col("prescriptions")).alias("line_pct"),
        division_percent(col("compliant_visits"), col("visits")).alias("visit_pct"),
    )


def compute_gap_to_next_band(recon: Reconciliation) -> DataFrame:
    """Count, per division, visits `needed` for the next band and `fixable` by a status update."""
    state = col("state")
    is_fixable = (state == "no_show") | (state.isNotNull() & isnull("status"))
    booking_states = recon.states.select(*PATIENT_DAY_KEY, "status", "state")
    unit_counts = (
        recon.finished_visits.join(booking_states, PATIENT_DAY_KEY, "left")
        .groupBy("unit")
        .agg(
            count("*").alias("total"),
            count_if(state == "active").alias("compliant"),
            count_if(is_fixable).alias("fixable"),
        )
    )
    total = col("total")
    compliant = col("compliant")
    fixable = col("fixable")
    division_scores = with_score(
        sum_by_division(unit_counts, unit_counts.columns[1:])
    ).filter(total > 0)
    return division_scores.select(
        "division",
        "points",
        visits_to_next_band(compliant, total).alias("needed"),
        fixable,
        rating_points(division_percent(compliant + fixable, total)).alias(
            "points_if_fixed"
        ),
    )


def noncompliance_reasons(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Break down non-compliance per unit: wrong status, voided booking, wrong day or no booking."""
    return count_failure_reasons(Reconciliation.load(spark, data_dir, today))


def hidden_valid_bookings(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List valid bookings that are ignored because an invalid one was listed first that day."""
    return find_shadowed_bookings(Reconciliation.load(spark, data_dir, today))


def double_counted_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patient-days double-counted across departments or through inconsistent date formats."""
    return find_repeated_patient_days(
        aggregate_visits(usable_lines(REGISTER_ROWS.read(spark, data_dir)))
    )


def line_level_indicator(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the indicator both per prescription, as the rating defines it, and per visit."""
    return compare_line_and_visit_rates(Reconciliation.load(spark, data_dir, today))


def points_gap(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report the visits each division must fix to gain points, and if status updates suffice."""
    return compute_gap_to_next_band(Reconciliation.load(spark, data_dir, today))
