"""Daily reports: two staff worklists, the unit summary, the dashboard and the indicator score."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
    when,
)

from rxtally.functions.dates import slot_label
from rxtally.operators.bookings import get_active_bookings, get_past_no_shows
from rxtally.operators.frames import append_row
from rxtally.operators.grouping import READ_ORDER
from rxtally.operators.matching import (
    flag_compliant,
    match_no_shows,
    get_unbooked_visits,
)
from rxtally.operators.prescriptions import finished, unfinished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import (
    count_compliance,
    sum_by_division,
    with_score,
    with_unit_percent,
)
from rxtally.periods import reporting_period
from rxtally.rules import (
    DEFAULT_RUN_DATE,
    DIVISION_RULES,
    PERIOD_LABEL,
    TOTAL_LABEL,
    DivisionRule,
)

# Template for the dashboard's period caption. The first letter is a Latin "c", not Cyrillic.
PERIOD_CAPTION = "c {first} по {last}"


def find_missing_bookings(
    visits: DataFrame, deduped_bookings: DataFrame, today: date
) -> DataFrame:
    """Find visits on or after `today` whose patient has no active booking on any day.

    The result includes the visit's `READ_ORDER` columns.
    """
    unbooked = get_unbooked_visits(
        unfinished(visits, today), get_active_bookings(deduped_bookings, today)
    )
    issue_date = col("day").alias("issue_date")
    return unbooked.select(
        *READ_ORDER, "department", "unit", issue_date, "insurance_id", "patient"
    )


def find_unmarked_attendance(
    visits: DataFrame, deduped_bookings: DataFrame, today: date
) -> DataFrame:
    """Find past no-show bookings whose patient received a prescription on the same day.

    Returns one row per matching visit, including the booking's `READ_ORDER` columns.
    """
    matched = match_no_shows(get_past_no_shows(deduped_bookings, today), visits)
    label = slot_label(col("slot_ts")).alias("slot_label")
    return matched.select(*READ_ORDER, "site", "cabinet", "patient", label)


def compute_unit_compliance(
    visits: DataFrame, deduped_bookings: DataFrame, today: date
) -> DataFrame:
    """Compute the total, compliant count and compliance rate of finished visits per unit name."""
    verdicts = flag_compliant(
        finished(visits, today), get_active_bookings(deduped_bookings, today)
    )
    return with_unit_percent(count_compliance(verdicts, "unit"))


def build_dashboard(
    unit_summary: DataFrame,
    today: date,
    rules: Sequence[DivisionRule] = DIVISION_RULES,
    total_label: str = TOTAL_LABEL,
) -> DataFrame:
    """Build numbered dashboard rows: divisions sorted by name, then the total, then the period."""
    rates = with_score(
        sum_by_division(unit_summary, rules=rules, total_label=total_label)
    ).select(
        when(col("division") == total_label, 2).otherwise(1).alias("section"),
        "division",
        col("pct").cast("string").alias("value"),
    )
    caption = reporting_period(today).label(PERIOD_CAPTION)
    dashboard_rows = append_row(rates, section=3, division=PERIOD_LABEL, value=caption)
    # Safe to collect into one array: the number of divisions is bounded by the rules, not the data.
    ordered = dashboard_rows.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    return ordered.select(posexplode("rows").alias("index", "row")).select(
        (col("index") + 1).alias("position"), "row.division", "row.value"
    )


def report_missing_booking(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List patients with a prescription today but no cabinet booking, so staff can still add one.

    The join key is the name alone, so an active booking on any other day also excludes a patient.
    """
    feeds = Reconciliation.load(spark, data_dir, today)
    return find_missing_bookings(feeds.visits, feeds.kept_bookings, today).drop(
        *READ_ORDER
    )


def report_unmarked_attendance(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List past bookings still marked absent although the patient got a prescription that day."""
    feeds = Reconciliation.load(spark, data_dir, today)
    return find_unmarked_attendance(feeds.visits, feeds.kept_bookings, today).drop(
        *READ_ORDER
    )


def report_unit_compliance(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the main report: how many of each unit's visits have a matching cabinet booking.

    Today is excluded because its bookings can still be entered.
    """
    feeds = Reconciliation.load(spark, data_dir, today)
    return compute_unit_compliance(feeds.visits, feeds.kept_bookings, today)


def report_indicator_dashboard(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the indicator per division and for the hospital, followed by the reporting period."""
    return build_dashboard(report_unit_compliance(spark, data_dir, today), today)


def report_indicator_score(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the rating score for the hospital and for each division scored on its own."""
    return with_score(sum_by_division(report_unit_compliance(spark, data_dir, today)))
