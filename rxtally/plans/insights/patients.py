"""Patient visit patterns over time.

Each analysis first deduplicates its input to one row per patient and day. This bounds each
patient's window partition by the number of calendar days, even for hot keys such as placeholder
names.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    desc,
    get,
    max_by,
    percentile_approx,
    sort_array,
)

from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.grouping import first_row_per_group
from rxtally.operators.matching import flag_compliant
from rxtally.operators.prescriptions import finished, usable_lines
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.series import with_gap_days
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sources.tables import REGISTER_ROWS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def find_habitual_bypassers(recon: Reconciliation, min_days: int = 3) -> DataFrame:
    """Return patients with at least `min_days` non-compliant days, and their current streak."""
    patient_days = flag_compliant(
        first_row_per_group(finished(recon.lines, recon.today), PATIENT_DAY_KEY),
        recon.active,
    )
    latest_first_window = Window.partitionBy("patient").orderBy(desc("day"))
    return (
        patient_days.withColumn(
            "in_current_run", ~bool_or("compliant").over(latest_first_window)
        )
        .groupBy("patient")
        .agg(
            count("*").alias("visit_days"),
            count_if(~col("compliant")).alias("bypass_days"),
            count_if("in_current_run").alias("current_run"),
            F.max("day").alias("last_day"),
            max_by("unit", "day").alias("last_unit"),
        )
        .filter(col("bypass_days") >= min_days)
    )


def find_unbooked_due_patients(
    recon: Reconciliation, days_ahead: int = 7, min_days: int = 3
) -> DataFrame:
    """Return unbooked regular patients due within `days_ahead`, based on their median visit gap."""
    patient_days = first_row_per_group(
        recon.lines.filter(col("day") <= recon.today), PATIENT_DAY_KEY
    )
    median_index = ((count("gap") - 1) / 2).cast("int")
    lower_median = get(sort_array(collect_list("gap")), median_index)
    patient_stats = (
        with_gap_days(patient_days)
        .groupBy("patient")
        .agg(
            count("*").alias("days"),
            max_by("unit", "day").alias("unit"),
            F.max("day").alias("last_day"),
            lower_median.alias("usual_gap"),
        )
    )
    due_range = recon.today + timedelta(1), recon.today + timedelta(days_ahead)
    booked_patients = recon.active.filter(col("day") > recon.today).select("patient")
    return (
        patient_stats.withColumn("due_day", date_add("last_day", "usual_gap"))
        .filter((col("days") >= min_days) & col("due_day").between(*due_range))
        .join(booked_patients, "patient", "left_anti")
        .drop("days")
    )


def compute_gap_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the days between visits, by the later visit's benefit category."""
    gaps = with_gap_days(first_row_per_group(lines, PATIENT_DAY_KEY)).dropna(
        subset=["gap", "category_code"]
    )
    quantiles = percentile_approx("gap", list(_QUANTILES.values()))
    return gaps.groupBy("category_code").agg(
        count("*").alias("gaps"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def repeat_bypass_patients(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List patients who repeatedly receive prescriptions without a cabinet booking."""
    return find_habitual_bypassers(Reconciliation.load(spark, data_dir, today))


def refill_due_outreach(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """List regular patients to contact: due for a refill within a week but not yet booked."""
    return find_unbooked_due_patients(Reconciliation.load(spark, data_dir, today))


def approx_visit_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the days between prescriptions in each benefit category, for schedule planning."""
    return compute_gap_quantiles(usable_lines(REGISTER_ROWS.read(spark, data_dir)))
