"""Compliance breakdowns by doctor, category, weekday and drug, plus a manual audit sample."""

from datetime import date
from itertools import accumulate
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lag,
    least,
    lit,
    row_number,
    try_divide,
    upper,
    when,
    xxhash64,
)

from rxtally.functions.dates import iso_weekday, week_start
from rxtally.functions.indicator import division_of
from rxtally.functions.sketches import distinct_sketch, estimate_distinct_count
from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.grouping import READ_ORDER, salted_left_join
from rxtally.operators.matching import flag_compliant
from rxtally.operators.prescriptions import finished
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import count_compliance
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sinks.tables import overwrite_table
from rxtally.storage import reliable_checkpoint, resolve_output_folder

# Dashboard labels for a rolled-up dimension and for a null category.
ALL_LABEL = "(all)"
NO_CATEGORY_LABEL = "(none)"


def rank_doctors(flagged_visits: DataFrame) -> DataFrame:
    """Rank each unit's doctors by `bypassed` visits, with the cumulative share at each rank."""
    doctor_counts = reliable_checkpoint(
        flagged_visits.filter(isnotnull("doctor"))
        .groupBy("unit", upper("doctor").alias("doctor"))
        .agg(count("*").alias("total"), count_if(~col("compliant")).alias("bypassed"))
    )
    # Tied doctors have the same rank and cumulative share, so window over distinct counts only.
    unit_window = Window.partitionBy("unit")
    rank_window = unit_window.orderBy(desc("bypassed"))
    tie_count = col("count")
    bypassed_sum = F.sum(col("count") * col("bypassed"))
    ranks = (
        doctor_counts.groupBy("unit", "bypassed")
        .count()
        .select(
            "unit",
            "bypassed",
            (F.sum(tie_count).over(rank_window) - tie_count + 1)
            .cast("int")
            .alias("unit_rank"),
            try_divide(
                bypassed_sum.over(rank_window), bypassed_sum.over(unit_window)
            ).alias("cumulative_share"),
        )
    )
    bypass_rate = (col("bypassed") / col("total")).alias("bypass_rate")
    ranked = salted_left_join(
        doctor_counts, ranks, ["unit", "bypassed"], spread_by=["doctor"]
    )
    return ranked.select(
        *doctor_counts.columns, bypass_rate, "unit_rank", "cumulative_share"
    )


def build_compliance_cube(flagged_visits: DataFrame) -> DataFrame:
    """Build a cube of visit and exact distinct patient counts by division, category and weekday.

    A distinct count inside the cube would replicate every patient once per grouping set. Flags on
    each patient's first row per subtotal are additive, so only per-cell sums go through the cube.
    """
    dimensions = {
        "division": division_of("unit"),
        "category_code": coalesce("category_code", lit(NO_CATEGORY_LABEL)),
        "weekday": iso_weekday("day").cast("string"),
    }
    # The input is partitioned by patient and day, so this pre-aggregates hot keys without a shuffle.
    daily_counts = count_compliance(
        flagged_visits.withColumns(dimensions), *PATIENT_DAY_KEY, *dimensions
    )
    flag_cols = [f"first_{grouping_id}" for grouping_id in range(2 ** len(dimensions))]
    visit_sums = [F.sum(name).alias(name) for name in ("total", "compliant")]
    flag_counts = (count_if(name).alias(name) for name in flag_cols)
    cells = (
        _with_first_occurrence_flags(daily_counts, list(dimensions))
        .groupBy(*dimensions)
        .agg(*visit_sums, *flag_counts)
    )
    patient_count = array(*map(F.sum, flag_cols))[F.grouping_id().cast("int")]
    return (
        cells.cube(*dimensions)
        .agg(*visit_sums, patient_count.alias("patients"))
        .fillna(ALL_LABEL)
        .withColumn("rate", col("compliant") / col("total"))
    )


def get_top_unbooked_drugs(recon: Reconciliation, top_n: int = 10) -> DataFrame:
    """Return each division's `top_n` drugs by prescription lines without an active booking."""
    lines = finished(recon.lines, recon.today).filter(isnotnull("drug"))
    packs = when(col("quantity") > 0, col("quantity")).otherwise(0.0)
    daily_totals = lines.groupBy(*PATIENT_DAY_KEY, "unit", "drug").agg(
        count("*").alias("lines"), F.sum(packs).alias("packs")
    )
    # Pre-aggregate by unit and raw drug name so the string functions below run on few rows.
    drug_totals = (
        flag_compliant(daily_totals, recon.active)
        .groupBy("unit", "drug", "compliant")
        .agg(F.sum("lines").alias("lines"), F.sum("packs").alias("packs"))
    )
    is_unbooked = ~col("compliant")
    unbooked_lines = F.sum(when(is_unbooked, col("lines")))
    measures = {
        "outside_lines": unbooked_lines,
        "outside_share": unbooked_lines / F.sum("lines"),
        "outside_quantity": F.sum(when(is_unbooked, col("packs"))),
    }
    rank_window = Window.partitionBy("division").orderBy(desc("outside_lines"), "drug")
    return (
        drug_totals.groupBy(
            division_of("unit").alias("division"), upper("drug").alias("drug")
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter(col("outside_lines") > 0)
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select("division", "position", "drug", *measures)
    )


def build_patient_sketches(flagged_visits: DataFrame) -> DataFrame:
    """Count visits and build sketches of all and non-compliant patients per division and week."""
    week = week_start("day").cast("string")
    noncompliant_patient = when(~col("compliant"), col("patient"))
    return flagged_visits.groupBy(
        division_of("unit").alias("division"), week.alias("week")
    ).agg(
        count("*").alias("visits"),
        distinct_sketch(col("patient")).alias("patients"),
        distinct_sketch(noncompliant_patient).alias("bypass_patients"),
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients over a division and week cube from `build_patient_sketches`."""
    estimates = (
        estimate_distinct_count(name).alias(name)
        for name in ("patients", "bypass_patients")
    )
    cube = sketches.cube("division", "week").agg(
        F.sum("visits").alias("visits"), *estimates
    )
    return cube.fillna(ALL_LABEL)


def sample_strata(
    flagged_visits: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to `sample_size` visits per unit and compliance flag, with a sampling `weight`.

    Visits are ordered by a hash of their read order, so the sample is uniform and reproducible.
    Spark keeps only each task's `sample_size` lowest hashes per stratum before the shuffle.
    """
    strata_cols = ["unit", "compliant"]
    visits = reliable_checkpoint(
        flagged_visits.select(*READ_ORDER, *strata_cols, *PATIENT_DAY_KEY)
    )
    sample_window = Window.partitionBy(strata_cols).orderBy(
        xxhash64(lit(seed), *READ_ORDER), *READ_ORDER
    )
    sampled = visits.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= sample_size
    )
    stratum_sizes = visits.groupBy(strata_cols).agg(count("*").alias("stratum_size"))
    weight = (col("stratum_size") / least("stratum_size", lit(sample_size))).alias(
        "weight"
    )
    return sampled.join(stratum_sizes, strata_cols).select(
        *visits.columns, "stratum_size", weight
    )


def doctor_ranking(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Rank the doctors of each unit by how many of their visits bypassed the cabinets."""
    return rank_doctors(Reconciliation.load(spark, data_dir, today).verdicts)


def compliance_drilldown(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return compliance by division, benefit category and weekday, with all subtotals."""
    return build_compliance_cube(Reconciliation.load(spark, data_dir, today).verdicts)


def top_drugs_outside_cabinets(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the ten drugs that each division most often prescribes without a cabinet booking."""
    return get_top_unbooked_drugs(Reconciliation.load(spark, data_dir, today))


def approx_distinct_patients(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Estimate the patients served, and those who bypassed the cabinets, by division and week.

    The sketches are written to `<out_dir>/patient_sketches` and can be merged over other ranges.
    """
    sketches = build_patient_sketches(
        Reconciliation.load(spark, data_dir, today).verdicts
    )
    folder = resolve_output_folder(spark, out_dir, "approx_distinct_patients")
    return estimate_distinct_patients(
        overwrite_table(sketches, folder, "patient_sketches")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return a reproducible sample of 20 visits per unit and compliance flag for manual review."""
    return sample_strata(Reconciliation.load(spark, data_dir, today).verdicts)


def _with_first_occurrence_flags(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Add a `first_<grouping_id>` flag for each grouping set of a three-dimension cube.

    Each flag is true on one row per patient and combination of the set's values. Every grouping
    set is a prefix of some rotation of the dimensions, and sorting by that rotation makes its
    equal rows adjacent, so three sort orders cover all sets.
    """
    for rotation in range(len(dimensions)):
        sort_cols = dimensions[rotation:] + dimensions[:rotation]
        patient_window = Window.partitionBy("patient").orderBy(*sort_cols)
        change_flags = (
            ~col(name).eqNullSafe(lag(name).over(patient_window)) for name in sort_cols
        )
        prefix_flags = accumulate(
            change_flags, or_, initial=row_number().over(patient_window) == 1
        )
        flag_cols = {}
        for prefix_length, is_first in enumerate(prefix_flags):
            grouping_id = sum(
                2 ** dimensions[::-1].index(name) for name in sort_cols[prefix_length:]
            )
            flag_cols[f"first_{grouping_id}"] = isnotnull("patient") & is_first
        df = df.withColumns(flag_cols)
    return df
