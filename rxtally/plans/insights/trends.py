"""Daily and weekly trends of the compliance indicator.

Every transformation first aggregates visits per unit and day or week. Window functions then run
over those aggregates, so their size depends only on the date range and the number of units.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    percentile,
    rank,
    struct,
    try_divide,
    unix_date,
    when,
)

from rxtally.functions.dates import days_in_span, week_start, weekdays_in_span
from rxtally.functions.indicator import division_of
from rxtally.operators.prescriptions import usable_lines, aggregate_visits
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.series import fill_calendar, find_streaks
from rxtally.operators.summaries import roll_up_counts, count_compliance, with_score
from rxtally.periods import DateRange, year_to_date
from rxtally.rules import DEFAULT_RUN_DATE, SCORE_BANDS
from rxtally.sources.tables import REGISTER_ROWS

TRAILING_DAYS = 28


def compute_weekly_scores(verdicts: DataFrame) -> DataFrame:
    """Compute each division's weekly score, week-over-week change and rank within the week."""
    unit_counts = count_compliance(
        verdicts, "unit", week_start("day").alias("week_start")
    )
    weekly_scores = with_score(
        roll_up_counts(unit_counts, division_of("unit").alias("division"), "week_start")
    )
    division_window = Window.partitionBy("division").orderBy(unix_date("week_start"))
    return weekly_scores.withColumns(
        {
            "pct_change": col("pct")
            - F.max("pct").over(division_window.rangeBetween(-7, -7)),
            "week_rank": rank().over(
                Window.partitionBy("week_start").orderBy(desc("pct"))
            ),
        }
    )


def compute_running_compliance(verdicts: DataFrame, date_range: DateRange) -> DataFrame:
    """Compute week-to-date counts and the trailing rate per unit for each day in `date_range`."""
    range_with_lookback = DateRange(
        date_range.first - timedelta(TRAILING_DAYS - 1), date_range.last
    )
    counts = count_compliance(verdicts, "unit", "day")
    daily_counts = fill_calendar(
        counts, ["unit"], days_in_span(range_with_lookback), ["total", "compliant"]
    )
    week_window = Window.partitionBy("unit", week_start("day")).orderBy("day")
    trailing_window = (
        Window.partitionBy("unit").orderBy("day").rowsBetween(1 - TRAILING_DAYS, 0)
    )
    total = F.sum("total")
    compliant = F.sum("compliant")
    return daily_counts.select(
        "unit",
        "day",
        total.over(week_window).alias("week_total"),
        compliant.over(week_window).alias("week_compliant"),
        total.over(trailing_window).alias("total_28d"),
        try_divide(compliant.over(trailing_window), total.over(trailing_window)).alias(
            "rate_28d"
        ),
    ).filter(col("day") >= date_range.first)


def find_low_compliance_streaks(
    verdicts: DataFrame, below_pct: int = SCORE_BANDS[1].lowest_pct, min_days: int = 3
) -> DataFrame:
    """Find streaks of days on which a unit's unrounded compliance rate is below `below_pct`.

    Only days with visits are considered.
    """
    is_low = col("compliant") * 100 < col("total") * below_pct
    sum_exprs = (F.sum(name).alias(name) for name in ("total", "compliant"))
    streaks = find_streaks(
        count_compliance(verdicts, "unit", "day"), ["unit"], is_low, *sum_exprs
    )
    return streaks.filter(col("days") >= min_days).withColumnRenamed("days", "low_days")


def decompose_weekly_change(verdicts: DataFrame) -> DataFrame:
    """Compute each unit's contribution to the hospital's weekly change, in percentage points.

    `rate_effect` is due to the change in the unit's compliance rate, and `mix_effect` to the change
    in its share of visits. Each change is weighted by the two-week mean of the other factor
    (Kitagawa decomposition, 1955), so a week's effects sum exactly to its total change.
    """
    counts = count_compliance(verdicts, "unit", week_start("day").alias("week"))
    share = col("total") / F.sum("total").over(Window.partitionBy("week"))
    metrics = struct(
        (col("compliant") / col("total")).alias("rate"), share.alias("share")
    )
    # Duplicate each unit-week: it is both the current week and, 7 days later, the previous week.
    exploded = counts.withColumn("standing", metrics).withColumn(
        "lead", explode(lit([0, 7]))
    )
    week_pairs = exploded.groupBy(
        date_add("week", "lead").alias("week_start"), "unit"
    ).agg(
        F.max(when(col("lead") == 7, col("standing"))).alias("old"),
        F.max(when(col("lead") == 0, col("standing"))).alias("new"),
    )
    week_window = Window.partitionBy("week_start")
    has_both_weeks = (count("old").over(week_window) > 0) & (
        count("new").over(week_window) > 0
    )
    old_rate = coalesce("old.rate", "new.rate")
    new_rate = coalesce("new.rate", "old.rate")
    old_share, new_share = (
        coalesce(f"{side}.share", lit(0.0)) for side in ("old", "new")
    )
    return (
        week_pairs.withColumn("has_both", has_both_weeks)
        .filter("has_both")
        .select(
            "week_start",
            "unit",
            (100 * (new_rate - old_rate) * (old_share + new_share) / 2).alias(
                "rate_effect"
            ),
            (100 * (new_share - old_share) * (old_rate + new_rate) / 2).alias(
                "mix_effect"
            ),
        )
    )


def find_outlier_days(
    visits: DataFrame, date_range: DateRange, threshold: float = 4.0
) -> DataFrame:
    """Find weekdays whose visit count is more than `threshold` MADs from the unit's median.

    The MAD (median absolute deviation) has a lower bound of 1.
    """
    counts = visits.groupBy("unit", "day").agg(count("*").alias("visits"))
    unit_window = Window.partitionBy("unit")
    deviation = col("visits") - col("usual")
    mad = greatest(percentile(F.abs(deviation), 0.5).over(unit_window), lit(1.0))
    return (
        fill_calendar(counts, ["unit"], weekdays_in_span(date_range), ["visits"])
        .withColumn("usual", percentile("visits", 0.5).over(unit_window))
        .withColumn("score", deviation / mad)
        .filter(F.abs("score") > threshold)
    )


def weekly_division_trend(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each division's indicator, points and rank for every week."""
    return compute_weekly_scores(Reconciliation.load(spark, data_dir, today).verdicts)


def rolling_unit_compliance(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return week-to-date and trailing 28-day compliance per unit for each day of the year to date."""
    verdicts = Reconciliation.load(spark, data_dir, today).verdicts
    return compute_running_compliance(verdicts, year_to_date(today))


def low_compliance_streaks(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return streaks of three or more days in which a unit stayed in the zero-point score band."""
    return find_low_compliance_streaks(
        Reconciliation.load(spark, data_dir, today).verdicts
    )


def indicator_change_drivers(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose each weekly change in the indicator into per-unit rate and mix effects."""
    return decompose_weekly_change(Reconciliation.load(spark, data_dir, today).verdicts)


def unit_volume_anomalies(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return this year's weekdays on which a unit's visit count was unusually low or high."""
    visits = aggregate_visits(usable_lines(REGISTER_ROWS.read(spark, data_dir)))
    return find_outlier_days(visits, year_to_date(today))
