"""Point-in-time backfill of the daily indicator for past run dates."""

from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    greatest,
    lit,
    sequence,
    struct,
)

from rxtally.functions.dates import week_start
from rxtally.functions.indicator import division_percent
from rxtally.functions.statuses import is_valid
from rxtally.operators.bookings import PATIENT_DAY_KEY
from rxtally.operators.frames import single_row_df
from rxtally.operators.grouping import READ_ORDER
from rxtally.operators.prescriptions import VISIT_KEY
from rxtally.operators.reconciliation import Reconciliation
from rxtally.operators.summaries import count_compliance
from rxtally.periods import DateRange, reporting_period, year_to_date
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.session import get_shuffle_partitions
from rxtally.storage import list_child_names, resolve_output_folder

HISTORY_SCHEMA = "run_date date, period_start date, period_end date, total bigint, compliant bigint, pct int"

# Each pass scans both feeds once; an interruption loses at most one pass of work.
DATES_PER_PASS = 92


def replay_indicator(feeds: Reconciliation, run_dates: list[date]) -> DataFrame:
    """Compute the hospital indicator as of each run date, using only rows that had landed by then.

    The feeds are aggregated and joined once for all dates. A day is reported by at most seven
    runs, so each patient-day has at most seven candidates for its first booking, one per run that
    first saw a new row. Visits are exploded by run date only after the join.
    """
    date_range = DateRange(
        reporting_period(min(run_dates)).first, max(run_dates) - timedelta(1)
    )
    candidate = struct(
        *READ_ORDER, "first_run", is_valid(col("status")).alias("is_valid")
    )
    booking_candidates = (
        _with_run_date_bounds(feeds.bookings, date_range)
        .groupBy(*PATIENT_DAY_KEY, "first_run")
        .agg(F.min(candidate).alias("mark"))
        .groupBy(PATIENT_DAY_KEY)
        .agg(collect_list("mark").alias("marks"))
    )
    lines_by_visit = _with_run_date_bounds(feeds.lines, date_range).groupBy(
        *VISIT_KEY, "last_run"
    )
    first_booking = array_min(
        F.filter("marks", lambda x: x["first_run"] <= col("run_date"))
    )
    verdicts = (
        lines_by_visit.agg(F.min("first_run").alias("first_run"))
        .join(booking_candidates, PATIENT_DAY_KEY, "left")
        .withColumn("run_date", explode(sequence("first_run", "last_run")))
        .withColumn("compliant", first_booking["is_valid"])
    )
    calendar = single_row_df(
        verdicts.sparkSession, explode(lit(run_dates)).alias("run_date")
    )
    yesterday = date_sub("run_date", 1)
    return (
        calendar.join(count_compliance(verdicts, "run_date"), "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            week_start(yesterday).alias("period_start"),
            yesterday.alias("period_end"),
            "total",
            "compliant",
            division_percent(col("compliant"), col("total")).alias("pct"),
        )
    )


def backfill(
    feeds: Reconciliation,
    run_dates: DateRange,
    out_dir: str,
    redo: bool = False,
    dates_per_pass: int = DATES_PER_PASS,
) -> DataFrame:
    """Backfill `<out_dir>/daily_indicator`, which is partitioned by run date.

    Existing partitions are skipped, so an interrupted backfill can resume. With `redo`, the
    partitions for `run_dates` are overwritten. Other partitions are never modified.
    """
    if run_dates.first > run_dates.last:
        raise ValueError(f"The first run date lies after the last: {run_dates.label()}")
    spark = feeds.booking_rows.sparkSession
    path = f"{out_dir}/daily_indicator"
    existing_partitions = set() if redo else set(list_child_names(spark, path))
    pending_dates = [
        day for day in run_dates.days() if f"run_date={day}" not in existing_partitions
    ]
    for batch in batched(pending_dates, dates_per_pass):
        num_partitions = min(len(batch), get_shuffle_partitions(spark))
        writer = (
            replay_indicator(feeds, list(batch))
            .repartition(num_partitions, "run_date")
            .write
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            path, "overwrite", "run_date"
        )
    history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    requested_rows = history.filter(col("run_date").between(*run_dates))
    return requested_rows.select("run_date", *history.drop("run_date").columns)


def backfill_daily_indicator(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    since: date | None = None,
    redo: bool = False,
) -> DataFrame:
    """Backfill the indicator for each run date from `since` to `today` (default: year to date)."""
    run_dates = DateRange(since or year_to_date(today).first + timedelta(1), today)
    output_folder = resolve_output_folder(spark, out_dir, "backfill_daily_indicator")
    return backfill(
        Reconciliation.load(spark, data_dir, today), run_dates, output_folder, redo
    )


def _with_run_date_bounds(df: DataFrame, date_range: DateRange) -> DataFrame:
    """Add `first_run` and `last_run`, the first and last run dates that report each row.

    Rows outside `date_range`, or that landed too late for any run to report them, are dropped.
    """
    run_bounds = {
        "first_run": greatest(date_add("day", 1), col("landed_at").cast("date")),
        "last_run": date_add(week_start("day"), 7),
    }
    return (
        df.filter(col("day").between(*date_range))
        .withColumns(run_bounds)
        .filter("first_run <= last_run")
    )
