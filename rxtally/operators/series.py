"""Time series operators: calendar gap filling and run detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from rxtally.functions.dates import hour_start
from rxtally.storage import reliable_checkpoint


def fill_calendar(
    daily_df: DataFrame, keys: Sequence[str], days: Column, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group for each of `days`, filling missing counts with zero.

    `daily_df` must have at most one row per group and day. Rows outside `days` are dropped but
    their groups are kept, so a group with no activity in the period still gets zero-filled rows.
    """
    map_entry = when(
        array_contains(days, col("day")), struct("day", struct(*count_cols))
    )
    counts_by_day_df = daily_df.groupBy(*keys).agg(
        map_from_entries(collect_list(map_entry)).alias("known")
    )
    day_counts = try_element_at("known", col("day"))
    return counts_by_day_df.withColumn("day", explode(days)).select(
        *keys,
        "day",
        *(
            coalesce(day_counts[col_name], lit(0)).alias(col_name)
            for col_name in count_cols
        ),
    )


def find_streaks(
    daily_df: DataFrame, keys: Sequence[str], condition: Column, *aggregations: Column
) -> DataFrame:
    """Find each group's maximal runs of successive days on which `condition` is true.

    Returns `first_day`, `last_day`, the number of `days` and the given aggregations. `daily_df`
    must have at most one row per group and day; missing days neither count nor break a run.
    """
    streak_id = count_if(~condition).over(Window.partitionBy(*keys).orderBy("day"))
    return (
        daily_df.withColumn("streak", streak_id)
        .filter(condition)
        .groupBy(*keys, "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            *aggregations,
        )
        .drop("streak")
    )


def with_gap_days(patient_days_df: DataFrame) -> DataFrame:
    """Add `gap`, the days since the patient's previous row. Expects one row per patient and day."""
    previous_day = lag("day").over(Window.partitionBy("patient").orderBy("day"))
    return patient_days_df.withColumn("gap", datediff("day", previous_day))


def collapse_runs(
    events_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Run-length encode each group's timeline into one row per maximal run of equal `value_col`.

    Returns `keys`, the 1-based `run` number, the run's first `time_col`, its `value_col` and
    `length`, and the `next_at` and `next_value` of the following run. Comparison is null-safe.
    `time_col` must be unique within a group and may be null for the group's first event. Keys must
    not be null.

    A timeline may be too large for one task, so it is partitioned by clock hour. Runs are found
    within each hour, then merged across hour boundaries using one summary row per hour.
    """
    hourly_runs_df = reliable_checkpoint(
        _hourly_runs(events_df, keys, time_col, value_col)
    )
    next_run_start = coalesce(_to_global_start("next_piece"), col("next_opening"))
    end_index = coalesce(next_run_start["index"], col("all_events") + 1)
    return (
        hourly_runs_df.join(
            _compute_hour_offsets(hourly_runs_df, keys), [*keys, "hour"]
        )
        .filter((col("piece") > 1) | col("opens_run"))
        .select(
            *keys,
            (col("run_shift") + col("piece")).alias("run"),
            col("start.at").alias(time_col),
            col("start.value").alias(value_col),
            (end_index - _to_global_start("start")["index"]).alias("length"),
            next_run_start["at"].alias("next_at"),
            next_run_start["value"].alias("next_value"),
        )
    )


def _hourly_runs(
    events_df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the runs within each hour, with their number (`piece`), `start` and next run's start."""
    hour_window = Window.partitionBy(*keys, "hour")
    ordered_window = hour_window.orderBy(time_col)
    index = row_number().over(ordered_window).cast("long")
    is_run_start = (index == 1) | ~lag(value_col).over(ordered_window).eqNullSafe(
        col(value_col)
    )
    run_start = struct(
        index.alias("index"), col(time_col).alias("at"), col(value_col).alias("value")
    )
    return (
        # Wrap the hour in a struct so a first event's null hour sorts first and works as a join key.
        events_df.withColumn("hour", struct(hour_start(col(time_col))))
        .withColumns(
            {
                "start": run_start,
                "changed": is_run_start,
                "events": count("*").over(hour_window),
            }
        )
        .filter("changed")
        .select(
            *keys,
            "hour",
            "events",
            "start",
            row_number().over(ordered_window).alias("piece"),
            lead("start").over(ordered_window).alias("next_piece"),
        )
    )


def _compute_hour_offsets(hourly_runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-hour offsets and boundary information needed to merge runs across hours."""
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy("hour")
    later_hours_window = group_window.orderBy(desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_run = (
        lag("closing").over(running_window).eqNullSafe(struct(col("first.value")))
    )
    new_run_count = col("pieces") - when(col("opens_run"), 0).otherwise(1)
    first_new_run_start = when(col("opens_run"), _to_global_start("first")).otherwise(
        _to_global_start("second")
    )
    return (
        hourly_runs_df.groupBy(*keys, "hour")
        .agg(
            F.max("events").alias("events"),
            count("*").alias("pieces"),
            F.min("start").alias("first"),
            F.min("next_piece").alias("second"),
            struct(F.max("start")["value"].alias("value")).alias("closing"),
        )
        .withColumn("opens_run", ~continues_run)
        .withColumn(
            "events_before", F.sum("events").over(running_window) - col("events")
        )
        .select(
            *keys,
            "hour",
            "opens_run",
            "events_before",
            F.sum("events").over(group_window).alias("all_events"),
            (F.sum(new_run_count).over(running_window) - col("pieces")).alias(
                "run_shift"
            ),
            last(first_new_run_start, ignorenulls=True)
            .over(later_hours_window)
            .alias("next_opening"),
        )
    )


def _to_global_start(start_col: str) -> Column:
    """Convert the index in a run's start struct from hour-relative to timeline-relative."""
    return col(start_col).withField(
        "index", col(f"{start_col}.index") + col("events_before")
    )
