"""Daily demand forecasting per cabinet."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    percentile,
    try_divide,
    when,
)

from rxtally.functions.dates import days_in_span, iso_weekday
from rxtally.operators.bookings import (
    get_active_bookings,
    first_bookings,
    get_valid_bookings,
)
from rxtally.operators.series import fill_calendar
from rxtally.periods import DateRange, year_to_date
from rxtally.rules import DEFAULT_RUN_DATE
from rxtally.sources.tables import BOOKING_ROWS

# A day is treated as a holiday if hospital demand is below this fraction of the weekday median.
_HOLIDAY_SHARE = 0.5

# Half-life of the exponential decay weights used to estimate a cabinet's demand level.
_HALF_LIFE_DAYS = 21

# Smoothing prior: a cabinet needs about this many bookings on a weekday to trust its seasonality.
_PATTERN_PRIOR = 50.0


def forecast_demand(
    active_bookings: DataFrame, train_range: DateRange, horizon_days: int
) -> DataFrame:
    """Return `forecast` and `actual` active bookings per cabinet for the days after `train_range`.

    The forecast is the product of the hospital's median demand for the weekday, the cabinet's
    recency-weighted share of it, and the cabinet's weekday seasonality factor. Holidays and days
    after the training range get no weight.
    """
    full_range = DateRange(
        train_range.first, train_range.last + timedelta(horizon_days)
    )
    grouped = active_bookings.dropna(subset="cabinet").groupBy("cabinet", "day")
    daily = fill_calendar(
        grouped.agg(count("*").alias("actual")),
        ["cabinet"],
        days_in_span(full_range),
        ["actual"],
    )
    cabinet_window = Window.partitionBy("cabinet")
    weekday_window = Window.partitionBy("cabinet", "weekday")
    observed = col("known")
    baseline = col("usual")
    workday_weight = when(col("hospital") >= baseline * _HOLIDAY_SHARE, 1.0)
    recency_weight = workday_weight * F.pow(
        0.5, datediff(lit(train_range.last), "day") / _HALF_LIFE_DAYS
    )

    def weighted_share(weight: Column) -> Column:
        observed_sum = F.sum(weight * observed)
        baseline_sum = F.sum(weight * baseline)
        return try_divide(
            observed_sum.over(cabinet_window), baseline_sum.over(cabinet_window)
        )

    seasonality = (
        F.sum(workday_weight * observed).over(weekday_window) + _PATTERN_PRIOR
    ) / (
        F.sum(workday_weight * baseline).over(weekday_window)
        * weighted_share(workday_weight)
        + _PATTERN_PRIOR
    )
    forecast = coalesce(
        baseline * weighted_share(recency_weight) * seasonality, lit(0.0)
    )
    return (
        daily.withColumn("weekday", iso_weekday("day"))
        .withColumn("known", when(col("day") <= train_range.last, col("actual")))
        .withColumn("hospital", F.sum(observed).over(Window.partitionBy("day")))
        .withColumn(
            "usual", percentile("hospital", 0.5).over(Window.partitionBy("weekday"))
        )
        .withColumns(
            {
                "forecast": forecast,
                "was_in_use": F.sum(observed).over(cabinet_window) > 0,
            }
        )
        .filter(col("was_in_use") & observed.isNull())
        .select("cabinet", "day", "actual", "forecast")
    )


def cabinet_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_RUN_DATE,
    horizon_days: int = 14,
) -> DataFrame:
    """Backtest the forecast on the last `horizon_days` completed days, trained on earlier days."""
    bookings = first_bookings(get_valid_bookings(BOOKING_ROWS.read(spark, data_dir)))
    train_range = year_to_date(today - timedelta(horizon_days))
    return forecast_demand(
        get_active_bookings(bookings, today), train_range, horizon_days
    )
