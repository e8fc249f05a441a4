"""Forecast a week of hourly clicks for each country and channel from the preceding weeks.

A series' hour-of-week mean is based on few observations. The country's daily and weekly seasonality, scaled to the
series' level, has much lower variance but misses series-specific patterns. The forecast shrinks the series mean towards
this pooled estimate, weighting the mean by how much of its deviation is not explained by week-to-week noise.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_millis,
    try_divide,
)

from touchline.credit import join_catalogue
from touchline.functions.clock import HOUR_MS, WEEK_MS, epoch_ms, floor_div
from touchline.sources.events import read_clicks
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder

TRAINING_WEEKS = 4

_SERIES_KEY = ["country", "channel"]
_HOURS_PER_WEEK = WEEK_MS // HOUR_MS


def forecast_week(history: DataFrame, weeks: int) -> DataFrame:
    """Compute ``forecast`` and the unpooled ``own_mean`` per ``hour`` of the week from ``weeks`` of hourly counts."""
    hour = col("hour")
    observed_stats = history.groupBy(*_SERIES_KEY, "hour").agg(
        (F.sum("count") / weeks).alias("own_mean"),
        (F.sum(col("count") ** 2) / weeks).alias("mean_square"),
    )
    hours_of_week = explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1)))
    hour_grid = history.select(_SERIES_KEY).distinct().withColumn("hour", hours_of_week)
    hourly_stats = hour_grid.join(
        observed_stats, [*_SERIES_KEY, "hour"], "left"
    ).fillna(0.0)

    def mean_by(*partition_cols):
        return avg("own_mean").over(Window.partitionBy(*partition_cols))

    seasonality = (
        mean_by("country", hour % 24)
        * mean_by("country", floor_div(hour, 24))
        / mean_by("country") ** 2
    )
    pooled = hourly_stats.withColumn("pooled", mean_by(*_SERIES_KEY) * seasonality)

    series_window = Window.partitionBy(*_SERIES_KEY)
    residual = col("own_mean") - col("pooled")
    noise_variance = avg(
        (col("mean_square") - col("own_mean") ** 2) / (weeks - 1)
    ).over(series_window)
    weight = least(
        lit(1.0),
        greatest(
            lit(0.0),
            1 - try_divide(noise_variance, avg(residual**2).over(series_window)),
        ),
    )
    return pooled.select(
        *_SERIES_KEY,
        "hour",
        "own_mean",
        (col("pooled") + weight * residual).alias("forecast")
    )


def forecast_backtest(
    clicks: DataFrame, week_start_ms: int, folder: Folder, weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Forecast the week starting at ``week_start_ms`` and write error metrics to ``error.json``.

    ``clicks`` must have a ``channel`` column.
    """
    if weeks < 2:
        raise ValueError("the noise cannot be estimated from fewer than two weeks")
    offset_ms = col("ts") - week_start_ms
    hour = pmod(floor_div(offset_ms, HOUR_MS), lit(_HOURS_PER_WEEK))
    counts = materialize(
        clicks.where(
            col("ts").between(
                week_start_ms - weeks * WEEK_MS, week_start_ms + WEEK_MS - 1
            )
        )
        .groupBy(
            *_SERIES_KEY,
            floor_div(offset_ms, WEEK_MS).alias("week"),
            hour.alias("hour")
        )
        .count()
    )
    actual = counts.where("week = 0").select(
        *_SERIES_KEY, "hour", col("count").alias("actual")
    )
    forecast = forecast_week(counts.where("week < 0"), weeks)
    comparison = materialize(
        forecast.join(actual, [*_SERIES_KEY, "hour"], "left").fillna(0, ["actual"])
    )
    errors = comparison.selectExpr(
        "count(*) AS hours",
        "avg(abs(forecast - actual)) AS mean_absolute_error",
        "avg(pow(forecast - actual, 2)) AS mean_squared_error",
        "avg(pow(own_mean - actual, 2)) AS mean_squared_error_of_weekly_mean",
    )
    folder.write_json("error.json", errors.first().asDict())
    hour_start = timestamp_millis(week_start_ms + col("hour").cast("long") * HOUR_MS)
    return comparison.select(
        *_SERIES_KEY, hour_start.alias("hour_start"), "actual", "forecast"
    )


def hourly_click_forecast(
    spark: SparkSession, sf_dir: str, week_start: str = "2025-03-31"
) -> DataFrame:
    """Return a week of forecast and actual clicks by country, channel and hour, for scheduling ads and follow-ups."""
    clicks = join_catalogue(
        read_clicks(spark, sf_dir), read_table(spark, sf_dir, "creatives"), "channel"
    )
    return forecast_backtest(
        clicks, epoch_ms(week_start), create_scratch_folder(spark, "forecast")
    )
