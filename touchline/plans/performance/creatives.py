"""Creative-level reports on clicks, conversions and audience overlap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    sequence,
    when,
)

from touchline.credit import NO_EXPIRY, OWN_EXPIRY, attribute
from touchline.functions.clock import utc_day
from touchline.functions.frames import first_matching_label, sum_if
from touchline.operators.overlap import group_overlaps
from touchline.operators.pairing import partner_value, pair_events
from touchline.operators.timeline import RunningSum, Timeline, Total
from touchline.rules import INSTANT_THRESHOLD_MS, WAIT_MS, WITHHELD_DEVICE
from touchline.sources.events import is_click, read_clicks, read_events
from touchline.storage.scratch import materialize

BASELINE_DAYS = 7

# Flag a day when the larger of its clicks and its baseline reaches both this minimum and this multiple of the smaller.
TREND_MIN_CLICKS = 10
TREND_FACTOR = 2


def creative_performance_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return clicks, devices, attributions, users and conversion rate per creative, country and click date."""
    clicks = pair_events(
        read_events(spark, sf_dir), OWN_EXPIRY, look_ahead=["user_id"]
    ).where(is_click())
    attributed_user = partner_value("user_id", OWN_EXPIRY)
    return (
        clicks.groupBy(utc_day("ts").alias("click_day"), "creative_id", "country")
        .agg(
            count("*").alias("clicks"),
            count_distinct("device_id").alias("devices"),
            count(attributed_user).alias("attributions"),
            count_distinct(attributed_user).alias("users"),
        )
        .withColumn("conversion_rate", col("attributions") / col("clicks"))
    )


def pair_lag_by_creative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket each creative's pairs by click-to-registration lag, and compute the exact median and 90th percentile."""
    lags = materialize(
        attribute(read_events(spark, sf_dir), NO_EXPIRY)
        .groupBy("creative_id", "lag_ms")
        .count()
    )
    ranked = (
        Timeline.of(lags, ["creative_id"], ["lag_ms"])
        .scan(so_far=RunningSum("count"), total=Total("count"))
        .rows
    )
    lag = col("lag_ms")

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("total") * percent, lag))

    return ranked.groupBy("creative_id").agg(
        F.sum("count").alias("pairs"),
        sum_if(lag < 0, "count").alias("negative"),
        sum_if(lag.between(0, INSTANT_THRESHOLD_MS - 1), "count").alias("instant"),
        sum_if(lag.between(INSTANT_THRESHOLD_MS, WAIT_MS), "count").alias("timely"),
        sum_if(lag > WAIT_MS, "count").alias("stale"),
        percentile(50).alias("median_ms"),
        percentile(90).alias("p90_ms"),
    )


def creative_click_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily clicks since each creative's first click, flagging spikes and drops against the prior 7-day mean."""
    key_cols = ["creative_id", "arrival_day"]
    clicks = read_clicks(spark, sf_dir).withColumn("arrival_day", utc_day("arrived_ms"))
    daily_clicks = materialize(clicks.groupBy(key_cols).agg(count("*").alias("clicks")))
    last_day = daily_clicks.agg(F.max("arrival_day")).scalar()
    date_spine = (
        daily_clicks.groupBy("creative_id")
        .agg(F.min("arrival_day").alias("first_day"))
        .withColumn("days", sequence("first_day", last_day))
        .select("creative_id", explode("days").alias("arrival_day"))
    )
    baseline_window = (
        Window.partitionBy("creative_id")
        .orderBy("arrival_day")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    baseline = when(
        count("*").over(baseline_window) == BASELINE_DAYS,
        avg("clicks").over(baseline_window),
    )

    def is_anomaly(larger_col: str, smaller_col: str) -> Column:
        return (col(larger_col) >= TREND_MIN_CLICKS) & (
            col(larger_col) >= TREND_FACTOR * col(smaller_col)
        )

    flag = first_matching_label(
        {
            "spike": is_anomaly("clicks", "baseline"),
            "drop": is_anomaly("baseline", "clicks"),
        },
        "normal",
    )
    gap_filled = date_spine.join(daily_clicks, key_cols, "left").fillna(0, ["clicks"])
    return gap_filled.withColumn("baseline", baseline).withColumn("flag", flag)


def creative_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each pair of creatives with devices in common, and the Jaccard similarity of their audiences."""
    clicks = read_clicks(spark, sf_dir).where(col("device_id") != WITHHELD_DEVICE)
    overlaps = group_overlaps(clicks, "creative_id", "device_id")
    creative_pairs = overlaps.toDF(
        "creative_a", "creative_b", "devices_a", "devices_b", "shared_devices"
    )
    return creative_pairs.withColumn(
        "jaccard", expr("shared_devices / (devices_a + devices_b - shared_devices)")
    )
