"""Approximate traffic statistics for each feed, computed in a single pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
)

from touchline.functions.clock import elapsed_ms, utc_day
from touchline.sources.events import has_timestamp, read_feed_rows

DELAY_PERCENTILES = (50, 95, 99)

# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# A device is hot if it has at least this fraction of its feed's rows. Tracking this many IDs limits the count error to
# 0.022% of the feed.
HOT_DEVICE_FRACTION = 0.0015
_MAX_TRACKED_IDS = 10_000

# Pre-aggregate the sketches in this many groups, so that no single task merges sketches from every input partition.
_MERGE_GROUPS = 256


def approx_arrival_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median and tail event-to-arrival delay per feed and day, with the exact maximum."""
    delay = elapsed_ms("ts", "arrived_ms")
    estimates = percentile_approx(
        delay, [percentile / 100 for percentile in DELAY_PERCENTILES], _RANK_ACCURACY
    )
    daily_stats = (
        read_feed_rows(spark, sf_dir)
        .where(has_timestamp())
        .groupBy("feed", utc_day("arrived_ms").alias("arrival_day"))
        .agg(
            count("*").alias("events"),
            estimates.alias("estimates"),
            F.min(delay).alias("min_ms"),
            F.max(delay).alias("max_ms"),
        )
    )
    # Clamp the estimates: the sketch stores doubles, which can round an extreme delay to just outside the true range.
    percentile_cols = (
        greatest("min_ms", least("max_ms", col("estimates")[index])).alias(
            f"p{percentile}_ms"
        )
        for index, percentile in enumerate(DELAY_PERCENTILES)
    )
    return daily_stats.select(
        "feed", "arrival_day", "events", *percentile_cols, "max_ms"
    )


def approx_hot_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find heavy-hitter device IDs, such as placeholders and emulators, that account for a large fraction of a feed.

    Frequent-item sketches avoid shuffling one row per device.
    """
    max_tracked = lit(_MAX_TRACKED_IDS)
    partial_sketches = (
        read_feed_rows(spark, sf_dir)
        .where(col("device_id").isNotNull())
        .select(
            "feed", "device_id", (spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("feed", "group")
        .agg(
            count("*").alias("rows"),
            call_function("approx_top_k_accumulate", "device_id", max_tracked).alias(
                "sketch"
            ),
        )
    )
    per_feed = partial_sketches.groupBy("feed").agg(
        F.sum("rows").alias("feed_rows"),
        call_function("approx_top_k_combine", "sketch", max_tracked).alias("sketch"),
    )
    estimates = call_function("approx_top_k_estimate", "sketch", max_tracked)
    top_k = inline(estimates).alias("device_id", "estimated_rows")
    return per_feed.select("feed", top_k, "feed_rows").where(
        col("estimated_rows") >= HOT_DEVICE_FRACTION * col("feed_rows")
    )
