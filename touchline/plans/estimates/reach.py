"""Approximate distinct device counts using bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
)

from touchline.credit import join_catalogue
from touchline.functions.clock import utc_day, utc_week
from touchline.sources.events import is_click, is_registration, read_clicks, read_events
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import create_scratch_folder
from touchline.storage.tables import KeyedTable

# Sketches have 2**14 entries, for a standard error of 0.8%.
SKETCH_BITS = 14

_CHANNEL_DAY = ("channel", "arrival_day")


def approx_creative_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each creative's click count and approximate distinct devices, per country and as an ``ALL`` rollup.

    A theta sketch depends only on the set of devices, so duplicates and row order do not affect the estimate.
    """
    per_country = (
        read_clicks(spark, sf_dir)
        .groupBy("creative_id", "country")
        .agg(
            count("*").alias("clicks"),
            theta_sketch_agg("device_id", SKETCH_BITS).alias("sketch"),
        )
    )
    device_count = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        per_country.withColumn("country", explode(array("country", lit("ALL"))))
        .groupBy("creative_id", "country")
        .agg(F.sum("clicks").alias("clicks"), device_count.alias("devices"))
    )


class ChannelReach:
    """Stores one HyperLogLog sketch (about 8 kB) per channel and day, to estimate reach over any date range."""

    def __init__(self, folder: Folder):
        schema = "channel string, arrival_day date, clicks bigint, sketch binary"
        self._summaries = KeyedTable(folder, schema, self._merge)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sketch = hll_union_agg("sketch")
        return df.groupBy(*_CHANNEL_DAY).agg(
            F.sum("clicks").alias("clicks"), sketch.alias("sketch")
        )

    def add(self, clicks: DataFrame, creatives: DataFrame, load_no: int) -> None:
        """Merge a batch of clicks into the daily sketches. Batches may share days. Idempotent per ``load_no``."""
        clicks_with_day = clicks.withColumn("arrival_day", utc_day("arrived_ms"))
        by_channel_day = join_catalogue(clicks_with_day, creatives, "channel").groupBy(
            *_CHANNEL_DAY
        )
        sketch = hll_sketch_agg("device_id", SKETCH_BITS)
        self._summaries.upsert(
            by_channel_day.agg(count("*").alias("clicks"), sketch.alias("sketch")),
            load_no,
        )

    def rolling(self) -> DataFrame:
        """Return the daily, rolling seven-day and cumulative distinct device estimates per channel and day."""
        window = Window.partitionBy("channel").orderBy(unix_date("arrival_day"))

        def estimate_devices_since(day_offset: int) -> Column:
            return hll_sketch_estimate(
                hll_union_agg("sketch").over(window.rangeBetween(day_offset, 0))
            )

        return self._summaries.read().select(
            *_CHANNEL_DAY,
            "clicks",
            hll_sketch_estimate("sketch").alias("devices_day"),
            estimate_devices_since(-6).alias("devices_7d"),
            estimate_devices_since(Window.unboundedPreceding).alias("devices_to_date"),
        )


def approx_rolling_channel_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each channel's daily, seven-day and cumulative reach using only the stored daily sketches."""
    reach = ChannelReach(create_scratch_folder(spark, "reach"))
    reach.add(
        read_clicks(spark, sf_dir), read_table(spark, sf_dir, "creatives"), load_no=0
    )
    return reach.rolling()


def approx_feed_device_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate weekly devices with a click, a registration and both, to check that IDs still match across feeds."""
    sketches = (
        read_events(spark, sf_dir)
        .groupBy(utc_week("arrived_ms").alias("week_start"))
        .agg(
            theta_sketch_agg(when(is_click(), col("device_id")), SKETCH_BITS).alias(
                "clicked"
            ),
            theta_sketch_agg(
                when(is_registration(), col("device_id")), SKETCH_BITS
            ).alias("registered"),
        )
    )
    click_devices = theta_sketch_estimate("clicked")
    signup_devices = theta_sketch_estimate("registered")
    shared_devices = theta_sketch_estimate(theta_intersection("clicked", "registered"))
    return sketches.select(
        "week_start",
        click_devices.alias("click_devices"),
        signup_devices.alias("signup_devices"),
        least(shared_devices, click_devices, signup_devices).alias("shared_devices"),
    )
