"""Detection of devices with implausibly many clicks or accounts.

Sliding-window counts are computed as running sums: each row contributes +1 when it enters the window and -1
when it leaves, which avoids a range self-join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from touchline.credit import OWN_EXPIRY, attribute
from touchline.functions.clock import DAY_MS, saturating_add
from touchline.functions.frames import explode_rows, union_by_name, sum_if
from touchline.operators.timeline import RunningSum, Timeline
from touchline.rules import FLOOD_CLICK_THRESHOLD, WAIT_MS
from touchline.sources.events import read_clicks, read_events, read_registrations
from touchline.storage.scratch import materialize

# Tie-break order for sweep-line events with the same timestamp.
_ENTER, _READ, _LEAVE = 0, 1, 2


def flood_tainted_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each creative's attributions whose device reached the flood threshold in the 20 minutes up to the click."""
    attributions = attribute(
        read_events(spark, sf_dir), OWN_EXPIRY, col("left_ts").alias("at")
    )
    query_points = materialize(
        attributions.select(
            "device_id", col("touch_id").alias("row_id"), "creative_id", "at"
        )
    )
    deltas = explode_rows(
        ("at", "turn", "change"),
        (col("ts"), _ENTER, 1),
        (saturating_add("ts", WAIT_MS), _LEAVE, -1),
    )
    sweep_events = union_by_name(
        [
            read_clicks(spark, sf_dir).select("device_id", "row_id", deltas),
            query_points.withColumns({"turn": lit(_READ), "change": lit(0)}),
        ]
    )
    running_counts = (
        Timeline.of(sweep_events, ["device_id"], ["at", "turn", "row_id"])
        .scan(clicks=RunningSum("change"))
        .rows
    )
    is_flood = col("clicks") >= FLOOD_CLICK_THRESHOLD
    return (
        running_counts.where(col("turn") == _READ)
        .groupBy("creative_id")
        .agg(
            count("*").alias("pairs"),
            count_if(is_flood).alias("tainted"),
            count_distinct(when(is_flood, col("device_id"))).alias("tainted_devices"),
        )
        .withColumn("tainted_share", col("tainted") / col("pairs"))
    )


def multi_account_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find devices with multiple registered accounts, and their peak number of new accounts in any 24-hour window."""
    accounts = materialize(
        read_registrations(spark, sf_dir)
        .groupBy("device_id", "user_id")
        .agg(
            count("*").alias("registrations"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    deltas = explode_rows(
        ("at", "turn", "change"),
        (col("first_ts"), _ENTER, 1),
        (saturating_add("first_ts", DAY_MS - 1), _LEAVE, -1),
    )
    timeline = Timeline.of(
        accounts.select("*", deltas), ["device_id"], ["at", "turn", "user_id"]
    )
    is_new_account = col("turn") == _ENTER
    return (
        timeline.scan(debuts=RunningSum("change"))
        .rows.groupBy("device_id")
        .agg(
            count_if(is_new_account).alias("users"),
            sum_if(is_new_account, "registrations").alias("registrations"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("debuts").alias("peak_debuts"),
        )
        .where(col("users") > 1)
    )
