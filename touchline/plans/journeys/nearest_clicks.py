"""Matching of registrations to clicks close in time, where one click can match any number of registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from touchline.credit import ATTRIBUTION_COLUMNS, NO_EXPIRY
from touchline.functions.clock import elapsed_ms, saturating_add
from touchline.functions.frames import explode_rows, holds, union_by_name
from touchline.operators.sides import union_sides
from touchline.operators.skew import lookup_join
from touchline.operators.timeline import ForwardFill, Lead, Lag, RunningSum, Timeline
from touchline.rules import LOOKBACK_MS, WAIT_MS
from touchline.sources.events import (
    device_links,
    is_click,
    is_registration,
    read_clicks,
    read_events,
    read_registrations,
)
from touchline.storage.scratch import materialize


def with_last_click(
    events: DataFrame, key: str = "device_id", lookback_ms: int = LOOKBACK_MS
) -> DataFrame:
    """As-of join each registration on ``key`` to the latest click in the lookback window, with nulls if none matches."""
    click = when(
        is_click(), struct("row_id", "creative_id", "country", "ts", "device_id")
    )
    registrations = (
        Timeline.of(events, [key], NO_EXPIRY.order)
        .scan(click=ForwardFill(click))
        .rows.where(is_registration())
    )
    recent_click = when(elapsed_ms("click.ts", "ts") <= lookback_ms, col("click"))
    return registrations.withColumn("click", recent_click).selectExpr(
        "row_id AS signup_id",
        "click.row_id AS touch_id",
        "user_id",
        "click.creative_id",
        "click.country",
        "ts",
        "ts - click.ts AS lag_ms",
        "click.device_id AS click_device_id",
    )


def last_click_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply standard last-click attribution per device with a seven-day lookback, as a baseline for comparison."""
    return with_last_click(read_events(spark, sf_dir)).select(
        *ATTRIBUTION_COLUMNS, "lag_ms"
    )


def cross_device_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute registrations with no recent same-device click to the latest click on the user's other devices.

    Clicks are fanned out to their device's users, since a device has few users but a user may have any number of devices.
    """
    unattributed = with_last_click(read_events(spark, sf_dir)).where(
        col("touch_id").isNull()
    )
    links = device_links(read_registrations(spark, sf_dir))
    user_clicks = lookup_join(read_clicks(spark, sf_dir), links, ["device_id"])
    events = union_sides(
        user_clicks.drop("arrived_ms"),
        unattributed.selectExpr("signup_id AS row_id", "user_id", "ts"),
    )
    attributed = with_last_click(materialize(events), "user_id").where(
        col("touch_id").isNotNull()
    )
    return attributed.select(*ATTRIBUTION_COLUMNS, "click_device_id")


def contested_registrations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find registrations with same-device clicks on multiple creatives within ``WAIT_MS`` before or after.

    A range join to candidate clicks would be quadratic on a high-volume device. Instead, one sweep-line pass updates
    counts as clicks enter the window, cross its midpoint and leave it. A creative is counted once for each contiguous
    interval in which at least one of its clicks is in the window.
    """
    per_creative = Timeline.of(
        read_clicks(spark, sf_dir), ["device_id", "creative_id"], ["ts", "row_id"]
    )
    clicks = materialize(
        per_creative.scan(before=Lag("ts"), after=Lead("ts")).rows.select(
            "device_id",
            "ts",
            "row_id",
            (~holds(elapsed_ms("before", "ts") <= 2 * WAIT_MS))
            .cast("int")
            .alias("starts_stretch"),
            (~holds(elapsed_ms("ts", "after") <= 2 * WAIT_MS))
            .cast("int")
            .alias("ends_stretch"),
        )
    )
    counters = ("creatives", "clicks_before", "clicks_after")
    deltas = explode_rows(
        ("at", "turn", *counters),
        (saturating_add("ts", -WAIT_MS), 0, col("starts_stretch"), 0, 1),
        (col("ts"), 0, 0, 1, -1),
        (saturating_add("ts", WAIT_MS), 2, -col("ends_stretch"), -1, 0),
    )
    query_points = read_registrations(spark, sf_dir).selectExpr(
        "device_id", "row_id", "user_id", "ts AS at", "1 AS turn"
    )
    sweep_events = union_by_name(
        [clicks.select("device_id", "row_id", deltas), query_points]
    ).fillna(0, list(counters))
    running_sums = {name: RunningSum(name) for name in counters}
    running_counts = Timeline.of(
        sweep_events, ["device_id"], ["at", "turn", "row_id"]
    ).scan(**running_sums)
    contested = running_counts.rows.where(
        col("user_id").isNotNull() & (col("creatives") > 1)
    )
    return contested.select(
        col("row_id").alias("signup_id"), "user_id", "device_id", *counters
    )
