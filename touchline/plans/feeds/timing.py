"""Reports on feed arrival times: out-of-order events and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from touchline.functions.clock import MINUTE_MS, elapsed_ms, floor_div
from touchline.functions.frames import explode_rows
from touchline.operators.timeline import (
    ForwardFill,
    Lead,
    Lag,
    RunningMax,
    Timeline,
    BackwardFill,
)
from touchline.rules import WAIT_MS
from touchline.sources.events import read_feed_rows
from touchline.sources.tables import AD, GATEWAY
from touchline.storage.scratch import materialize


def lateness_allowance_sweep(
    spark: SparkSession,
    sf_dir: str,
    allowances_minutes: Sequence[int] = (1, 5, 20, 60, 360, 1440),
) -> DataFrame:
    """Count the events a watermark would drop from each feed at each allowed lateness.

    A row's lateness is how far it lags the maximum event time that arrived strictly before it. Rows with the same
    arrival time are sorted by event time, so they do not affect one another's lateness.
    """
    events = read_feed_rows(spark, sf_dir).where(col("ts") <= col("arrived_ms"))
    with_max_ts = (
        Timeline.of(events, ["feed"], ["arrived_ms", "ts", "row_id"])
        .scan(newest=RunningMax("ts"))
        .rows
    )
    lateness_ms = elapsed_ms("ts", "newest")
    late_counts = (
        count_if(lateness_ms > minutes * MINUTE_MS).alias(f"late_{minutes}")
        for minutes in allowances_minutes
    )
    rows = (
        (minutes, col("events"), col(f"late_{minutes}"))
        for minutes in allowances_minutes
    )
    return (
        with_max_ts.groupBy("feed")
        .agg(count("*").alias("events"), *late_counts)
        .select(
            "feed", explode_rows(("allowance_minutes", "events", "late_events"), *rows)
        )
        .withColumn("late_share", col("late_events") / col("events"))
    )


def feed_silences(
    spark: SparkSession, sf_dir: str, gap_threshold_ms: int = WAIT_MS
) -> DataFrame:
    """Find feed outages longer than ``gap_threshold_ms`` and count the affected rows in both feeds.

    Time is bucketed into periods as long as the threshold, so an outage always runs from the last arrival of one period
    to the first of a later one. Only one row per period is sorted, and rows are equi-joined to outages on the period.
    Bad timestamps can add any number of periods, so a feed's periods are sliced like the rows of a hot key.
    """
    feed = col("feed")
    arrived_ms = col("arrived_ms")
    other_feed = when(feed == AD, GATEWAY).otherwise(AD)
    roles = explode_rows(
        ("feed", "role", "at"),
        (feed, "arrival", arrived_ms),
        (other_feed, "other", arrived_ms),
        (feed, "event", col("ts")),
    )
    timestamps = read_feed_rows(spark, sf_dir).select(arrived_ms, roles).dropna()
    timestamps = timestamps.withColumn("period", floor_div("at", gap_threshold_ms))

    arrival = when(col("role") == "arrival", col("at"))
    periods = timestamps.groupBy("feed", "period").agg(
        F.min(arrival).alias("first"), F.max(arrival).alias("last")
    )
    timeline = Timeline.of(materialize(periods), ["feed"], ["period"])
    filled = timeline.scan(so_far=ForwardFill("last"), from_here=BackwardFill("first"))
    periods = filled.scan(before=Lag("so_far"), after=Lead("from_here")).rows
    bounds = ("silent_from_ms", "silent_to_ms")
    gaps = explode_rows(
        bounds, (col("before"), coalesce("first", "after")), (col("last"), col("after"))
    )
    outages = materialize(
        periods.select("feed", "period", gaps).where(
            elapsed_ms(*bounds) > gap_threshold_ms
        )
    )

    in_outage = (col("at") > col("silent_from_ms")) & (col("at") < col("silent_to_ms"))
    is_delayed = (
        in_outage & (col("role") == "event") & (arrived_ms >= col("silent_to_ms"))
    )
    return (
        timestamps.join(outages, ["feed", "period"])
        .groupBy("feed", *bounds)
        .agg(
            count_if(in_outage & (col("role") == "other")).alias("other_feed_rows"),
            count_if(is_delayed).alias("held_back"),
        )
    )
