"""Pair typed clicks with registrations under each rule, and report on unpaired events."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from touchline.credit import (
    BY_ARRIVAL,
    ATTRIBUTION_COLUMNS,
    NO_EXPIRY,
    OWN_EXPIRY,
    SHARED_TIMERS,
    attribute,
)
from touchline.functions.clock import utc_day
from touchline.functions.frames import explode_rows, first_matching_label, sum_if
from touchline.operators.pairing import (
    has_next_within_wait,
    opens_pair,
    pair_events,
    waiting,
)
from touchline.operators.sides import SIDE
from touchline.rules import WAIT_MS
from touchline.sources.events import is_click, is_registration, kind, read_events


def match_no_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair events in event-time order without expiry, returning both event ids and the click-to-registration lag."""
    return attribute(read_events(spark, sf_dir), NO_EXPIRY)


def match_own_expiry(
    spark: SparkSession, sf_dir: str, wait_ms: int = WAIT_MS
) -> DataFrame:
    """Pair events in event-time order, expiring each event after ``wait_ms``."""
    return attribute(read_events(spark, sf_dir), replace(OWN_EXPIRY, wait=wait_ms))


def match_shared_timers(
    spark: SparkSession, sf_dir: str, wait_ms: int = WAIT_MS
) -> DataFrame:
    """Pair events without cancelling timers, so an earlier event's timer can evict a later event."""
    return attribute(
        read_events(spark, sf_dir), replace(SHARED_TIMERS, wait=wait_ms)
    ).select(*ATTRIBUTION_COLUMNS)


def match_in_arrival_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair events in arrival order without expiry. This is the batch equivalent of the streaming job."""
    return attribute(read_events(spark, sf_dir), BY_ARRIVAL)


def waiting_events_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's pending event, if any, after pairing in arrival order without expiry."""
    pending = waiting(pair_events(read_events(spark, sf_dir), BY_ARRIVAL), BY_ARRIVAL)
    return pending.select(
        "device_id",
        kind(),
        "row_id",
        "ts",
        "arrived_ms",
        "creative_id",
        "country",
        "user_id",
    )


def event_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label each event ``paired``, ``replaced`` or ``expired``, with the id of any matching or replacing event."""
    closes_pair = col("closes")
    has_next = has_next_within_wait(OWN_EXPIRY)
    outcome = first_matching_label(
        {"paired": closes_pair | opens_pair(OWN_EXPIRY), "replaced": has_next},
        "expired",
    )
    other_id = when(closes_pair, col("previous_row_id")).when(
        has_next, col("next_row_id")
    )
    events = pair_events(read_events(spark, sf_dir), OWN_EXPIRY)
    return events.select(
        kind(),
        "row_id",
        "device_id",
        "ts",
        outcome.alias("outcome"),
        other_id.alias("other_id"),
    )


def waiting_backlog_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count pairs and end-of-day pending events per arrival day, to show state growth without expiry.

    A pending event enters the backlog on its arrival day and leaves on the day its device's next event arrives.
    """
    closes_pair = col("closes").cast("int")
    backlog_deltas = explode_rows(
        ("arrival_day", "pairs", "change"),
        (utc_day("arrived_ms"), closes_pair, 1 - closes_pair),
        (utc_day("next_arrived_ms"), 0, closes_pair - 1),
    )
    daily = (
        pair_events(read_events(spark, sf_dir), BY_ARRIVAL)
        .select(SIDE, backlog_deltas)
        .where(col("arrival_day").isNotNull())
        .groupBy("arrival_day")
        .agg(
            F.sum("pairs").alias("pairs"),
            sum_if(is_click(), "change").alias("waiting_clicks"),
            sum_if(is_registration(), "change").alias("waiting_registrations"),
        )
    )
    # There is only one row per calendar day after aggregation, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("arrival_day")
    backlog_cols = ("waiting_clicks", "waiting_registrations")
    return daily.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in backlog_cols}
    )
