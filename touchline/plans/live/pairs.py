"""Streaming jobs that pair typed clicks with registrations and write the downstream outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, unix_millis
from pyspark.sql.streaming import StreamingQuery

from touchline.credit import (
    BY_ARRIVAL,
    ATTRIBUTION_COLUMNS,
    ATTRIBUTION_SCHEMA,
    OWN_EXPIRY,
    SHARED_TIMERS,
    credits,
    filter_for_follow_up,
)
from touchline.functions.clock import HOUR_MS, saturating_add, utc_hour
from touchline.operators.pairing import PairingRule, has_next_within_wait, pairs
from touchline.rules import WAIT_MS
from touchline.sources.events import kind
from touchline.sources.tables import read_table
from touchline.storage.files import Folder, as_struct
from touchline.storage.tables import BatchTable, KeyedTable, keep_latest_by_key
from touchline.streaming.arrival_pairing import pair_on_arrival
from touchline.streaming.event_time import EventTimeStream, EventTimeStep, settle_step
from touchline.streaming.first_per_key import first_per_key
from touchline.streaming.job import StreamJob
from touchline.streaming.layout import StateLayout
from touchline.streaming.playback import Playback

EXPIRED_SCHEMA = "kind string, row_id bigint, device_id string, creative_id string, user_id bigint, expired_ms bigint"
HOURLY_SCHEMA = "hour_start timestamp, creative_id string, country string, attributions bigint, users bigint, mean_lag_ms double"
TRIGGER_SCHEMA = "user_id bigint, signup_id bigint, triggered_ms bigint, creative_id string, country string, channel string"

_HOURLY_KEY = ("hour_start", "creative_id", "country")


def start_arrival_pairs(
    events: DataFrame,
    output: Folder,
    job: StreamJob,
    layout: StateLayout = StateLayout(),
) -> StreamingQuery:
    """Start pairing events in arrival order, appending each pair to ``output`` as soon as its second event arrives."""
    attributions = credits(pair_on_arrival(events, BY_ARRIVAL, job, layout)).select(
        *ATTRIBUTION_COLUMNS
    )
    return job.start(
        attributions.writeStream.format("parquet").option("path", output.path)
    )


def event_time_pairs(
    feeds: Sequence[DataFrame],
    job: StreamJob,
    rule: PairingRule,
    layout: StateLayout = StateLayout(),
) -> tuple[EventTimeStream, BatchTable]:
    """Return a stream that pairs on-time events under a ``rule`` with expiry, and its output table."""
    table = BatchTable(job.folder / "pairs", ATTRIBUTION_SCHEMA)

    def append_pairs(step: EventTimeStep) -> None:
        with settle_step(step, rule) as finalized:
            table.write(credits(pairs(finalized, rule)), step.number)

    return EventTimeStream(feeds, job, append_pairs, layout), table


def expired_events(
    feeds: Sequence[DataFrame], job: StreamJob, layout: StateLayout = StateLayout()
) -> tuple[EventTimeStream, BatchTable]:
    """Return a stream that emits expired events, even for idle devices, and its output table partitioned by kind."""
    table = BatchTable(job.folder / "expired", EXPIRED_SCHEMA, partition_by=("kind",))
    deadline = saturating_add("ts", WAIT_MS)

    def append_expired(step: EventTimeStep) -> None:
        has_expired = (
            ~col("closes") & ~has_next_within_wait(OWN_EXPIRY) & step.passed(deadline)
        )
        with settle_step(step, OWN_EXPIRY, has_expired) as expired:
            table.write(
                expired.select("*", kind(), deadline.alias("expired_ms")), step.number
            )

    return EventTimeStream(feeds, job, append_expired, layout), table


def hourly_attributions(
    feeds: Sequence[DataFrame], job: StreamJob, layout: StateLayout = StateLayout()
) -> tuple[EventTimeStream, KeyedTable]:
    """Return a stream that upserts attribution metrics by hour, creative and country, and its output table.

    Per-user totals for an hour stay in state until no registration in that hour can still be paired.
    """
    table = KeyedTable(
        job.folder / "hourly", HOURLY_SCHEMA, keep_latest_by_key(*_HOURLY_KEY)
    )

    def upsert_hourly_metrics(step: EventTimeStep) -> None:
        with settle_step(step, OWN_EXPIRY) as finalized:
            attributions = credits(
                pairs(finalized, OWN_EXPIRY), utc_hour("right_ts").alias("hour_start")
            )
            increments = attributions.selectExpr(
                *_HOURLY_KEY, "user_id", "1L AS attributions", "lag_ms"
            )
            user_totals = (
                increments.unionByName(step.recall("open_hours", increments.schema))
                .groupBy(*_HOURLY_KEY, "user_id")
                .agg(
                    F.sum("attributions").alias("attributions"),
                    F.sum("lag_ms").alias("lag_ms"),
                )
            )
            hourly_metrics = user_totals.groupBy(*_HOURLY_KEY).agg(
                F.sum("attributions").alias("attributions"),
                count("*").alias("users"),
                (F.sum("lag_ms") / F.sum("attributions")).alias("mean_lag_ms"),
            )
            table.upsert(hourly_metrics, step.number)
            step.remember(
                "open_hours",
                user_totals.where(
                    ~step.passed(unix_millis("hour_start") + HOUR_MS + WAIT_MS)
                ),
            )

    return EventTimeStream(feeds, job, upsert_hourly_metrics, layout), table


def start_follow_up_triggers(
    events: DataFrame,
    creatives: DataFrame,
    outbox: Folder,
    job: StreamJob,
    layout: StateLayout = StateLayout(),
) -> StreamingQuery:
    """Start appending a trigger for each user's first eligible attribution to ``outbox``, partitioned by country."""
    triggered_ms = greatest("left_arrived_ms", "right_arrived_ms").alias("triggered_ms")
    eligible = filter_for_follow_up(
        credits(pair_on_arrival(events, BY_ARRIVAL, job, layout), triggered_ms),
        creatives,
    )
    candidates = eligible.select(as_struct(TRIGGER_SCHEMA).names)
    triggers = first_per_key(
        candidates, "user_id", ["triggered_ms", "signup_id"], layout
    )
    return job.start(
        triggers.writeStream.format("parquet")
        .partitionBy("country")
        .option("path", outbox.path)
    )


def stream_match_in_arrival_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the typed feeds and return the pairs matched in arrival order without expiry."""
    playback = Playback.of_typed(spark, sf_dir, keeps_all_keys=True)
    output = playback.job.folder / "pairs"
    playback.run(
        lambda: start_arrival_pairs(
            playback.events(), output, playback.job, playback.layout
        )
    )
    return output.read(ATTRIBUTION_SCHEMA)


def stream_match_own_expiry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feeds and pair on-time events in event-time order, expiring each event after 20 minutes."""
    playback = Playback.of_typed(spark, sf_dir)
    stream, table = event_time_pairs(
        playback.feeds(), playback.job, OWN_EXPIRY, playback.layout
    )
    playback.run_to_end(stream)
    return table.read()


def stream_match_shared_timers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feeds and pair on-time events, letting any of a device's timers evict its pending event."""
    playback = Playback.of_typed(spark, sf_dir)
    stream, table = event_time_pairs(
        playback.feeds(), playback.job, SHARED_TIMERS, playback.layout
    )
    playback.run_to_end(stream)
    return table.read()


def stream_expired_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feeds and return events that expire unpaired: clicks for retargeting, and organic registrations."""
    playback = Playback.of_typed(spark, sf_dir)
    stream, table = expired_events(playback.feeds(), playback.job, playback.layout)
    playback.run_to_end(stream)
    return table.read()


def stream_hourly_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feeds and return the dashboard's attributions, users and mean lag by hour, creative and country."""
    playback = Playback.of_typed(spark, sf_dir)
    stream, table = hourly_attributions(playback.feeds(), playback.job, playback.layout)
    playback.run_to_end(stream)
    return table.read()


def stream_follow_up_triggers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feeds and return one follow-up trigger for each user attributed to an eligible ad."""
    playback = Playback.of_typed(spark, sf_dir, keeps_all_keys=True)
    creatives = read_table(spark, sf_dir, "creatives")
    outbox = playback.job.folder / "outbox"
    playback.run(
        lambda: start_follow_up_triggers(
            playback.events(), creatives, outbox, playback.job, playback.layout
        )
    )
    return outbox.read(TRIGGER_SCHEMA)
