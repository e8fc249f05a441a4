"""Streaming jobs that read only the ad feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    size,
    struct,
    timestamp_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.rules import CLOCK_TOLERANCE_MS, FLOOD_CLICK_THRESHOLD
from touchline.sources.events import clicks, pairable_touches
from touchline.sources.tables import SCHEMAS
from touchline.storage.tables import BatchTable, KeyedTable, keep_latest_by_key
from touchline.streaming.event_time import (
    EventTimeStream,
    EventTimeStep,
    untimely_reason,
)
from touchline.streaming.job import StreamJob, make_idempotent_batch_writer
from touchline.streaming.layout import StateLayout
from touchline.streaming.playback import Playback

BURST_PERIOD = "20 minutes"
BURST_SLIDE = "5 minutes"

_BURST_SCHEMA = "device_id string, period_start timestamp, clicks bigint, creatives bigint, first_ts bigint, last_ts bigint"
_LAST_CLICK_SCHEMA = "device_id string, touch_id bigint, creative_id string, country string, ts bigint, first_ts bigint, clicks bigint"


def deduplicated_touches(
    touches: DataFrame, job: StreamJob, layout: StateLayout = StateLayout()
) -> tuple[EventTimeStream, BatchTable]:
    """Return a stream that deduplicates on-time touches, keeping the earliest arrival, and its output table.

    Duplicates share an event time, so they become ready in the same step and no state is needed across steps.
    """
    table = BatchTable(job.folder / "touches", SCHEMAS["ad_touches"])

    def append_deduplicated(step: EventTimeStep) -> None:
        first_arrival = F.min(struct("arrived_ms", "touch_id")).alias("first")
        deduplicated = step.ready.groupBy(
            "creative_id", "device_id", "country", "ts"
        ).agg(first_arrival)
        table.write(deduplicated.select("*", "first.*"), step.number)

    return EventTimeStream([touches], job, append_deduplicated, layout), table


def burst_alerts(job: StreamJob) -> KeyedTable:
    """Return the alert table written by :func:`start_burst_alerts`, keyed by device and window start."""
    return KeyedTable(
        job.folder / "alerts",
        _BURST_SCHEMA,
        keep_latest_by_key("device_id", "period_start"),
    )


def start_burst_alerts(touches: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start alerting on click floods. Alerts are emitted before their window closes and updated as touches arrive."""
    on_time = pairable_touches(touches).where(untimely_reason().isNull())
    # Clocks may be skewed by the tolerance in either direction, so the watermark delay is twice the tolerance.
    watermark_delay = f"{2 * CLOCK_TOLERANCE_MS} milliseconds"
    watermarked = on_time.withColumn("at", timestamp_millis("ts")).withWatermark(
        "at", watermark_delay
    )
    windowed = watermarked.groupBy(
        "device_id", window("at", BURST_PERIOD, BURST_SLIDE)
    ).agg(
        count("*").alias("clicks"),
        size(collect_set("creative_id")).cast("long").alias("creatives"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    bursts = windowed.where(col("clicks") >= FLOOD_CLICK_THRESHOLD).withColumn(
        "period_start", col("window.start")
    )
    alerts = burst_alerts(job)
    return job.start(
        bursts.writeStream.outputMode("update").foreachBatch(
            make_idempotent_batch_writer(alerts.has, alerts.upsert)
        )
    )


def _merge_last_clicks(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("ts", "touch_id", "creative_id", "country")).alias("last")
    devices = rows.groupBy("device_id").agg(
        latest, F.min("first_ts").alias("first_ts"), F.sum("clicks").alias("clicks")
    )
    return devices.select("*", "last.*")


def last_clicks(job: StreamJob) -> KeyedTable:
    """Return the lookup table written by :func:`start_last_clicks`, keyed by device."""
    return KeyedTable(
        job.folder / "last_clicks", _LAST_CLICK_SCHEMA, _merge_last_clicks
    )


def start_last_clicks(touches: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start upserting each device's latest click by event time, however late it arrives."""
    updates = clicks(touches).selectExpr(
        "*", "row_id AS touch_id", "ts AS first_ts", "1L AS clicks"
    )
    table = last_clicks(job)
    upsert_batch = make_idempotent_batch_writer(
        table.has,
        lambda batch_df, batch_id: table.upsert(_merge_last_clicks(batch_df), batch_id),
    )
    return job.start(updates.writeStream.foreachBatch(upsert_batch))


def stream_click_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the ad feed and return its deduplicated on-time touches, so a resent click is not attributed twice."""
    playback = Playback.of_typed(spark, sf_dir, "ad_touches")
    stream, table = deduplicated_touches(
        playback.stream("ad_touches"), playback.job, playback.layout
    )
    playback.run_to_end(stream)
    return table.read()


def stream_click_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the ad feed and return an alert for each device and 20-minute sliding window with a click flood."""
    playback = Playback.of_typed(spark, sf_dir, "ad_touches")
    playback.run(
        lambda: start_burst_alerts(playback.stream("ad_touches"), playback.job)
    )
    return burst_alerts(playback.job).read()


def stream_device_last_click_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the ad feed and return each device's latest click, first click time and click count."""
    playback = Playback.of_typed(spark, sf_dir, "ad_touches")
    playback.run(lambda: start_last_clicks(playback.stream("ad_touches"), playback.job))
    return last_clicks(playback.job).read()
