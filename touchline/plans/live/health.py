"""Monitor both topics for tombstones, malformed messages, late events and clock skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import exact_millis, classify_timeliness, utc_hour
from touchline.functions.frames import first_matching_label, union_by_name
from touchline.functions.json import as_integer, with_json_object
from touchline.rules import CLOCK_TOLERANCE_MS
from touchline.sources.messages import FORMATS
from touchline.sources.topics import POSITION_COLUMNS, TopicSource, payload_text
from touchline.storage.tables import KeyedTable
from touchline.streaming.job import StreamJob, make_idempotent_batch_writer
from touchline.streaming.playback import Playback

RECORD_CLASSES = ("tombstones", "malformed", "untimed", "late", "ahead", "timely")


def hourly_health(job: StreamJob) -> KeyedTable:
    """Return the table of counts written by :func:`start_feed_health`, keyed by topic and arrival hour."""
    count_fields = ", ".join(f"{name} bigint" for name in ("records", *RECORD_CLASSES))
    schema = f"topic string, hour_start timestamp, {count_fields}"
    return KeyedTable(job.folder / "health", schema, _sum_hourly_counts)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("topic", "hour_start").agg(
        *(F.sum(name).alias(name) for name in ("records", *RECORD_CLASSES))
    )


def _classify_records(records: DataFrame, time_field: str) -> DataFrame:
    message = col("message")
    payload_class = first_matching_label(
        {"tombstones": col("payload").isNull(), "malformed": message.isNull()}
    )
    timeliness_class = classify_timeliness(
        as_integer(message[time_field]), exact_millis("appended_at"), CLOCK_TOLERANCE_MS
    )
    parsed = with_json_object(records, "message", payload_text(), [time_field])
    return parsed.select(
        *POSITION_COLUMNS, coalesce(payload_class, timeliness_class).alias("class")
    )


def start_feed_health(topics: TopicSource, job: StreamJob) -> StreamingQuery:
    """Start counting each topic's records by hour and class. Records are counted however late they are delivered."""
    fetched = topics.fetched(job.spark)
    records = topics.once(
        union_by_name(
            _classify_records(fetched[feed], message_format.time_field)
            for feed, message_format in FORMATS.items()
        )
    )
    increments = records.select(
        "topic",
        utc_hour(unix_millis("appended_at")).alias("hour_start"),
        lit(1).alias("records"),
        *((col("class") == name).cast("int").alias(name) for name in RECORD_CLASSES),
    )
    table = hourly_health(job)
    upsert_batch = make_idempotent_batch_writer(
        table.has,
        lambda batch_df, batch_id: table.upsert(_sum_hourly_counts(batch_df), batch_id),
    )
    return job.start(increments.writeStream.foreachBatch(upsert_batch))


def stream_feed_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay both topics and return their hourly record counts by class."""
    playback = Playback.of_topics(spark, sf_dir)
    playback.run(lambda: start_feed_health(playback.topics, playback.job))
    return hourly_health(playback.job).read()
