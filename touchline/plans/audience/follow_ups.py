"""Follow-up messages to attributed users: audience selection, send times and frequency capping."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from touchline.credit import stored_attributions, join_catalogue, filter_for_follow_up
from touchline.functions.clock import (
    WEEK_MS,
    hour_of_day,
    next_local_hour,
    to_local_millis,
    weekday,
)
from touchline.functions.frames import union_by_name
from touchline.operators.spacing import throttle_timestamps
from touchline.operators.timeline import Lag, RunningSum, Timeline
from touchline.sinks.index import DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from touchline.sources.events import time_zone
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder
from touchline.storage.tables import Export

SEND_HOUR = 10


def export_audience(
    index_docs: DataFrame,
    creatives: DataFrame,
    folder: Folder,
    send_hour: int = SEND_HOUR,
) -> DataFrame:
    """Overwrite ``folder/current`` with the users attributed to a follow-up ad, and return them.

    The export is partitioned by country and keeps each user's earliest such attribution. ``send_at`` is the next
    occurrence of ``send_hour`` in the country's time zone.
    """
    earliest = F.min(struct("ts", "creative_id", "country", "channel")).alias(
        "earliest"
    )
    users = (
        filter_for_follow_up(stored_attributions(index_docs), creatives)
        .groupBy("user_id")
        .agg(earliest)
    )
    send_at = next_local_hour("ts", time_zone(), send_hour)
    audience = users.select("user_id", "earliest.*").withColumn("send_at", send_at)
    export = Export(
        folder,
        f"{DOCUMENT_SCHEMA}, channel string, send_at timestamp",
        partition_by=("country",),
    )
    return export.replace(audience)


def follow_up_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the follow-up audience, with each user scheduled for the next 10:00 local time after registration."""
    tables = (read_table(spark, sf_dir, name) for name in ("index_docs", "creatives"))
    return export_audience(*tables, create_scratch_folder(spark, "audience"))


def follow_up_frequency_cap(
    spark: SparkSession, sf_dir: str, min_interval_ms: int = WEEK_MS
) -> DataFrame:
    """Flag the attributions that trigger a message, keeping each user's messages at least ``min_interval_ms`` apart.

    Send times are added to each user's timeline as marker rows that sort just before attributions with the same
    timestamp. The attribution immediately after a marker is flagged as sent.
    """
    attributions = materialize(
        stored_attributions(read_table(spark, sf_dir, "index_docs"))
    )
    send_times = materialize(
        throttle_timestamps(attributions, "user_id", "ts", min_interval_ms)
    )
    is_send_marker = col("creative_id").isNull()
    timeline = Timeline.of(
        union_by_name([attributions, send_times]),
        ["user_id"],
        ["ts", "creative_id", "country"],
    )
    numbered = timeline.scan(
        sent=Lag(is_send_marker), message_no=RunningSum(is_send_marker.cast("long"))
    ).rows
    return numbered.where(~is_send_marker).select(
        *DOCUMENT_FIELDS, "sent", "message_no"
    )


def registration_local_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of registrations by local weekday (1 is Monday) and hour, per country and channel."""
    attributions = stored_attributions(read_table(spark, sf_dir, "index_docs"))
    enriched = join_catalogue(
        attributions, read_table(spark, sf_dir, "creatives"), "channel"
    ).withColumn("local", to_local_millis("ts", time_zone()))
    hourly_counts = enriched.groupBy(
        "country",
        "channel",
        (weekday("local") + 1).alias("local_weekday"),
        hour_of_day("local").alias("local_hour"),
    ).agg(count("*").alias("attributions"))
    country_channel_window = Window.partitionBy("country", "channel")
    return hourly_counts.withColumn(
        "share",
        col("attributions") / F.sum("attributions").over(country_channel_window),
    )
