"""Reports on topic offsets and consumer group lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from touchline.operators.skew import lookup_join
from touchline.operators.timeline import Lag, Timeline
from touchline.sources.tables import TOPIC_TABLES, read_table
from touchline.sources.topics import get_latest_commits, read_stored_records
from touchline.storage.scratch import materialize

_PARTITION_KEY = ["topic", "partition_no"]


def topic_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the offset range, offset gaps, duplicate fetches and tombstones for each topic partition."""
    offsets = materialize(
        read_stored_records(spark, sf_dir)
        .groupBy(*_PARTITION_KEY, "offset_no")
        .agg(
            count("*").alias("fetches"),
            bool_or(col("payload").isNull()).alias("tombstone"),
        )
    )
    with_previous = (
        Timeline.of(offsets, _PARTITION_KEY, ["offset_no"])
        .scan(before=Lag("offset_no"))
        .rows
    )
    gap_size = zeroifnull(col("offset_no") - col("before") - 1)
    return with_previous.groupBy(*_PARTITION_KEY).agg(
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        count("*").alias("records"),
        F.sum(col("fetches") - 1).alias("refetched"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("widest_gap"),
        count_if("tombstone").alias("tombstones"),
    )


def consumer_group_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count unread records and offset rewinds for each consumer group and topic partition."""
    commits = read_table(spark, sf_dir, "offset_commits")
    consumer_key = ["group_id", *_PARTITION_KEY]
    history = Timeline.of(
        materialize(commits.distinct()), consumer_key, ["committed_at", "next_offset"]
    )
    rewinds = (
        history.scan(before=Lag("next_offset"))
        .rows.groupBy(*consumer_key)
        .agg(count_if(col("next_offset") < col("before")).alias("rewinds"))
    )

    records = materialize(
        read_stored_records(spark, sf_dir)
        .select(*_PARTITION_KEY, "offset_no", "appended_at")
        .distinct()
    )
    topics = explode(lit(list(TOPIC_TABLES.values()))).alias("topic")
    subscriptions = commits.select("group_id").distinct().select("group_id", topics)
    positions = (
        subscriptions.join(records.select(_PARTITION_KEY).distinct(), "topic")
        .join(
            get_latest_commits(commits).join(rewinds, consumer_key),
            consumer_key,
            "left",
        )
        .fillna(0, ["rewinds"])
    )
    is_unread = col("next_offset").isNull() | (col("offset_no") >= col("next_offset"))
    return (
        lookup_join(records, positions, _PARTITION_KEY)
        .groupBy(*consumer_key, "next_offset", "rewinds")
        .agg(
            count_if(is_unread).alias("unread"),
            F.min(when(is_unread, col("appended_at"))).alias("oldest_unread_at"),
        )
    )
