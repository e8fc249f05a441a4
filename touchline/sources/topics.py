"""Streaming sources for both feeds' broker records, backed by Kafka or by folders of fetched records."""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_valid_utf8, struct, unix_millis
from pyspark.sql.streaming import DataStreamReader

from touchline.functions.clock import utc_day
from touchline.functions.frames import nested_literal, union_by_name
from touchline.sources.tables import SCHEMAS, TOPIC_TABLES, read_table

# Starting offsets by topic and partition.
Offsets = Mapping[str, Mapping[int, int]]

# Where and when the broker stored a record.
POSITION_COLUMNS = ("topic", "partition_no", "offset_no", "appended_at")

_KAFKA_EARLIEST = -2


def payload_text() -> Column:
    """Decode a record's payload as UTF-8, replacing invalid bytes with U+FFFD. Null for a tombstone."""
    return make_valid_utf8(col("payload").cast("string"))


def decode_records(records: DataFrame) -> DataFrame:
    """Drop tombstones and replace the payload with the decoded ``line_text``."""
    return (
        records.where(col("payload").isNotNull())
        .withColumn("line_text", payload_text())
        .drop("payload")
    )


def read_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-read the stored records of both topics, adding ``topic``. The result may contain duplicates."""
    return union_by_name(
        read_table(spark, folder, name).withColumn("topic", lit(name))
        for name in TOPIC_TABLES.values()
    )


def arrival_day() -> Column:
    """Return the UTC date on which the broker stored a record."""
    return utc_day(unix_millis("appended_at")).alias("arrival_day")


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest committed ``next_offset`` per consumer group and partition, even if it was rewound."""
    latest_offset = F.max(struct("committed_at", "next_offset"))["next_offset"]
    return commits.groupBy("group_id", "topic", "partition_no").agg(
        latest_offset.alias("next_offset")
    )


@dataclass(frozen=True, kw_only=True)
class TopicSource(ABC):
    """Base class for sources of the feeds' topic records.

    Attributes:
        names: The topic name of each feed.
        start: The starting offsets. Unlisted partitions are read from the earliest offset.
    """

    names: Mapping[str, str] = field(default_factory=TOPIC_TABLES.copy)
    start: Offsets = field(default_factory=dict)

    @abstractmethod
    def _open(self, reader: DataFrameReader | DataStreamReader, feed: str) -> DataFrame:
        """Load a feed's records as ``partition_no``, ``offset_no``, ``appended_at`` and ``payload``."""

    def retained(self, spark: SparkSession) -> DataFrame:
        """Batch-read the records that both topics currently retain, adding ``topic``. May contain duplicates."""
        return union_by_name(
            self._open(spark.read, feed).withColumn("topic", lit(topic))
            for feed, topic in self.names.items()
        )

    def fetched(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Stream each feed's records from the starting offsets, adding ``topic``. May contain duplicates."""
        streams = {}
        for feed, topic in self.names.items():
            records = self._open(spark.readStream, feed).withColumn("topic", lit(topic))
            if self.start.get(topic):
                start_offset = nested_literal(
                    dict(self.start[topic]), "map<string,bigint>"
                )[col("partition_no").cast("string")]
                records = records.where(
                    start_offset.isNull() | (col("offset_no") >= start_offset)
                )
            streams[feed] = records
        return streams

    def lines(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Stream each feed's messages decoded as text."""
        return {
            feed: decode_records(records)
            for feed, records in self.fetched(spark).items()
        }

    @abstractmethod
    def once(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows derived from fetched records. They must still have the ``POSITION_COLUMNS``.

        Parse and filter first to reduce shuffle volume and state size.
        """


@dataclass(frozen=True, kw_only=True)
class KafkaTopicSource(TopicSource):
    """Reads topics from Kafka. Spark's Kafka connector must be on the classpath.

    Attributes:
        brokers: Comma-separated ``host:port`` pairs.
        groups: The consumer group of each feed. Offsets are stored in the job's checkpoint, not committed to the group.
        partitions: The partition count of each topic. Required for Kafka to seek to ``start``; without it, earlier
            records are fetched and filtered out.
        options: Additional connector options, such as security settings.
    """

    brokers: str
    groups: Mapping[str, str] = field(default_factory=dict)
    partitions: Mapping[str, int] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, feed: str) -> dict[str, str]:
        topic = self.names[feed]
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": topic,
            "startingOffsets": "earliest",
        }
        if feed in self.groups:
            options["kafka.group.id"] = self.groups[feed]
        if self.start.get(topic) and topic in self.partitions:
            default_offsets = dict.fromkeys(
                range(self.partitions[topic]), _KAFKA_EARLIEST
            )
            options["startingOffsets"] = json.dumps(
                {topic: default_offsets | dict(self.start[topic])}
            )
        return options | dict(self.options)

    @staticmethod
    def as_records(kafka_df: DataFrame) -> DataFrame:
        """Map the connector's columns to this library's record schema. Keys and headers are not used."""
        return kafka_df.select(
            col("partition").cast("long").alias("partition_no"),
            col("offset").alias("offset_no"),
            col("timestamp").alias("appended_at"),
            col("value").alias("payload"),
        )

    def _open(self, reader, feed):
        return self.as_records(
            reader.format("kafka").options(**self.reader_options(feed)).load()
        )

    def once(self, df):
        """Return ``df`` unchanged. The connector never repeats an offset, so no deduplication state is needed."""
        return df


@dataclass(frozen=True, kw_only=True)
class FolderTopicSource(TopicSource):
    """Reads records that a collector has written to Parquet files, in one folder per topic under ``root``."""

    root: str

    def _open(self, reader, feed):
        path = f"{self.root}/{self.names[feed]}"
        return (
            reader.schema(SCHEMAS[TOPIC_TABLES[feed]])
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def once(self, df):
        """Deduplicate by topic, partition and offset. No watermark is used, so a partition may lag by any amount."""
        return df.dropDuplicates(["topic", "partition_no", "offset_no"])


def read_folder_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream rows from Parquet files as they appear under ``path``."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
