"""Schemas and readers for the source tables, each stored as one Parquet file or folder."""

from pyspark.sql import DataFrame, SparkSession

_RECORD_SCHEMA = (
    "partition_no bigint, offset_no bigint, appended_at timestamp, payload binary"
)
_LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "ad_topic": _RECORD_SCHEMA,
    "gateway_topic": _RECORD_SCHEMA,
    "offset_commits": "group_id string, topic string, partition_no bigint, next_offset bigint, committed_at timestamp",
    "ad_lines": _LINE_SCHEMA,
    "gateway_lines": _LINE_SCHEMA,
    "ad_touches": "touch_id bigint, creative_id string, device_id string, country string, ts bigint, arrived_ms bigint",
    "signups": "signup_id bigint, user_id bigint, device_id string, ts bigint, arrived_ms bigint",
    "index_docs": "doc_id string, user_id bigint, creative_id string, country string, ts bigint, indexed_at timestamp",
    "creatives": "creative_id string, channel string, campaign string, follow_up boolean",
}

# Feed names, and each feed's table for topic records, text lines and typed events.
AD, GATEWAY = "ad", "gateway"
TOPIC_TABLES = {AD: "ad_topic", GATEWAY: "gateway_topic"}
LINE_TABLES = {AD: "ad_lines", GATEWAY: "gateway_lines"}
TYPED_TABLES = {AD: "ad_touches", GATEWAY: "signups"}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(folder).rstrip('/')}/{name}.parquet"
    )


def read_feeds(
    spark: SparkSession, folder: str, tables: dict[str, str]
) -> dict[str, DataFrame]:
    """Read each feed's table and return the DataFrames keyed by feed."""
    return {feed: read_table(spark, folder, name) for feed, name in tables.items()}
