"""Individual pipeline stages from raw record to pairable event, for debugging dropped or misparsed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from touchline.functions.frames import union_by_name
from touchline.functions.json import with_json_object
from touchline.sources.events import kind
from touchline.sources.messages import FORMATS, is_accepted, validate_feeds
from touchline.sources.tables import (
    AD,
    GATEWAY,
    LINE_TABLES,
    TOPIC_TABLES,
    read_feeds,
    read_table,
)
from touchline.sources.text import read_lines, write_lines
from touchline.sources.topics import decode_records, read_stored_records
from touchline.storage.files import as_struct
from touchline.storage.scratch import create_scratch_folder

_ORIGIN_COLUMNS = ("file_name", "line_no")
_FIELDS = ("device_id", "ts", "creative_id", "country", "user_id")


def decoded_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode every fetched record from both topics as text, ignoring keys and dropping tombstones."""
    return decode_records(read_stored_records(spark, sf_dir)).select(
        "topic", "partition_no", "offset_no", "line_text"
    )


def text_file_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both feeds to text files and read the lines back as the replay job does."""
    folders = write_lines(
        read_feeds(spark, sf_dir, LINE_TABLES), create_scratch_folder(spark, "text")
    )
    lines = union_by_name(
        read_lines(spark, path).withColumn("feed", lit(feed))
        for feed, path in folders.items()
    )
    return lines.select("feed", "line_text")


def valid_json_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the lines from both feeds that parse as exactly one JSON object."""
    feeds = read_feeds(spark, sf_dir, LINE_TABLES)
    lines = union_by_name(
        df.withColumn("feed", lit(feed)) for feed, df in feeds.items()
    )
    parsed = with_json_object(lines, "message", col("line_text"), fields=[])
    return parsed.where(col("message").isNotNull()).select(
        "feed", *_ORIGIN_COLUMNS, "line_text"
    )


def parsed_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the typed fields of every JSON object line, before validation. Unparseable fields are null."""
    feeds = read_feeds(spark, sf_dir, LINE_TABLES)
    parsed = union_by_name(
        FORMATS[feed].parse(lines).withColumn("feed", lit(feed))
        for feed, lines in feeds.items()
    )
    return parsed.where("is_object").select("feed", *_ORIGIN_COLUMNS, *_FIELDS)


def _filter_messages(
    spark: SparkSession, sf_dir: str, feed: str, *check_names: str
) -> DataFrame:
    parser = FORMATS[feed]
    parsed = parser.parse(read_table(spark, sf_dir, LINE_TABLES[feed]))
    for name in check_names:
        parsed = parsed.where(parser.tests()[name])
    return parsed.select(*_ORIGIN_COLUMNS, *as_struct(parser.event_schema).names)


def ads_with_creative_and_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ad messages with a valid creative id and a device id."""
    return _filter_messages(spark, sf_dir, AD, "creative", "device")


def ads_from_allowed_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ad messages whose country exactly matches an allowlist entry."""
    return _filter_messages(spark, sf_dir, AD, "country")


def responses_with_whole_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gateway messages in which every level of the envelope is a non-empty object."""
    return _filter_messages(spark, sf_dir, GATEWAY, "envelope")


def responses_of_registration_endpoints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gateway messages whose request path contains one of the registration paths."""
    return _filter_messages(spark, sf_dir, GATEWAY, "endpoint")


def responses_with_user_and_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gateway messages from any endpoint with a positive user id and a device id."""
    return _filter_messages(spark, sf_dir, GATEWAY, "user", "device")


def _read_valid_topic_events(spark: SparkSession, sf_dir: str, feed: str) -> DataFrame:
    parser = FORMATS[feed]
    valid_events = parser.judge(
        decode_records(read_table(spark, sf_dir, TOPIC_TABLES[feed]))
    ).where(is_accepted())
    return valid_events.select(
        "partition_no", "offset_no", *as_struct(parser.event_schema).names
    ).distinct()


def topic_clicks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the clicks that the live job accepts from the ad topic."""
    return _read_valid_topic_events(spark, sf_dir, AD)


def topic_registrations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the registrations that the live job accepts from the gateway topic."""
    return _read_valid_topic_events(spark, sf_dir, GATEWAY)


def interleaved_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the union of valid clicks and registrations from the text files, which is the input to pairing."""
    return (
        validate_feeds(read_feeds(spark, sf_dir, LINE_TABLES))
        .where(is_accepted())
        .select(kind(), *_ORIGIN_COLUMNS, *_FIELDS)
    )
