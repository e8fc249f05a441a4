import gzip
import json
import re
from touchline.sources.events import device_links
from touchline.sources.tables import AD, GATEWAY
from touchline.sources.topics import KafkaTopicSource, decode_records
from tests.support.awkward import instant
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe, physical_plan


def test_kafka_reader_options_use_configured_brokers_topics_and_groups():
    topics = KafkaTopicSource(
        brokers="broker.example:9092",
        names={AD: "clicks", GATEWAY: "responses"},
        groups={AD: "readers"},
        start={"clicks": {1: 50}, "responses": {0: 9}},
        partitions={"clicks": 3},
        options={"failOnDataLoss": "false"},
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.example:9092",
        "failOnDataLoss": "false",
    }
    offsets = json.dumps({"clicks": {"0": -2, "1": 50, "2": -2}})
    ad_options = {
        "subscribe": "clicks",
        "kafka.group.id": "readers",
        "startingOffsets": offsets,
    }
    assert topics.reader_options(AD) == common_options | ad_options
    assert topics.reader_options(GATEWAY) == common_options | {
        "subscribe": "responses",
        "startingOffsets": "earliest",
    }


def test_kafka_values_are_decoded_as_utf8_and_tombstones_are_dropped(spark):
    # Synthetic payloads; one is deliberately invalid UTF-8.
    values = ["é".encode(), b"a\xf0\x9f\x98b\xff", b"", None]
    kafka_df = create_dataframe(
        spark,
        [
            (b"key", value, "clicks", 2, offset, instant(0), 1)
            for offset, value in enumerate(values)
        ],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    decoded_df = decode_records(KafkaTopicSource.as_records(kafka_df)).select(
        "partition_no", "offset_no", "line_text"
    )
    assert collect_sorted_rows(decoded_df) == [(2, 0, "é"), (2, 1, "a�b�"), (2, 2, "")]


def test_device_links_exclude_placeholder_devices_and_limit_rows_before_shuffle(spark):
    accounts = [
        (f"{user_count} users", user_id)
        for user_count in (1, 20, 21, 500)
        for user_id in range(user_count)
    ]
    links_df = device_links(
        create_dataframe(spark, accounts * 2, "device_id string, user_id bigint")
    )
    assert re.search(r"WindowGroupLimit .* Partial", physical_plan(links_df))
    assert collect_sorted_rows(links_df) == accounts[:21]
