"""Tests that streaming results match batch results regardless of micro-batch boundaries, restarts or failures."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from touchline.credit import OWN_EXPIRY, SHARED_TIMERS
from touchline.functions.clock import HOUR_MS
from touchline.operators.pairing import pairs
from touchline.sources.topics import read_folder_stream
from touchline.storage.tables import BatchTable, list_batch_numbers
from touchline.streaming.event_time import EventTimeStream, settle_step
from touchline.streaming.first_per_key import first_per_key
from touchline.streaming.job import StreamJob
from touchline.streaming.layout import StateLayout
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_arrow_table
from tests.support.model import (
    EVENT_SCHEMA,
    generate_skewed_events,
    reference_pairs,
    parse_events,
)

PAIR_SCHEMA = "device_id string, left_row_id bigint, right_row_id bigint"
LAYOUT = StateLayout(shards=4, lanes=3, span_ms=3 * HOUR_MS)


class MicroBatchSource:
    """A file-based streaming source that tests append to one micro-batch at a time."""

    def __init__(self, folder):
        self._path = Path((folder / "inbox").create().path)
        self.stream = read_folder_stream(folder.spark, str(self._path), EVENT_SCHEMA)
        self.job = StreamJob(folder / "job")
        self.added = 0

    def add(self, events) -> None:
        staging_path = self._path / "_draft"
        pq.write_table(create_arrow_table(events, EVENT_SCHEMA), staging_path)
        staging_path.rename(self._path / f"{self.added}.parquet")
        self.added += 1


@pytest.fixture
def inbox(folder):
    return MicroBatchSource(folder)


def split_into_batches(events, *boundaries):
    ordered = sorted(
        events, key=lambda event: (event.arrived_ms, event.side, event.row_id)
    )
    return [
        ordered[start:end]
        for start, end in zip((0, *boundaries), (*boundaries, len(ordered)))
    ]


def create_pairing_stream(source, rule, after_writing=lambda step: None):
    table = BatchTable(source.job.folder / "pairs", PAIR_SCHEMA)

    def write_pairs(step):
        with settle_step(step, rule) as result_df:
            table.write(pairs(result_df, rule), step.number)
        after_writing(step)

    return EventTimeStream([source.stream], source.job, write_pairs, LAYOUT), table


@pytest.mark.parametrize("rule", [OWN_EXPIRY, SHARED_TIMERS])
def test_event_time_pairing_handles_out_of_order_events_across_batches(inbox, rule):
    events = generate_skewed_events(seed=3)
    for batch in split_into_batches(events, 1, 150, 160, 400, 610):
        inbox.add(batch)
        stream, table = create_pairing_stream(inbox, rule)
        stream.start().awaitTermination()
    assert 0 < table.read().count() < len(reference_pairs(events, rule))
    stream.finish().awaitTermination()
    stream.finish().awaitTermination()
    assert collect_sorted_rows(table.read()) == reference_pairs(events, rule)
    assert not stream.set_aside.numbers()


def test_step_that_fails_after_write_is_retried_without_duplicates(inbox):
    events = generate_skewed_events(seed=4)
    first_batch, second_batch = split_into_batches(events, 400)
    inbox.add(first_batch)
    create_pairing_stream(inbox, OWN_EXPIRY)[0].start().awaitTermination()
    inbox.add(second_batch)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        create_pairing_stream(inbox, OWN_EXPIRY, after_writing=lambda step: 1 / 0)[
            0
        ].start().awaitTermination()

    stream, table = create_pairing_stream(inbox, OWN_EXPIRY)
    stream.finish().awaitTermination()
    assert collect_sorted_rows(table.read()) == reference_pairs(events, OWN_EXPIRY)


def test_invalid_events_are_quarantined_and_expired_events_are_evicted(inbox):
    state_snapshots = []

    def record_pending_devices(step):
        state_snapshots.append(
            collect_sorted_rows(step.recall("waiting", "device_id string"))
        )

    stream, table = create_pairing_stream(inbox, OWN_EXPIRY, record_pending_devices)
    inbox.add(
        parse_events("expired", "C@0")
        + parse_events("waits", "C@430")
        + parse_events("clock", "C@500 R@500")
    )
    stream.start().awaitTermination()

    (on_time,) = parse_events("waits", "R@445")
    invalid_events = [
        on_time._replace(ts=ts)
        for ts in (None, on_time.ts - HOUR_MS - 1, on_time.ts + HOUR_MS + 1)
    ]
    inbox.add([on_time, *invalid_events, *parse_events("out of order", "R@5")])
    stream.start().awaitTermination()
    stream.finish().awaitTermination()

    assert state_snapshots[1] == [("waits",)]
    assert collect_sorted_rows(table.read()) == [("clock", 1, 2), ("waits", 1, 1)]
    assert collect_sorted_rows(stream.set_aside.read().select("reason")) == [
        ("ahead",),
        ("late",),
        ("overtaken",),
        ("untimed",),
    ]

    inbox.add(parse_events("too late", "C@900"))
    with pytest.raises(RuntimeError, match="was finished"):
        stream.start()


def test_first_per_key_deduplicates_across_batches(inbox):
    output = inbox.job.folder / "firsts"
    for batch in (
        parse_events("a", "C@9 C@3 C@5"),
        parse_events("a", "C@1") + parse_events("b", "C@7 C@7"),
    ):
        inbox.add(batch)
        deduplicated_df = first_per_key(inbox.stream, "device_id", ["ts", "row_id"])
        inbox.job.start(
            deduplicated_df.writeStream.option("path", output.path)
        ).awaitTermination()
    assert collect_sorted_rows(output.read("device_id string, row_id bigint")) == [
        ("a", 2),
        ("b", 1),
    ]


def test_long_running_stream_retains_pending_state_only_for_latest_step(inbox):
    inbox.job = replace(inbox.job, every="100 milliseconds")
    events = generate_skewed_events(seed=5)
    stream, table = create_pairing_stream(inbox, OWN_EXPIRY)
    query = stream.start()
    try:
        for batch in split_into_batches(events, 300, 700):
            inbox.add(batch)
            while len(table.numbers()) < 2 * inbox.added - 1:
                query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(inbox.job.folder.names()) == [
        "checkpoint",
        "end",
        "pairs",
        "unfinished",
    ]
    assert list_batch_numbers(inbox.job.folder / "unfinished") == table.numbers()[-1:]
    stream.finish().awaitTermination()
    assert collect_sorted_rows(table.read()) == reference_pairs(events, OWN_EXPIRY)


def test_watermark_follows_slowest_feed(folder):
    clicks = MicroBatchSource(folder / "clicks")
    registrations = MicroBatchSource(folder / "registrations")
    emitted = []
    feeds = [clicks.stream, registrations.stream]
    stream = EventTimeStream(
        feeds,
        clicks.job,
        lambda step: emitted.extend(collect_sorted_rows(step.ready)),
        LAYOUT,
    )
    clicks.add(parse_events("a", "C@0 C@100 C@900"))
    registrations.add(parse_events("a", "R@90"))
    stream.start().awaitTermination()
    assert emitted == parse_events("a", "C@0")
    registrations.add(parse_events("b", "R@95"))
    stream.finish().awaitTermination()
    assert len(emitted) == 5 and not stream.set_aside.numbers()
