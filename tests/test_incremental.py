"""Tests that incremental runs recompute every result affected by late events while scanning little other data."""

import pytest
from pyspark.sql.functions import udf

from touchline.credit import OWN_EXPIRY
from touchline.functions.clock import DAY_MS, MAX_EPOCH_MS, MINUTE_MS
from touchline.plans.attribution import incremental
from touchline.sources.events import EVENT_SCHEMA
from touchline.storage.files import Folder
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe
from tests.support.model import START_MS, reference_pairs, parse_events

DAY_MINUTES = 24 * 60


@pytest.fixture
def passes(monkeypatch) -> list[dict[str, int]]:
    """Record the input event count per device for each chain detection pass."""
    counts_per_pass = []

    class CountingTimeline(incremental.Timeline):
        @classmethod
        def of(cls, df, keys, order_by):
            counts_per_pass.append(
                dict(collect_sorted_rows(df.groupBy("device_id").count()))
            )
            return super().of(df, keys, order_by)

    monkeypatch.setattr(incremental, "Timeline", CountingTimeline)
    return counts_per_pass


def merge_in_two_runs(folder, initial_events, late_events) -> None:
    store = incremental.IncrementalAttribution(folder)
    late_events = [
        event._replace(arrived_ms=START_MS + 6 * DAY_MS) for event in late_events
    ]
    events = [
        event._replace(row_id=row_id)
        for row_id, event in enumerate(initial_events + late_events)
    ]
    for run_events in (events[: len(initial_events)], events):
        rows = [
            (e.side, e.row_id, e.device_id, e.ts, e.arrived_ms, "ad", "US", 1)
            for e in run_events
        ]
        store.run(create_dataframe(folder.spark, rows, EVENT_SCHEMA))
    assert collect_sorted_rows(
        store.table.read().select("device_id", "touch_id", "signup_id")
    ) == reference_pairs(events, OWN_EXPIRY)


def test_distant_event_near_midnight_does_not_expand_scan_range(folder, passes):
    nightly_events = parse_events(
        "nightly",
        " ".join(
            f"C@{day * DAY_MINUTES - 1} R@{day * DAY_MINUTES + 1}"
            for day in range(1, 5)
        ),
    )
    merge_in_two_runs(
        folder, nightly_events, parse_events("nightly", f"C@{2 * DAY_MINUTES + 600}")
    )
    assert passes == [{"nightly": 3}]


def test_rescans_only_devices_with_incomplete_chains(folder, passes):
    overnight_events = parse_events(
        "overnight",
        " ".join(f"{'CR'[n % 2]}@{DAY_MINUTES - 60 + 15 * n}" for n in range(10)),
    )
    late_events = parse_events("overnight", f"R@{DAY_MINUTES - 80}") + parse_events(
        "noon", "C@601"
    )
    merge_in_two_runs(
        folder, overnight_events + parse_events("noon", "C@600 R@621"), late_events
    )
    assert passes == [{"noon": 3, "overnight": 5}, {"overnight": 11}]


def test_new_events_far_from_stored_events_are_paired_without_chain_detection(
    folder, passes
):
    late_events = parse_events(
        "known", f"R@601 C@{3 * DAY_MINUTES + 600} R@{3 * DAY_MINUTES + 601}"
    ) + parse_events("unseen", "C@600 R@601")
    merge_in_two_runs(folder, parse_events("known", "C@600"), late_events)
    assert passes == [{"known": 2}]


def event(
    side: int,
    row_id: int,
    device_id: str | None,
    event_minute: int,
    arrival_minute: int,
) -> tuple:
    return (
        side,
        row_id,
        device_id,
        START_MS + event_minute * MINUTE_MS,
        START_MS + arrival_minute * MINUTE_MS,
        None,
        "US",
        1,
    )


def read_change_log(store) -> list[tuple]:
    return collect_sorted_rows(
        store.change_log.read().select("run_no", "signup_id", "change", "touch_id")
    )


def test_each_run_reads_input_once(spark, folder):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_reads(arrived_ms):
        rows_read.add(1)
        return arrived_ms

    rows = [event(0, 1, "a", 600, 600), event(1, 2, "a", 601, 601)]
    events_df = create_dataframe(spark, rows, EVENT_SCHEMA).withColumn(
        "arrived_ms", count_reads.asNondeterministic()("arrived_ms")
    )
    store = incremental.IncrementalAttribution(folder)
    for run_no in (1, 2):
        store.run(events_df, START_MS + (600 + run_no) * MINUTE_MS)
        assert rows_read.value == run_no * len(rows)
    assert read_change_log(store) == [(2, 2, "insert", 1)]


def test_handles_empty_runs_null_devices_duplicate_ids_and_extreme_timestamps(
    spark, folder
):
    first_batch = [
        event(0, 1, "a", 600, 700),
        *[event(1, 2, "a", 605, 700)] * 2,
        event(0, 3, None, 600, 700),
    ]
    first_batch += [
        event(1, 4, None, 601, 700),
        (0, 5, "b", MAX_EPOCH_MS, START_MS, None, None, None),
    ]
    # A new event arrives exactly at the high-water mark, and a later event reuses an ID from that millisecond.
    second_batch = [
        event(0, 6, "a", 602, 700),
        event(0, 1, "c", 600, 701),
        event(1, 7, "c", 601, 701),
    ]
    second_batch += [(1, 8, "b", MAX_EPOCH_MS, START_MS + DAY_MS, None, None, 1)]
    store = incremental.IncrementalAttribution(folder)
    store.run(create_dataframe(spark, [], EVENT_SCHEMA), START_MS)
    for rows in (first_batch, first_batch + second_batch, first_batch + second_batch):
        store.run(create_dataframe(spark, rows, EVENT_SCHEMA))
    assert store.change_log.numbers() == [1, 2, 3]
    assert read_change_log(store) == [
        *[(2, 2, "insert", 1)] * 2,
        (2, 4, "insert", 3),
        (3, 2, "update", 6),
        (3, 7, "insert", 1),
        (3, 8, "insert", 5),
    ]


def test_run_interrupted_before_publishing_events_keeps_its_cutoff(
    spark, folder, monkeypatch
):
    events_df = create_dataframe(
        spark, [event(n % 2, n, "a", 600 + n, 600 + n) for n in range(4)], EVENT_SCHEMA
    )
    store = incremental.IncrementalAttribution(folder)
    cutoff_ms = START_MS + 602 * MINUTE_MS
    original_write_json = Folder.write_json

    def write_then_fail(*args):
        original_write_json(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "write_json", write_then_fail)
        store.run(events_df, cutoff_ms)
    store.run(events_df, cutoff_ms)
    assert read_change_log(store) == [(1, 1, "insert", 0)]
