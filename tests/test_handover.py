"""Tests for the state handover from the batch backfill to the streaming job."""

from functools import partialmethod
from itertools import product

import pytest
from touchline.functions.clock import epoch_ms
from touchline.operators.sides import LEFT, RIGHT
from touchline.plans.attribution.handover import Handover, backfill_live_handover
from touchline.sources.events import EVENT_SCHEMA
from touchline.storage.tables import BatchTable
from touchline.streaming import playback
from touchline.streaming.job import StreamJob
from touchline.streaming.layout import StateLayout
from tests.support.awkward import write_tables
from tests.support.compare import collect_sorted_rows


def test_pending_events_load_into_state_in_pages_and_match_across_cutover(
    spark, tmp_path, monkeypatch
):
    queries = []
    original_start_live = Handover.start_live

    def start_and_capture_query(*args):
        queries.append(original_start_live(*args))
        return queries[-1]

    monkeypatch.setattr(Handover, "start_live", start_and_capture_query)
    cutover_ms = epoch_ms("2025-03-24")
    devices = range(3000)
    tables = write_tables(
        tmp_path,
        ad_touches=[(n, "ad", f"d{n}", "US", n, cutover_ms - 1 - n) for n in devices],
        signups=[(n, 1 + n, f"d{n}", n, cutover_ms + n) for n in devices],
    )
    assert collect_sorted_rows(backfill_live_handover(spark, tables)) == [
        (n, n, 1 + n, "ad", "US", n, "bridged") for n in devices
    ]
    assert (
        queries[0].recentProgress[0].stateOperators[0].customMetrics["rocksdbPutCount"]
        < 300
    )


def test_shard_and_page_sizes_stay_bounded_for_large_backfills():
    base_layout = StateLayout.sized_for(1000, 1000, tasks=2)
    assert base_layout.with_room_for(0) == base_layout
    assert StateLayout().with_room_for(10**9).pages is None
    for pending_count in (10**5, 10**7, 10**9):
        layout = base_layout.with_room_for(pending_count)
        assert pending_count / layout.shards <= 50_000
        assert pending_count / layout.shards / layout.pages <= 1000


def test_larger_input_increases_parallelism_instead_of_state_rewrites(
    spark, tmp_path, monkeypatch
):
    jobs = []
    original_start_live = Handover.start_live

    def capture_job_and_start(handover, *args):
        jobs.append(handover.job)
        return original_start_live(handover, *args)

    monkeypatch.setattr(Handover, "start_live", capture_job_and_start)
    monkeypatch.setattr(playback, "_ROWS_PER_CORE", 10)
    monkeypatch.setattr(
        playback.Playback, "run", partialmethod(playback.Playback.run, task_rows=10)
    )
    cutover_ms = epoch_ms("2025-03-24")
    num_cores = spark.sparkContext.defaultParallelism
    devices = range(40 * num_cores)
    tables = write_tables(
        tmp_path,
        ad_touches=[(n, "ad", f"d{n}", "US", n, cutover_ms - 1 - n) for n in devices],
        signups=[(n, 1 + n, f"d{n}", n, cutover_ms + n) for n in devices],
    )
    assert collect_sorted_rows(backfill_live_handover(spark, tables)) == [
        (n, n, 1 + n, "ad", "US", n, "bridged") for n in devices
    ]
    assert len(jobs) == 2
    assert (
        sum(name.isdigit() for name in (jobs[0].checkpoint / "state" / "0").names())
        == 2 * num_cores
    )


def events_around_cutover(spark, cutover_ms):
    """Generate one device per combination of sides, with two events before ``cutover_ms`` and three at or after it."""
    rows = [
        (
            side,
            5 * n + position,
            f"d{n}",
            position,
            cutover_ms - 2 + position,
            "ad",
            "US",
            1 + n,
        )
        for n, sides in enumerate(product((LEFT, RIGHT), repeat=5))
        for position, side in enumerate(sides)
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_backfill_does_not_cache_events(spark, folder, monkeypatch):
    plans, original_write = [], BatchTable.write

    def capture_plan_and_write(table, df, batch_id):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", capture_plan_and_write)
    Handover(StreamJob(folder), 1050).backfill(events_around_cutover(spark, 1050))
    assert len(plans) == 2
    assert not any("InMemoryRelation" in plan or "Window" in plan for plan in plans)
