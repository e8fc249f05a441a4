"""Tests for rerunning jobs after new input arrives. All messages are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from touchline.cli import main
from touchline.credit import OWN_EXPIRY
from touchline.functions.clock import DAY_MS, MINUTE_MS
from touchline.plans.attribution.incremental import IncrementalAttribution
from touchline.plans.live.health import hourly_health
from touchline.rules import VERIFY_CODE_PATH
from touchline.sinks.index import IndexTarget, read_attributions
from touchline.sources.events import EVENT_SCHEMA
from touchline.sources.tables import SCHEMAS
from touchline.streaming.job import StreamJob
from tests.support.awkward import instant
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_arrow_table, create_dataframe
from tests.support.model import START_MS, Event, reference_pairs


def click(device_id: str, creative_id: str, offset_ms: int) -> str:
    return json.dumps(
        {
            "creative_id": creative_id,
            "ef_idfdt": device_id,
            "country": "US",
            "event_timestamp": START_MS + offset_ms,
        }
    )


def registration(device_id: str, user_id: int, offset_ms: int) -> str:
    envelope = {"data": {"dataObject": {"id": user_id, "idfdt": device_id}}}
    return json.dumps(
        {
            "requestPath": VERIFY_CODE_PATH,
            "responseTime": START_MS + offset_ms,
            "responseData": envelope,
        }
    )


class Deployment:
    """Test harness for appending topic records and text files, running CLI commands and reading the index."""

    def __init__(self, spark, root: Path):
        self._spark = spark
        self.root = root
        self._files = 0
        self.indexing = ["--hosts", str(root / "indices"), "--index", "credits"]
        for name in ("records/ad_topic", "records/gateway_topic", "ad", "gateway"):
            (root / name).mkdir(parents=True)

    def fetch(self, topic: str, *records: tuple[int, int, int, str]) -> None:
        """Append topic records given as (partition, offset, arrival in ms since ``START_MS``, message)."""
        rows = [
            (partition, offset, instant(START_MS + ms), text.encode())
            for partition, offset, ms, text in records
        ]
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[topic]), self._new_file(f"records/{topic}")
        )

    def write(self, feed: str, *lines: str) -> None:
        self._new_file(feed).write_text("\n".join(lines))

    def stream(self, command: str, *options: str) -> None:
        main(
            [
                command,
                "--records",
                str(self.root / "records"),
                "--folder",
                str(self.root / "job"),
                *options,
            ]
        )

    def replay(self, *options: str) -> None:
        file_options = [
            "--ad-files",
            str(self.root / "ad"),
            "--gateway-files",
            str(self.root / "gateway"),
        ]
        main(
            [
                "replay",
                *file_options,
                "--folder",
                str(self.root / "replay"),
                *self.indexing,
                *options,
            ]
        )

    def credits(self) -> list[tuple]:
        index = IndexTarget([str(self.root / "indices")], "credits")
        return collect_sorted_rows(
            read_attributions(self._spark, index).select("user_id", "creative_id")
        )

    def _new_file(self, folder: str) -> Path:
        self._files += 1
        return self.root / folder / str(self._files)


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    return Deployment(spark, tmp_path)


def run_with_lagging_partition(
    site: Deployment, command: str, *options: str, last: tuple = ()
) -> None:
    """Run a command on one partition, then rerun it after adding duplicates and a partition lagging by 30 days."""
    for partitions, extra_options in (([0], ()), ([0, 1, 1], last)):
        times = {0: 30 * DAY_MS, 1: 0}
        site.fetch(
            "ad_topic",
            *(
                (n, 0, times[n], click(f"d{n}", f"ad {n}", times[n]))
                for n in partitions
            ),
        )
        site.fetch(
            "gateway_topic",
            *(
                (n, 0, times[n], registration(f"d{n}", 1 + n, times[n]))
                for n in partitions
            ),
        )
        site.stream(command, *options, *extra_options)


def test_feed_health_counts_records_from_lagging_partition(site, folder):
    run_with_lagging_partition(site, "health")
    assert (
        collect_sorted_rows(
            hourly_health(StreamJob(folder / "job")).read().select("records", "timely")
        )
        == [(1, 1)] * 4
    )


@pytest.mark.parametrize("command", ["live", "restart"])
def test_live_jobs_match_events_from_lagging_partition(site, command):
    group_options = (
        ["--group", "readers", "--commits", str(site.root / "commits")]
        if command == "restart"
        else []
    )
    run_with_lagging_partition(site, command, *site.indexing, *group_options)
    assert site.credits() == [(1, "ad 0"), (2, "ad 1")]


def test_live_job_with_expiry_quarantines_events_from_lagging_partition(spark, site):
    run_with_lagging_partition(
        site, "live", *site.indexing, "--expiry", "own", last=("--finish",)
    )
    quarantined = spark.read.parquet(str(site.root / "job/set_aside")).select(
        "device_id", "reason"
    )
    assert (
        site.credits() == [(1, "ad 0")]
        and collect_sorted_rows(quarantined) == [("d1", "overtaken")] * 2
    )


def test_replay_after_late_files_leaves_one_document_per_current_pair(site):
    site.write("ad", click("a", "old", 0), click("b", "taken", 0))
    site.write("gateway", registration("a", 1, 10), registration("b", 2, 10))
    site.replay()
    assert site.credits() == [(1, "old"), (2, "taken")]
    site.write("ad", click("a", "new", 5))
    site.write("gateway", registration("b", 3, 5))
    site.replay()
    assert site.credits() == [(1, "new"), (3, "taken")]


def test_replay_overrides_live_attributions_even_after_live_job_resumes(site):
    ledger_options = ["--ledger", str(site.root / "ledger")]
    site.fetch(
        "ad_topic",
        (0, 0, 0, click("a", "live", 0)),
        (0, 1, 0, click("b", "live only", 0)),
    )
    site.fetch(
        "gateway_topic",
        *((0, user, 1, registration("_abc"[user], user, 10)) for user in (1, 2, 3)),
    )
    site.stream("live", *site.indexing, *ledger_options)
    site.write("ad", click("a", "replayed", 5), click("c", "replayed", 5))
    site.write("gateway", registration("a", 1, 10), registration("c", 3, 10))
    site.replay(*ledger_options)
    site.fetch("ad_topic", (0, 2, 2, click("c", "too late", 20)))
    site.stream("live", *site.indexing, *ledger_options)
    assert site.credits() == [(1, "replayed"), (2, "live only"), (3, "replayed")]


def test_takeover_sets_starting_offsets_only_for_first_run(site):
    def run_takeover_then_live(start_from: str) -> None:
        site.stream(
            "takeover",
            "--offsets",
            str(site.root / "offsets.csv"),
            "--start-from",
            start_from,
        )
        site.stream("live", *site.indexing)

    def append_event_pair(n: int) -> None:
        site.fetch("ad_topic", (0, n, n, click(f"d{n}", f"ad {n}", n)))
        site.fetch("gateway_topic", (0, n, n, registration(f"d{n}", n, n)))

    (site.root / "offsets.csv").write_text(
        "topic,partition_no,next_offset\nad_topic,0,2\ngateway_topic,0,2\n"
    )
    append_event_pair(1)
    append_event_pair(2)
    run_takeover_then_live("group")
    append_event_pair(3)
    run_takeover_then_live("latest")
    assert site.credits() == [(2, "ad 2"), (3, "ad 3")]


def test_new_kafka_job_requires_starting_offsets(site):
    with pytest.raises(SystemExit, match="takeover"):
        main(
            [
                "live",
                "--brokers",
                "broker.example:9092",
                "--folder",
                str(site.root / "job"),
                *site.indexing,
            ]
        )


def test_incremental_merge_without_cutoff_resumes_and_prunes_unaffected_days(
    spark, folder, tmp_path
):
    store, events = IncrementalAttribution(folder), []

    def merge_and_verify(*arrivals: tuple[str, int, int, int]) -> None:
        """Merge (device, side, event minute, arrival minute) events and compare with the reference model."""
        for device, side, *minutes in arrivals:
            ts, arrived_ms = (START_MS + minute * MINUTE_MS for minute in minutes)
            events.append(Event(device, ts, side, len(events), arrived_ms))
        rows = [
            (
                event.side,
                event.row_id,
                event.device_id,
                event.ts,
                event.arrived_ms,
                "ad",
                "US",
                1,
            )
            for event in events
        ]
        store.run(create_dataframe(spark, rows, EVENT_SCHEMA))
        stored = store.table.read().select("device_id", "touch_id", "signup_id")
        assert collect_sorted_rows(stored) == reference_pairs(events, OWN_EXPIRY)

    day = 24 * 60
    alternating_events = [
        ("busy", i % 2, 20 * day + 15 * i, 20 * day + 15 * i) for i in range(380)
    ]
    merge_and_verify(
        ("old", 0, 60, 60),
        ("old", 1, 61, 61),
        *alternating_events,
        ("last", 0, 24 * day, 24 * day),
    )
    for path in tmp_path.glob(f"events/*/day={START_MS // DAY_MS}/*.parquet"):
        path.write_text("deliberately unreadable")
    merge_and_verify(
        ("busy", 1, 20 * day - 5, 25 * day),
        ("old", 1, 25 * day, 25 * day),
        ("last", 1, 24 * day, 24 * day),
    )
    merge_and_verify()
    assert store.change_log.numbers() == [1, 2]
