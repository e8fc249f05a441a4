"""Tests for persisted job output, idempotent reruns and crash recovery."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from touchline.cli import main
from touchline.functions.clock import epoch_ms
from touchline.plans.attribution.handover import backfill_live_handover
from touchline.plans.attribution.incremental import IncrementalAttribution
from touchline.plans.audience.follow_ups import export_audience
from touchline.plans.audience.profiles import UserProfiles
from touchline.plans.feeds.files import LoadedFiles
from touchline.plans.index.maintenance import deduplicate, roll_over
from touchline.plans.live.clicks import (
    burst_alerts,
    last_clicks,
    start_burst_alerts,
    start_last_clicks,
)
from touchline.session import settings
from touchline.sinks.index import IndexTarget
from touchline.sources.messages import AdMessages
from touchline.sources.tables import TOPIC_TABLES, read_table
from touchline.storage.tables import KeyedTable
from touchline.streaming.playback import MIN_BATCHES_CONF_KEY, Playback
from tests.support.compare import assert_matches_definition, collect_sorted_rows


class Crash(Exception):
    pass


def crash_once(monkeypatch, target, name, on_call, after=True):
    """Patch a function to raise ``Crash`` on call number ``on_call``, after or instead of running the original."""
    original, calls = getattr(target, name), []

    def crashing_wrapper(*args, **kwargs):
        calls.append(None)
        should_fail = len(calls) == on_call
        result = original(*args, **kwargs) if after or not should_fail else None
        if should_fail:
            raise Crash
        return result

    monkeypatch.setattr(target, name, crashing_wrapper)


def run_with_crash_recovery(playback, start):
    crashes = []

    def start_with_retry():
        try:
            query = start()
            query.awaitTermination()
            return query
        except StreamingQueryException as exc:
            crashes.append(exc)
            return start()

    playback.run(start_with_retry)
    assert len(crashes) == 1 and "Crash" in str(crashes[0])


@pytest.fixture
def three_instalments(spark):
    with settings(spark, {MIN_BATCHES_CONF_KEY: "3"}):
        yield


@pytest.fixture
def records(tmp_path, awkward_tables):
    for topic in TOPIC_TABLES.values():
        (tmp_path / "records" / topic).mkdir(parents=True)
        shutil.copy(
            Path(awkward_tables) / f"{topic}.parquet", tmp_path / "records" / topic
        )
    return ["--records", str(tmp_path / "records")]


def make_index_options(tmp_path, name):
    """Return CLI options for a job folder and index called ``name``, plus the matching ``IndexTarget``."""
    target = IndexTarget([str(tmp_path / "indices")], name)
    return [
        "--folder",
        str(tmp_path / name),
        "--hosts",
        *target.hosts,
        "--index",
        name,
    ], target


@pytest.mark.parametrize(
    "start, table, name",
    [
        (start_burst_alerts, burst_alerts, "stream_click_bursts"),
        (start_last_clicks, last_clicks, "stream_device_last_click_upsert"),
    ],
)
def test_upsert_retry_after_crash_is_idempotent(
    spark, awkward_tables, monkeypatch, three_instalments, start, table, name
):
    playback = Playback.of_typed(spark, awkward_tables, "ad_touches")
    crash_once(monkeypatch, KeyedTable, "upsert", on_call=2)
    run_with_crash_recovery(
        playback, lambda: start(playback.stream("ad_touches"), playback.job)
    )
    assert_matches_definition(table(playback.job).read(), name, awkward_tables)


def test_query_command_writes_result(spark, tmp_path, tables):
    main(
        [
            "query",
            "creative_catalog_gaps",
            "--tables",
            tables,
            "--output",
            str(tmp_path / "gaps"),
        ]
    )
    assert_matches_definition(
        spark.read.parquet(str(tmp_path / "gaps")), "creative_catalog_gaps", tables
    )


def test_reloading_file_with_no_valid_rows_removes_its_previous_rows(
    spark, folder, awkward_tables
):
    lines = read_table(spark, awkward_tables, "ad_lines")
    table = LoadedFiles(folder, AdMessages())
    table.load(lines)
    before = collect_sorted_rows(table.read())
    table.load(
        lines.where("file_name = 'ad/day 1.txt'").withColumn("line_text", lit(""))
    )
    assert (
        before
        != collect_sorted_rows(table.read())
        == [row for row in before if row[0] != "ad/day 1.txt"]
    )


def test_profiles_handle_crashes_repeated_loads_and_late_documents(
    spark, folder, awkward_tables, monkeypatch
):
    index_docs = read_table(spark, awkward_tables, "index_docs")
    profiles = UserProfiles(folder)
    recent_docs = index_docs.where(col("ts") > epoch_ms("2025-03-10"))
    crash_once(monkeypatch, KeyedTable, "upsert", on_call=1, after=False)
    with pytest.raises(Crash):
        profiles.load(recent_docs, 1)
    for batch_df, load_no in [(index_docs, 2), (index_docs, 2), (recent_docs, 1)]:
        profiles.load(batch_df, load_no)
    assert_matches_definition(
        profiles.read(), "user_attribution_upsert", awkward_tables
    )


def test_deduplication_accounts_for_every_id_and_is_idempotent(
    spark, folder, awkward_tables
):
    index_docs = read_table(spark, awkward_tables, "index_docs")
    result = deduplicate(index_docs, folder)
    assert collect_sorted_rows(
        result.survivors.select("doc_id").union(result.removed_ids)
    ) == collect_sorted_rows(index_docs.select("doc_id"))
    assert (
        not result.removed_ids.isEmpty()
        and deduplicate(result.survivors, folder).removed_ids.isEmpty()
    )


def test_rollover_is_idempotent(spark, tmp_path, folder, awkward_tables):
    index_docs = read_table(spark, awkward_tables, "index_docs")
    roll_over(index_docs, folder)
    assert collect_sorted_rows(
        roll_over(index_docs, folder).select(index_docs.columns)
    ) == collect_sorted_rows(index_docs)
    assert spark.read.parquet(f"{tmp_path}/current").count() == index_docs.count()
    assert list(tmp_path.glob("*/tier=archive/index_name=attributions_2025_01"))
    assert list(tmp_path.glob("*/tier=live/index_name=attributions_2025_02"))


def test_audience_export_overwrites_previous_export(
    spark, tmp_path, folder, awkward_tables
):
    index_docs, creatives = (
        read_table(spark, awkward_tables, name) for name in ("index_docs", "creatives")
    )
    export_audience(index_docs, creatives, folder)
    gb_audience = export_audience(index_docs.where("country = 'GB'"), creatives, folder)
    assert collect_sorted_rows(gb_audience.select("country").distinct()) == [("GB",)]
    assert [path.name for path in tmp_path.glob("current/country=*")] == ["country=GB"]
    assert {
        spark.read.parquet(path).count()
        for path in (folder.path, f"{tmp_path}/current")
    } == {gb_audience.count()}


def test_cutover_time_affects_only_phase_column(spark, awkward_tables):
    early_cutover = backfill_live_handover(
        spark, awkward_tables, switch="2025-03-07 15:00"
    )
    assert_matches_definition(
        early_cutover.drop("phase"), "stream_match_in_arrival_order", awkward_tables
    )
    assert collect_sorted_rows(early_cutover.select("phase").distinct()) == [
        ("backfill",),
        ("bridged",),
        ("live",),
    ]
