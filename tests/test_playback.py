"""Tests for partition sizing during playback."""

from touchline.streaming import playback as playback_module
from touchline.streaming.event_time import EventTimeStream
from touchline.streaming.playback import Playback
from tests.support.awkward import write_tables
from tests.support.model import START_MS


def test_state_partitions_scale_with_input_while_handler_partitions_stay_fixed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(playback_module, "_HELD_ROWS_PER_TASK", 50, raising=False)
    cores = spark.sparkContext.defaultParallelism
    steps = []
    clicks = [
        (n, "ad", f"d{n}", "US", START_MS + n, START_MS + n) for n in range(200 * cores)
    ]
    playback = Playback.of_typed(spark, write_tables(tmp_path, ad_touches=clicks))

    def record_step(step):
        steps.append(
            (
                step.ready.count(),
                step.ready.sparkSession.conf.get("spark.sql.shuffle.partitions"),
            )
        )

    playback.run_to_end(
        EventTimeStream(playback.feeds(), playback.job, record_step, playback.layout)
    )
    assert (
        sum(
            name.isdigit() for name in (playback.job.checkpoint / "state" / "0").names()
        )
        == 2 * cores
    )
    assert steps == [(len(clicks), str(cores))]
