"""Batch backfill with a cutover to streaming. Pending events seed the stream so that no pair is lost at the cutover."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least
from pyspark.sql.streaming import StreamingQuery

from touchline.credit import BY_ARRIVAL, ATTRIBUTION_SCHEMA, credits
from touchline.functions.clock import epoch_ms
from touchline.functions.frames import first_matching_label
from touchline.operators.pairing import is_waiting, pairs, pair_events, waiting
from touchline.sources.events import EVENT_SCHEMA, read_events
from touchline.sources.tables import TYPED_TABLES, read_table
from touchline.sources.topics import read_folder_stream
from touchline.storage.scratch import materialize, scratch_scope
from touchline.storage.tables import BatchTable
from touchline.streaming.arrival_pairing import pair_on_arrival
from touchline.streaming.job import StreamJob, make_idempotent_batch_writer
from touchline.streaming.layout import StateLayout
from touchline.streaming.playback import Playback

# Streaming batch IDs start at 0, so this cannot collide with them.
_BACKFILL_BATCH = -1


@dataclass(frozen=True)
class Handover:
    """Pairs events in arrival order into one table, using batch before ``switch_ms`` and streaming from then on."""

    job: StreamJob
    switch_ms: int

    @property
    def attributions(self) -> BatchTable:
        return BatchTable(
            self.job.folder / "attributions", f"{ATTRIBUTION_SCHEMA}, phase string"
        )

    @property
    def left_waiting(self) -> BatchTable:
        return BatchTable(self.job.folder / "left_waiting", EVENT_SCHEMA)

    def backfill(self, events: DataFrame) -> None:
        """Pair the events that arrived before the cutover, and write the pairs and the events still pending."""
        self._pin_switch()
        history = events.where(col("arrived_ms") < self.switch_ms)
        # Most devices have a pending event, so caching these rows would use memory that the sort needs.
        with scratch_scope():
            paired_or_pending = materialize(
                pair_events(history, BY_ARRIVAL).where(col("closes") | is_waiting())
            )
            self.attributions.write(
                self._with_phase(pairs(paired_or_pending, BY_ARRIVAL)), _BACKFILL_BATCH
            )
            self.left_waiting.write(
                waiting(paired_or_pending, BY_ARRIVAL), _BACKFILL_BATCH
            )

    def start_live(
        self, events: DataFrame, layout: StateLayout = StateLayout()
    ) -> StreamingQuery:
        """Start the streaming query. Pending events are processed in its first micro-batch, before later arrivals."""
        self._pin_switch()
        if not self.left_waiting.numbers():
            raise RuntimeError("the backfill must finish before the stream starts")
        pending = read_folder_stream(
            self.job.spark,
            self.left_waiting.batch_folder(_BACKFILL_BATCH).path,
            EVENT_SCHEMA,
        )
        live_events = events.where(col("arrived_ms") >= self.switch_ms).to(
            pending.schema
        )
        paired = self._with_phase(
            pair_on_arrival(live_events, BY_ARRIVAL, self.job, layout, pending)
        )
        table = self.attributions
        return self.job.start(
            paired.writeStream.foreachBatch(
                make_idempotent_batch_writer(table.has, table.write)
            )
        )

    def _pin_switch(self) -> None:
        if self.job.pinned("switch_ms", lambda: self.switch_ms) != self.switch_ms:
            raise ValueError("this folder was backfilled up to a different time")

    def _with_phase(self, paired: DataFrame) -> DataFrame:
        arrivals = ("left_arrived_ms", "right_arrived_ms")
        phases = {
            "backfill": greatest(*arrivals) < self.switch_ms,
            "live": least(*arrivals) >= self.switch_ms,
        }
        return credits(paired, first_matching_label(phases, "bridged").alias("phase"))


def backfill_live_handover(
    spark: SparkSession, sf_dir: str, switch: str = "2025-03-24"
) -> DataFrame:
    """Return all arrival-order pairs with their phase: ``backfill``, ``live`` or ``bridged`` (spans the cutover)."""
    switch_ms = epoch_ms(switch)
    arrival = col("arrived_ms")
    live_feeds = {
        name: read_table(spark, sf_dir, name).where(arrival >= switch_ms)
        for name in TYPED_TABLES.values()
    }
    playback = Playback(spark, live_feeds, arrival, keeps_all_keys=True)
    handover = Handover(playback.job, switch_ms)
    handover.backfill(read_events(spark, sf_dir))
    layout = playback.layout.with_room_for(handover.left_waiting.read().count())
    playback.run(lambda: handover.start_live(playback.events(), layout))
    return handover.attributions.read()
