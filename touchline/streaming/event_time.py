"""Process a stream in event-time order using the batch operators.

An event is used only if its event time is within a tolerance of its arrival time. Once every feed has been read up to
a given arrival time, no usable event older than that time minus the tolerance can still arrive. This bound, the
``frontier``, is Spark's watermark, and events are buffered in the state store until it passes them. Each micro-batch
passes the events it releases to a handler.

Keying state by device would send all of a hot device's events to a single task. The handler works on DataFrames instead
and can split hot keys like any batch job. Rows still pending at the watermark are carried over in a small state table.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.clock import (
    MAX_EPOCH_MS,
    MIN_EPOCH_MS,
    saturating_add,
    classify_timeliness,
)
from touchline.functions.frames import union_by_name
from touchline.operators.pairing import PairingRule, pair_events, waiting
from touchline.operators.shared_timers import build_timer_rows
from touchline.operators.sides import TIMER, on_side
from touchline.rules import CLOCK_TOLERANCE_MS
from touchline.session import settings
from touchline.sources.topics import read_folder_stream
from touchline.storage.files import Folder, Schema
from touchline.storage.scratch import cached, scratch_scope
from touchline.storage.tables import BATCH, BatchTable, list_batch_numbers
from touchline.streaming.hold_back import END_OF_STREAM_MS, TICK, buffer_until_watermark
from touchline.streaming.job import StreamJob, make_idempotent_batch_writer
from touchline.streaming.layout import StateLayout

_ROWS_PER_HANDLER_TASK = 1_000_000


@dataclass(frozen=True)
class EventTimeStep:
    """The events and state for one advance of the watermark.

    Attributes:
        number: The micro-batch id. After a failure, the step is retried with the same id and input.
        ready: All events from the previous watermark (inclusive) to ``frontier`` (exclusive).
    """

    number: int
    ready: DataFrame
    frontier: int
    _before: Folder
    _after: Folder

    def passed(self, timestamp_ms: Column) -> Column:
        """Return whether the watermark has passed ``timestamp_ms``, so no event at or before it can still arrive."""
        return (
            lit(True) if self.frontier == MAX_EPOCH_MS else timestamp_ms < self.frontier
        )

    def recall(self, name: str, schema: Schema) -> DataFrame:
        """Load the state that the previous step saved under ``name``."""
        return (self._before / name).read(schema)

    def remember(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next step. State that is not saved again is dropped."""
        df.write.parquet((self._after / name).path)


def untimely_reason(
    arrived_ms: Column | str = "arrived_ms", tolerance_ms: int = CLOCK_TOLERANCE_MS
) -> Column:
    """Return ``untimed``, ``late`` or ``ahead`` for an event that event-time jobs cannot use, otherwise null."""
    return nullif(classify_timeliness("ts", arrived_ms, tolerance_ms), lit("timely"))


class EventTimeStream:
    """Runs ``handler`` on the events of the input streams in consecutive event-time intervals.

    Each of ``feeds`` needs ``ts`` and ``arrived_ms`` and must be in arrival order, to within ``slack_ms``. The watermark
    follows the slowest feed, or the fastest if ``spark.sql.streaming.multipleWatermarkPolicy`` is ``max``. Nothing is
    dropped: rows with a non-null ``reason``, events with a missing or out-of-tolerance timestamp, and events that arrive
    behind the watermark (``overtaken``) go to the dead-letter table :attr:`set_aside`.
    """

    def __init__(
        self,
        feeds: Sequence[DataFrame],
        job: StreamJob,
        handler: Callable[[EventTimeStep], None],
        layout: StateLayout = StateLayout(),
        tolerance_ms: int = CLOCK_TOLERANCE_MS,
        slack_ms: int = 0,
    ):
        self._job, self._handle = job, handler
        self._end = (job.folder / "end").create()
        self._unfinished = job.folder / "unfinished"
        self._last_written: Folder | None = None
        end_marker = read_folder_stream(
            job.spark, self._end.path, "ts bigint"
        ).withColumn("reason", lit(TICK))
        reason = coalesce("reason", untimely_reason(tolerance_ms=tolerance_ms))
        validated_feeds = [
            union_by_name([feed, end_marker]).withColumn("reason", reason)
            for feed in feeds
        ]
        self._released = buffer_until_watermark(
            validated_feeds, tolerance_ms + slack_ms, layout
        )
        self.set_aside = BatchTable(
            job.folder / "set_aside", self._released.drop("frontier").schema
        )

    def start(self, release_when_idle: bool = True) -> StreamingQuery:
        """Start or resume the query. Events a batch makes ready are emitted in the next, which by default needs no data."""
        if (self._end / "tick").exists():
            raise RuntimeError("this stream was finished and cannot take more events")
        return self._start(self._job, release_when_idle)

    def finish(self) -> StreamingQuery:
        """Restart the stopped stream a final time to read one more micro-batch and flush all buffered events."""
        if not (self._end / "tick").exists():
            with self._end.publishing("tick") as staging:
                end_marker = self._job.spark.range(
                    END_OF_STREAM_MS, END_OF_STREAM_MS + 1, numPartitions=1
                ).toDF("ts")
                end_marker.write.parquet(staging.path, "append")
        return self._start(replace(self._job, every=None), release_when_idle=True)

    def _start(self, job: StreamJob, release_when_idle: bool) -> StreamingQuery:
        write_batch = make_idempotent_batch_writer(
            lambda batch_id: self._left_by(batch_id).exists(), self._take_batch
        )
        return job.start(
            self._released.writeStream.foreachBatch(write_batch), release_when_idle
        )

    def _left_by(self, batch_id: int) -> Folder:
        return self._unfinished / f"{BATCH}={batch_id}"

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_dead_letter = col("reason") != TICK
        with cached(batch_df), scratch_scope():
            frontier, dead_letter_count, row_count = batch_df.agg(
                F.max("frontier"), count_if(is_dead_letter), count("*")
            ).first()
            if dead_letter_count:
                self.set_aside.write(batch_df.where(is_dead_letter), batch_id)
            if frontier not in (None, MIN_EPOCH_MS):
                # The handler's shuffles can spill, so they do not need as many partitions as the state store.
                num_partitions = max(
                    self._job.spark.sparkContext.defaultParallelism,
                    row_count // _ROWS_PER_HANDLER_TASK,
                )
                with settings(
                    batch_df.sparkSession,
                    {"spark.sql.shuffle.partitions": str(num_partitions)},
                ):
                    self._advance(
                        batch_id,
                        batch_df.where(col("reason").isNull()).drop(
                            "reason", "frontier"
                        ),
                        frontier,
                    )

    def _advance(self, batch_id: int, ready_events: DataFrame, frontier: int) -> None:
        previous_state = self._left_by(
            max(list_batch_numbers(self._unfinished), default=-1)
        )
        next_state = self._unfinished.draft()
        self._handle(
            EventTimeStep(batch_id, ready_events, frontier, previous_state, next_state)
        )
        if not next_state.names() and not previous_state.exists():
            next_state.discard()
            return
        next_state.rename(self._left_by(batch_id))
        if previous_state == self._last_written:
            previous_state.discard()
        self._last_written = self._left_by(batch_id)


@contextmanager
def settle_step(
    step: EventTimeStep, rule: PairingRule, wanted: Column | None = None
) -> Iterator[DataFrame]:
    """Run pairing over a step's events and the pending ones, then save those that can still pair as state.

    Yields the results that match ``wanted``, by default the events that complete a pair. A pending event is reprocessed
    in each step until it is paired, is replaced or expires.
    """
    if rule.wait is None:
        raise ValueError(
            "without a wait nothing could be forgotten; pair on arrival instead"
        )
    wanted = col("closes") if wanted is None else wanted
    # Retain a timer for one wait period after it fires, which is as long as the event it discarded stays in state.
    within_retention = ~step.passed(saturating_add(rule.clock, 2 * rule.wait))
    previous_state = step.recall("waiting", step.ready.schema)
    with cached(
        pair_events(step.ready.unionByName(previous_state), rule).where(
            wanted | within_retention
        )
    ) as results:
        yield results.where(wanted)
        pending = waiting(results, rule)
        if rule.shared_timers:
            timers = union_by_name(
                [
                    previous_state.where(on_side(TIMER)),
                    build_timer_rows(results, rule.key, rule.clock, rule.wait),
                ]
            )
            pending = union_by_name([pending, timers.distinct()])
        step.remember(
            "waiting",
            pending.where(~step.passed(saturating_add(rule.clock, rule.wait))).select(
                previous_state.columns
            ),
        )
