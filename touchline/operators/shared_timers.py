"""Event pairing in which timers are never cancelled and any timer for a key discards its pending event.

No state survives a gap longer than the timeout, so such gaps split a key's events into *sessions*. Timers cannot affect
a session of one or two events, so window functions are sufficient there. In a longer session, whether an event becomes
pending and sets a timer depends on earlier timers. Window functions cannot express that, so only those sessions are
processed by a Python state machine.

A hot key's slices are evaluated speculatively in parallel, in a fixed number of passes. Each slice is run with and
without a pending event, then rerun from the resulting exit states of the previous slice. State rarely depends on old
events, so the actual entry state is usually among those evaluated and its result can be looked up. Otherwise, one task
processes the affected slices sequentially. It iterates over distinct timestamps, so its work is bounded by the number
of clock ticks.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    element_at,
    greatest,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.functions.clock import MAX_EPOCH_MS, saturating_add
from touchline.functions.frames import holds
from touchline.operators.sides import LEFT, RIGHT, SIDE, TIMER, on_side
from touchline.operators.timeline import SLICE, WindowFrames, Lead, Lag, Timeline
from touchline.storage.scratch import materialize

_NO_EVENT = -1

# A state is the side of the pending event, followed by the deadlines of the active timers.
_EMPTY_STATE = [_NO_EVENT]


class _TimerStateMachine:
    """Process one key's events in order.

    State is bounded because active timers have distinct deadlines within one timeout interval.
    """

    def __init__(self, wait: int, state: Sequence[int] = _EMPTY_STATE):
        self._wait = wait
        self._waiting = state[0]
        self._timers = deque(state[1:])

    @property
    def state(self) -> list[int]:
        return [self._waiting, *self._timers]

    def closes(self, event_time: int, side: int) -> bool:
        timers = self._timers
        while timers and timers[0] < event_time:
            timers.popleft()
            self._waiting = _NO_EVENT
        closes_pair = side != TIMER and self._waiting not in (_NO_EVENT, side)
        self._waiting = _NO_EVENT if closes_pair or side == TIMER else side
        deadline = min(event_time + self._wait, MAX_EPOCH_MS)
        if self._waiting != _NO_EVENT and (not timers or timers[-1] != deadline):
            timers.append(deadline)
        return closes_pair

    def through(self, slice_row: dict) -> list[bool]:
        """Process a slice and return whether the first event of each (timestamp, side) closes a pair.

        Further events with the same timestamp and side can only become pending.
        """
        flags = []
        for event_time, side, has_multiple in zip(
            slice_row["times"], slice_row["sides"], slice_row["several"]
        ):
            flags.append(self.closes(event_time, side))
            if has_multiple:
                self.closes(event_time, side)
        return flags


def pair_with_shared_timers(
    timeline: Timeline,
    time_col: str,
    wait: int,
    before: Mapping[str, Lag],
    after: Mapping[str, Lead],
) -> DataFrame:
    """Annotate events with ``closes``, the lag columns in ``before`` and the lead columns in ``after``.

    ``TIMER`` rows represent timers that are already active. The lag and lead columns skip them.
    """
    annotated = _pair_unsliced_keys(
        timeline.where(~timeline.is_hot), time_col, wait, before, after
    )
    if timeline.cuts is None:
        return annotated
    hot_timeline = timeline.with_rows(
        materialize(_pair_sliced_keys(timeline.where(timeline.is_hot), time_col, wait))
    )
    return annotated.unionByName(
        hot_timeline.where(~on_side(TIMER)).scan(**before, **after).rows
    )


def build_timer_rows(
    annotated: DataFrame, key: str, time_col: str, wait: int
) -> DataFrame:
    """Return one ``TIMER`` row for each annotated event that became pending."""
    pending_events = annotated.where(~col("closes") & ~on_side(TIMER))
    return pending_events.select(
        key, saturating_add(time_col, wait).alias(time_col), lit(TIMER).alias(SIDE)
    )


def _pair_unsliced_keys(
    timeline: Timeline,
    time_col: str,
    wait: int,
    before: Mapping[str, Lag],
    after: Mapping[str, Lead],
) -> DataFrame:
    """Pair events for keys that fit in a single task.

    Spark loses track of the sort order after ``mapInArrow``, so lag and lead columns are computed first. Active timers
    are sorted ahead of their key's events to keep the events contiguous, then fired in order by the state machine.
    """

    def process_long_sessions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        machine = _TimerStateMachine(wait)
        active_timers = deque()
        for batch in batches:
            closes, indices = np.array(batch["closes"]), np.flatnonzero(
                batch["_walked"]
            )
            columns = (
                np.asarray(batch[name])[indices].tolist()
                for name in ("_continues", time_col, SIDE)
            )
            for i, continues_session, event_time, side in zip(indices, *columns):
                if not continues_session:
                    machine = _TimerStateMachine(wait)
                    active_timers = deque()
                if side == TIMER:
                    active_timers.append(event_time)
                    continue
                while active_timers and active_timers[0] < event_time:
                    machine.closes(active_timers.popleft(), TIMER)
                closes[i] = machine.closes(event_time, side)
            yield batch.drop_columns(["closes", "_walked", "_continues"]).append_column(
                "closes", pa.array(closes)
            )

    with_deadlines = timeline.rows.withColumn(
        "_fires_at", when(on_side(TIMER), col(time_col))
    )
    frames = WindowFrames(timeline.keys, [asc_nulls_last("_fires_at"), *timeline.order])
    timers_first = Timeline(with_deadlines, timeline.keys, frames.order, cuts=None)
    times = [
        lag(time_col, offset).over(frames.ordered) if offset else col(time_col)
        for offset in (2, 1, 0, -1, -2)
    ]
    # A session stays open until all active timers have fired.
    last_deadline = F.max("_fires_at").over(frames.whole)
    same_session = [
        holds((try_subtract(next_ts, ts) <= wait) | (ts <= last_deadline))
        for ts, next_ts in pairwise(times)
    ]
    previous_side = lag(SIDE).over(frames.ordered)
    flag_columns = {
        "_continues": same_session[1],
        "_walked": greatest(
            *(first & second for first, second in pairwise(same_session))
        ),
        "closes": same_session[1] & (previous_side + col(SIDE) == LEFT + RIGHT),
    }
    masked_lags = {name: when(previous_side != TIMER, col(name)) for name in before}
    scanned = timers_first.scan(**before, **after).rows.withColumns(
        flag_columns | masked_lags
    )
    sorted_df = scanned.sortWithinPartitions(*timeline.keys, *frames.order).drop(
        "_fires_at"
    )
    annotated = sorted_df.mapInArrow(
        process_long_sessions,
        sorted_df.drop(*flag_columns).schema[:].add("closes", "boolean"),
    )
    return annotated.where(~on_side(TIMER)).select(
        *timeline.rows.columns, "closes", *before, *after
    )


def _pair_sliced_keys(timeline: Timeline, time_col: str, wait: int) -> DataFrame:
    def compute_exit_state(slice_row: dict, entry_state: list[int]) -> list[int]:
        machine = _TimerStateMachine(wait, entry_state)
        machine.through(slice_row)
        return machine.state

    def predict_entry_states(slices: Iterable[dict]) -> Iterator[dict]:
        for row in slices:
            pending_state = [RIGHT if row["sides"][0] == LEFT else LEFT]
            yield row | {
                SLICE: row[SLICE] + 1,
                "entries": [
                    compute_exit_state(row, s) for s in (_EMPTY_STATE, pending_state)
                ],
            }

    def evaluate_candidates(slices: Iterable[dict]) -> Iterator[dict]:
        for row in slices:
            entry_states = row["entries"] or [_EMPTY_STATE]
            yield row | {
                "entries": entry_states,
                "exits": [compute_exit_state(row, state) for state in entry_states],
            }

    def resolve_entry_states(slices: Iterable[dict]) -> Iterator[dict]:
        key, state = None, _EMPTY_STATE
        for row in slices:
            key, entry_state, candidates = (
                row["key"],
                state if row["key"] == key else _EMPTY_STATE,
                row["entries"],
            )
            state = (
                row["exits"][candidates.index(entry_state)]
                if entry_state in candidates
                else compute_exit_state(row, entry_state)
            )
            yield row | {
                "entry": [
                    entry_state[0],
                    *(timer for timer in entry_state[1:] if timer < row["end"]),
                ]
            }

    def flag_closing_events(slices: Iterable[dict]) -> Iterator[dict]:
        return (
            row | {"flags": _TimerStateMachine(wait, row["entry"]).through(row)}
            for row in slices
        )

    events = timeline.sliced.withColumns(
        {"_key": struct(*timeline.keys), "_position": struct(*timeline.order)}
    )
    packed = _pack_instants(events, time_col)
    slice_keys = ["key", SLICE]
    frames = WindowFrames(["key"], [SLICE])
    instants = packed.drop("positions")
    predicted = _map_slices(
        instants, predict_entry_states, "entries array<array<long>>"
    )
    predicted = predicted.withColumn("entries", array_distinct("entries"))
    evaluated = _map_slices(
        instants.join(predicted, slice_keys, "left").withColumn(
            "end", element_at("times", -1)
        ),
        evaluate_candidates,
        "end long, entries array<array<long>>, exits array<array<long>>",
    )
    may_miss = holds(
        size(array_except(lag("exits").over(frames.ordered), "entries")) > 0
    )
    may_need_replay = bool_or("may_miss").over(frames.behind(inclusive=True))
    evaluated = materialize(
        evaluated.withColumn("may_miss", may_miss).withColumn(
            "in_doubt", may_need_replay
        )
    )

    replay_input = evaluated.join(
        instants.join(evaluated.where("in_doubt"), slice_keys, "semi"),
        slice_keys,
        "left",
    )
    resolved = _map_slices(
        replay_input.repartition("key").sortWithinPartitions(slice_keys),
        resolve_entry_states,
        "entry array<long>",
    )
    flagged = _map_slices(
        instants.join(resolved, slice_keys), flag_closing_events, "flags array<boolean>"
    ).join(packed, slice_keys)
    event_flags = flagged.select("key", inline(arrays_zip("positions", "flags"))).toDF(
        "_key", "_position", "closes"
    )
    annotated = events.join(event_flags.where("closes"), ["_key", "_position"], "left")
    return annotated.drop("_key", "_position").fillna(False, ["closes"])


def _pack_instants(events: DataFrame, time_col: str) -> DataFrame:
    """Aggregate events into one row per slice, with one array element per distinct (timestamp, side).

    Each (timestamp, side) is assigned to the slice that contains its first event.
    """
    instants = events.groupBy(col("_key").alias("key"), time_col, SIDE).agg(
        F.min("_position").alias("position"),
        F.min(SLICE).alias(SLICE),
        (count("*") > 1).alias("several"),
    )
    sorted_instants = sort_array(
        collect_list(struct("position", time_col, SIDE, "several"))
    )
    array_fields = {
        "positions": "position",
        "times": time_col,
        "sides": SIDE,
        "several": "several",
    }
    packed = instants.groupBy("key", SLICE).agg(
        *(sorted_instants[field].alias(name) for name, field in array_fields.items())
    )
    return materialize(packed)


def _map_slices(
    slices: DataFrame, transform: Callable[[Iterable[dict]], Iterable[dict]], added: str
) -> DataFrame:
    """Stream each partition's slices through ``transform``, one at a time.

    The output contains the key, the slice index and the columns in the DDL string ``added``.
    """
    schema = StructType(
        [*slices.select("key", SLICE).schema, *StructType.fromDDL(added)]
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = transform(
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return (
            pa.RecordBatch.from_pylist([result], arrow_schema) for result in results
        )

    return slices.mapInArrow(transform_partition, schema)
