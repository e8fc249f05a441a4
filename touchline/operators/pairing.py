"""One-to-one pairing of left and right events per key.

Each key has at most one pending event. An event from the opposite side pairs with it and consumes it; an event from the
same side replaces it. Equi, interval and as-of joins cannot express this, since they can all match an event twice.

No iteration is needed. A key's events are split into *runs* in which the sides alternate and no gap exceeds the
timeout. There is no event to pair with at the start of a run, so its first event waits, its second pairs, its third
waits, and so on. An event therefore closes a pair exactly when its side differs from that of its run's first event.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from touchline.functions.clock import saturating_add
from touchline.operators.shared_timers import pair_with_shared_timers
from touchline.operators.sides import LEFT, SIDE, on_side
from touchline.operators.timeline import Lead, Lag, RunStart, Timeline


@dataclass(frozen=True)
class PairingRule:
    """Configuration for pairing events.

    Attributes:
        key: The join key column.
        clock: The integer event-time column.
        ties: Tie-breaker columns for events with equal clock and side. They must uniquely identify such events.
        wait: The inclusive timeout for a pending event, in the clock's unit. ``None`` means no timeout.
        shared_timers: If set, a pending event is also discarded when the timer of any earlier event with the same key
            fires, even if that event has since been paired or replaced.
    """

    key: str
    clock: str
    ties: Sequence[str]
    wait: int | None = None
    shared_timers: bool = False

    def __post_init__(self):
        if self.wait is not None and self.wait < 0:
            raise ValueError("the wait cannot be negative")
        if self.shared_timers and self.wait is None:
            raise ValueError("shared timers need a wait")

    @property
    def order(self) -> list[str]:
        return [self.clock, SIDE, *self.ties]


def first_side_of_run(time_col: str, wait: int | None) -> RunStart:
    """Return the side of the first event in each event's run. Events from the opposite side close a pair."""
    return run_start(SIDE, time_col, wait)


def run_start(value: Column | str, time_col: str, wait: int | None) -> RunStart:
    """Return ``value`` from the first event in each event's run."""

    def continues_run(previous: Mapping, current: Mapping) -> Column:
        alternates = previous[SIDE] != current[SIDE]
        return (
            alternates
            if wait is None
            else alternates
            & (previous[time_col] >= saturating_add(current[time_col], -wait))
        )

    return RunStart(value, (SIDE, time_col), continues_run)


def pair_events(
    events: DataFrame, rule: PairingRule, look_ahead: Sequence[str] = ()
) -> DataFrame:
    """Annotate interleaved left and right events with their pairing results.

    Adds ``closes`` (whether the event pairs with the previous one), ``previous_x`` for every non-key column ``x``, and
    ``next_x`` for the ordering columns and those in ``look_ahead``. Catalyst prunes unused columns down to the scan.
    """
    timeline = Timeline.of(events, [rule.key], rule.order)
    lags = {
        f"previous_{name}": Lag(name) for name in events.columns if name != rule.key
    }
    leads = {f"next_{name}": Lead(name) for name in (*rule.order, *look_ahead)}
    if rule.shared_timers:
        return pair_with_shared_timers(timeline, rule.clock, rule.wait, lags, leads)
    runs = timeline.scan(
        **lags, **leads, first_side=first_side_of_run(rule.clock, rule.wait)
    ).rows
    return runs.withColumn("closes", col(SIDE) != col("first_side")).drop("first_side")


def event_columns(annotated: DataFrame, rule: PairingRule) -> list[str]:
    """Return the original event columns, excluding those added by :func:`pair_events`."""
    columns = annotated.columns
    return [
        name for name in columns if name == rule.key or f"previous_{name}" in columns
    ]


def pairs(annotated: DataFrame, rule: PairingRule) -> DataFrame:
    """Return one row per pair: the key, plus ``left_x`` and ``right_x`` for every other event column ``x``."""
    is_left = on_side(LEFT)
    columns = []
    for name in event_columns(annotated, rule):
        if name != rule.key:
            current = col(name)
            previous = col(f"previous_{name}")
            columns.append(
                when(is_left, current).otherwise(previous).alias(f"left_{name}")
            )
            columns.append(
                when(is_left, previous).otherwise(current).alias(f"right_{name}")
            )
    return annotated.where("closes").select(rule.key, *columns)


def is_waiting() -> Column:
    """Return whether an annotated event is unpaired and the last for its key. The caller must check for expiry."""
    return ~col("closes") & col(f"next_{SIDE}").isNull()


def waiting(annotated: DataFrame, rule: PairingRule) -> DataFrame:
    """Return the pending events with their original columns."""
    return annotated.where(is_waiting()).select(event_columns(annotated, rule))


def has_next_within_wait(rule: PairingRule) -> Column:
    """Return whether an annotated event is followed by another with the same key within the timeout."""
    next_time = col(f"next_{rule.clock}")
    if rule.wait is None:
        return next_time.isNotNull()
    return next_time.isNotNull() & (next_time <= saturating_add(rule.clock, rule.wait))


def opens_pair(rule: PairingRule) -> Column:
    """Return whether an annotated event pairs with the next event."""
    if rule.shared_timers:
        raise ValueError("under shared timers only the closing event knows of its pair")
    return (
        ~col("closes") & has_next_within_wait(rule) & (col(f"next_{SIDE}") != col(SIDE))
    )


def partner_value(column: str, rule: PairingRule) -> Column:
    """Return ``column`` from the other event in the pair, or null if unpaired. ``column`` must be in ``look_ahead``."""
    return when(col("closes"), col(f"previous_{column}")).when(
        opens_pair(rule), col(f"next_{column}")
    )
