"""Sequential reference implementation of the pairing rules, used to verify the distributed implementations."""

import random
from itertools import groupby, product
from typing import NamedTuple

from touchline.functions.clock import MINUTE_MS, epoch_ms
from touchline.operators.pairing import PairingRule
from touchline.operators.sides import LEFT, RIGHT

EVENT_SCHEMA = "device_id string, ts bigint, side int, row_id bigint, arrived_ms bigint"
START_MS = epoch_ms("2025-03-03")


class Event(NamedTuple):
    device_id: str
    ts: int
    side: int
    row_id: int
    arrived_ms: int


def reference_pairs(events: list[Event], rule: PairingRule) -> list[tuple]:
    """Return (device ID, left row ID, right row ID) for every matched pair."""
    pairs = []
    sorted_events = sorted(
        events,
        key=lambda event: (
            event.device_id,
            getattr(event, rule.clock),
            event.side,
            event.row_id,
        ),
    )
    for device_id, device_events in groupby(
        sorted_events, key=lambda event: event.device_id
    ):
        pending, timers = None, []
        for event in device_events:
            now = getattr(event, rule.clock)
            if any(timer < now for timer in timers):
                pending, timers = None, [timer for timer in timers if timer >= now]
            if pending and pending.side != event.side:
                left, right = sorted([pending, event], key=lambda e: e.side)
                pairs.append((device_id, left.row_id, right.row_id))
                pending = None
            else:
                pending = event
                if rule.wait is not None:
                    timers = [*(timers if rule.shared_timers else []), now + rule.wait]
    return sorted(pairs)


def parse_events(device_id: str, spec: str) -> list[Event]:
    """Parse a spec such as ``C@0 R@5`` (click at minute 0, registration at minute 5). Row IDs start at 1."""
    events = []
    for row_id, token in enumerate(spec.split(), 1):
        event_type, minute = token.split("@")
        ts = START_MS + int(minute) * MINUTE_MS
        events.append(
            Event(device_id, ts, LEFT if event_type == "C" else RIGHT, row_id, ts)
        )
    return events


def all_short_sequences(length: int) -> list[Event]:
    """Generate one device per combination of sides and gaps (zero, below, at or above the expiry window)."""
    events = []
    for event_types, gaps in product(
        product("CR", repeat=length), product((0, 12, 20, 21), repeat=length - 1)
    ):
        spec = " ".join(
            f"{event_type}@{sum(gaps[:position])}"
            for position, event_type in enumerate(event_types)
        )
        events += parse_events(spec, spec)
    return events


def generate_skewed_events(seed: int) -> list[Event]:
    """Generate events for three hot devices (random, alternating sides, single timestamp) and many low-volume ones."""
    rng = random.Random(seed)
    specs = [("random", rng.randrange(300) * 4, rng.randrange(2)) for _ in range(300)]
    specs += [("alternating", 7 * position, position % 2) for position in range(201)]
    specs += [("one instant", 600, rng.randrange(2)) for _ in range(200)]
    specs += [
        (f"quiet {rng.randrange(30)}", rng.randrange(30) * 10, rng.randrange(2))
        for _ in range(200)
    ]
    events = []
    for row_id, (device_id, minute, side) in enumerate(specs):
        ts = START_MS + minute * MINUTE_MS
        events.append(
            Event(
                device_id,
                ts,
                side,
                row_id,
                ts + rng.choice([-60, 0, 0, 3, 60]) * MINUTE_MS,
            )
        )
    return events
