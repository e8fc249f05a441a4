"""Tests for sessionization across multiple event-time steps."""

from touchline.functions.clock import MAX_EPOCH_MS
from touchline.operators.sides import RIGHT, SIDE
from touchline.plans.live.sessions import Sessions
from touchline.streaming.event_time import EventTimeStep
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import create_dataframe

EVENT_SCHEMA = f"device_id string, user_id bigint, ts bigint, row_id bigint, {SIDE} int"
STEPS, STEP_MS, GAP_MS = 5, 100, 150


def test_user_state_is_evicted_for_closed_sessions_and_retained_for_open_sessions(
    spark, folder, tmp_path
):
    def create_step(
        number: int, events: list[tuple], watermark: int, attempt: str = ""
    ) -> EventTimeStep:
        ready_df = create_dataframe(
            spark,
            [(*event, row_id, RIGHT) for row_id, event in enumerate(events)],
            EVENT_SCHEMA,
        )
        return EventTimeStep(
            number,
            ready_df,
            watermark,
            folder / f"left{number - 1}",
            folder / f"left{number}{attempt}",
        )

    def create_activity_step(number: int, attempt: str = "") -> EventTimeStep:
        now = number * STEP_MS
        events = [
            ("endless", 1 + number // 2, now),
            (f"brief{number}", 100, now),
            (f"brief{number}", 101, now + 1),
        ]
        return create_step(number, events, now + STEP_MS, attempt)

    sessions = Sessions(folder, GAP_MS)
    for number in range(STEPS):
        sessions.advance(create_activity_step(number))
    assert {row.device_id for row in sessions.users.read().collect()} == {
        "endless",
        f"brief{STEPS - 1}",
    }
    assert len(list((tmp_path / "open_session_users").rglob("batch=*"))) < STEPS

    resumed = Sessions(folder, GAP_MS)
    resumed.advance(create_activity_step(STEPS - 1, attempt="again"))
    resumed.advance(create_step(STEPS, [], MAX_EPOCH_MS))
    short_sessions = [
        (f"brief{number}", number * STEP_MS, number * STEP_MS + 1, 0, 2, 2)
        for number in range(STEPS)
    ]
    assert_same_rows(
        collect_sorted_rows(resumed.closed.read()),
        [*short_sessions, ("endless", 0, 400, 0, 5, 3)],
    )
