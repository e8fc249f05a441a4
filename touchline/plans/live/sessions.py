"""Streaming sessionization of each device's clicks and registrations.

A placeholder device is never idle, so its single session spans the whole stream and has an unbounded number of users.
Spark's session window would keep them all in one state entry. Instead, each open session is one row of counts, and its
users are stored in a separate table. They are counted by a regular aggregation when the session closes and removed at
the table's next compaction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from touchline.functions.clock import elapsed_ms, saturating_add
from touchline.functions.frames import union_by_name
from touchline.operators.skew import lookup_join
from touchline.operators.timeline import RunStart, Timeline
from touchline.rules import WAIT_MS
from touchline.sources.events import is_click, is_registration
from touchline.storage.files import Folder
from touchline.storage.scratch import cached
from touchline.storage.tables import BATCH, BatchTable, KeyedTable
from touchline.streaming.event_time import EventTimeStream, EventTimeStep
from touchline.streaming.job import StreamJob
from touchline.streaming.layout import StateLayout
from touchline.streaming.playback import Playback

_SESSION_KEY = ["device_id", "start_ms"]
_COUNTS_SCHEMA = "device_id string, start_ms bigint, end_ms bigint, clicks bigint, registrations bigint"
_OPEN_SCHEMA = f"{_COUNTS_SCHEMA}, first_step int"
_USERS_SCHEMA = "device_id string, start_ms bigint, user_id bigint, first_step int"


class Sessions:
    """Maintain the table of ``closed`` sessions, one batch per step, and the table of ``users`` in open sessions."""

    def __init__(self, folder: Folder, gap_ms: int = WAIT_MS):
        self._gap_ms = gap_ms
        self.closed = BatchTable(folder / "sessions", f"{_COUNTS_SCHEMA}, users bigint")
        self.users = KeyedTable(
            folder / "open_session_users",
            _USERS_SCHEMA,
            lambda df: df.drop(BATCH).distinct(),
        )

    def advance(self, step: EventTimeStep) -> None:
        """Process one step. Closed sessions are written before their users can be removed, so retries are safe."""
        is_closed = step.passed(saturating_add("end_ms", self._gap_ms))
        partial_sessions = _session_parts(step, self._gap_ms)
        with cached(
            _aggregate_sessions(partial_sessions, "user_id")
        ) as per_user, cached(_aggregate_sessions(per_user)) as sessions:
            closed_sessions = sessions.where(is_closed)
            open_sessions = sessions.where(~is_closed)
            users = per_user.select(*_SESSION_KEY, "user_id").dropna()

            min_first_step = closed_sessions.agg(
                coalesce(F.min("first_step"), lit(step.number))
            ).first()[0]
            stored_users = (
                self.users.read()
                .where(col("first_step") >= min_first_step)
                .drop("first_step")
            )
            user_counts = (
                users.unionByName(stored_users)
                .groupBy(_SESSION_KEY)
                .agg(count_distinct("user_id").alias("users"))
            )
            self.closed.write(
                closed_sessions.join(user_counts, _SESSION_KEY, "left").fillna(
                    0, ["users"]
                ),
                step.number,
            )

            def filter_to_open_sessions(df: DataFrame) -> DataFrame:
                """Keep rows of open sessions, sorted so the scan above can skip the oldest session's many users."""
                open_users = lookup_join(
                    df.drop("first_step"),
                    open_sessions.select(*_SESSION_KEY, "first_step"),
                    _SESSION_KEY,
                )
                return open_users.sortWithinPartitions("first_step")

            self.users.upsert(
                filter_to_open_sessions(users),
                step.number,
                needed=filter_to_open_sessions,
            )
            step.remember("open_sessions", open_sessions)


def device_sessions(
    feeds: Sequence[DataFrame],
    job: StreamJob,
    gap_ms: int = WAIT_MS,
    layout: StateLayout = StateLayout(),
) -> tuple[EventTimeStream, BatchTable]:
    """Return a stream that sessionizes on-time events by device, and its table of closed sessions.

    An inactivity gap longer than ``gap_ms`` starts a new session.
    """
    sessions = Sessions(job.folder, gap_ms)
    return EventTimeStream(feeds, job, sessions.advance, layout), sessions.closed


def _session_parts(step: EventTimeStep, gap_ms: int) -> DataFrame:
    """Union the step's events with the previously open sessions, and assign each row its session's start time."""
    event_sessions = step.ready.select(
        "device_id",
        "user_id",
        "row_id",
        col("ts").alias("start_ms"),
        col("ts").alias("end_ms"),
        is_click().cast("long").alias("clicks"),
        is_registration().cast("long").alias("registrations"),
        lit(step.number).alias("first_step"),
    )
    partial_sessions = union_by_name(
        [event_sessions, step.recall("open_sessions", _OPEN_SCHEMA)]
    )
    session_start = RunStart(
        "start_ms",
        ("start_ms", "end_ms"),
        lambda previous, current: elapsed_ms(previous["end_ms"], current["start_ms"])
        <= gap_ms,
    )
    return (
        Timeline.of(partial_sessions, ["device_id"], ["end_ms", "row_id"])
        .scan(start_ms=session_start)
        .rows
    )


def _aggregate_sessions(partial_sessions: DataFrame, *extra_keys: str) -> DataFrame:
    return partial_sessions.groupBy(*_SESSION_KEY, *extra_keys).agg(
        F.max("end_ms").alias("end_ms"),
        F.sum("clicks").alias("clicks"),
        F.sum("registrations").alias("registrations"),
        F.min("first_step").alias("first_step"),
    )


def stream_device_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the feeds and return each device's sessions with click, registration and distinct user counts."""
    playback = Playback.of_typed(spark, sf_dir)
    stream, table = device_sessions(
        playback.feeds(), playback.job, layout=playback.layout
    )
    playback.run_to_end(stream)
    return table.read()
