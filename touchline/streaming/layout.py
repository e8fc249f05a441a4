"""Partitioning of a streaming job's work and state."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.functions.clock import MINUTE_MS, SECOND_MS, floor_div

_ROWS_PER_GROUP = 50_000
_GROUPS_PER_TASK = 2
_TIME_RANGES_PER_LANE = 8
_ROWS_PER_PAGE = 1_000


@dataclass(frozen=True)
class StateLayout:
    """Partitioning settings for micro-batches and state. Results do not depend on the layout.

    Python workers receive each micro-batch grouped by time window (span) and hash bucket (lane), so group size stays
    the same when the job is processing a backlog.

    Attributes:
        shards: The number of state maps across which buffered events are hashed by key. Fixed at the job's first start.
        stretch_ms: How long a key's events are routed to the same lane. Should be a small fraction of a micro-batch.
        lanes, span_ms: The number of hash buckets and the window length. Aim for at most about 50,000 events per group.
        pages: The number of state entries into which each shard's buffered events are packed; aim for a few hundred
            keys per entry. This suits micro-batches that touch a large share of all keys. If ``None``, each key has
            its own entry, which suits small micro-batches. Fixed at the job's first start.
    """

    shards: int = 1 << 10
    stretch_ms: int = SECOND_MS // 10
    lanes: int = 64
    span_ms: int = 5 * MINUTE_MS
    pages: int | None = None

    @classmethod
    def sized_for(
        cls, batch_rows: int, batch_span_ms: int, tasks: int, num_batches: int = 1
    ) -> "StateLayout":
        lanes = max(_GROUPS_PER_TASK * tasks, batch_rows // _ROWS_PER_GROUP)
        time_range_ms = max(1, batch_span_ms // (lanes * _TIME_RANGES_PER_LANE))
        pages = max(1, batch_rows * num_batches // (lanes * _ROWS_PER_PAGE))
        return cls(lanes, time_range_ms, lanes, max(1, batch_span_ms), pages)

    def with_room_for(self, buffered_rows: int) -> "StateLayout":
        """Return a copy with enough shards and pages for an initial state of ``buffered_rows`` events."""
        shards = max(self.shards, buffered_rows // _ROWS_PER_GROUP)
        pages = (
            self.pages
            and (self.shards * self.pages + buffered_rows // _ROWS_PER_PAGE) // shards
        )
        return replace(self, shards=shards, pages=pages)

    def group(
        self, timestamp_ms: Column, *hash_cols: Column | str
    ) -> dict[str, Column]:
        """Return the grouping columns: ``_span`` from ``timestamp_ms`` and ``_lane`` from ``hash_cols``."""
        return {
            "_span": floor_div(timestamp_ms, self.span_ms),
            "_lane": pmod(xxhash64(*hash_cols), lit(self.lanes)),
        }
