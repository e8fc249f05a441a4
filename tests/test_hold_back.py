"""Tests that the watermark buffer processes each group's events in chunks in Python."""

import pandas as pd

from touchline.streaming.hold_back import TICK, _emit_ready_rows


class FakeGroupState:
    """Test double for Spark's ``GroupState``."""

    hasTimedOut, exists, get, watermark, timeout = False, False, None, 0, None

    def getCurrentWatermarkMs(self):
        return self.watermark

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists = False

    def setTimeoutTimestamp(self, timestamp_ms):
        self.timeout = timestamp_ms


def test_emitted_chunks_are_no_larger_than_input_chunks():
    group_columns = {"reason": None, "_span": 0, "_lane": 0, "_at": None}
    state = FakeGroupState()
    country_by_chunk = {0: "US", 100: "US", 200: None, 300: "GB", 400: None}
    input_chunks = [
        pd.DataFrame(
            {"ts": range(start_ts, start_ts + 100), "country": country, **group_columns}
        )
        for start_ts, country in country_by_chunk.items()
    ]
    assert [
        chunk["reason"].tolist() for chunk in _emit_ready_rows((), input_chunks, state)
    ] == [[TICK]]

    state.hasTimedOut, emitted_chunks = True, []
    for watermark, state_should_exist in ((250, True), (500, False)):
        state.watermark = watermark
        emitted_chunks += _emit_ready_rows((), [], state)
        assert state.exists == state_should_exist and state.timeout == 250
    events = [
        row
        for chunk in emitted_chunks
        for row in chunk.itertuples()
        if row.reason != TICK
    ]
    assert [row.ts for row in events] == list(range(500))
    assert all(
        row.country == country_by_chunk[row.ts // 100 * 100]
        for row in events
        if not pd.isna(row.country)
    )
    assert sum(pd.isna(row.country) for row in events) == 200
    assert max(map(len, emitted_chunks)) <= 100
