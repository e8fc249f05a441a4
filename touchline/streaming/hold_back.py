"""Buffer events in Spark's state store until the watermark passes them.

State is keyed by event-time span and lane rather than by device, so hot devices cause no skew here. The watermark is
based on arrival times, which are reliable, unlike the producers' clocks.
"""

from collections.abc import Iterable, Iterator, Sequence
from io import BytesIO

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegralType

from touchline.functions.clock import MAX_EPOCH_MS, MIN_EPOCH_MS, epoch_ms
from touchline.functions.frames import union_by_name
from touchline.streaming.layout import StateLayout

# The ``reason`` of a heartbeat row, which only signals the progress of time and is not an event.
TICK = "tick"

# A heartbeat at END_OF_STREAM_MS in every feed ends the stream. Event arrival times are capped at _MAX_ARRIVAL_MS.
END_OF_STREAM_MS = epoch_ms("9999-01-01")
_MAX_ARRIVAL_MS = epoch_ms("9000-01-01")


def buffer_until_watermark(
    feeds: Sequence[DataFrame], delay_ms: int, layout: StateLayout
) -> DataFrame:
    """Union the feeds and emit each row in the first micro-batch whose ``frontier`` is greater than its ``ts``.

    ``frontier`` is Spark's watermark: the slowest feed's latest ``arrived_ms`` minus ``delay_ms``. Rows with a ``reason``
    are emitted immediately, as are rows that arrive behind the watermark, which are marked ``overtaken``. Heartbeat
    rows (reason ``TICK``) are added so that a batch has a ``frontier`` even if it emits no events.
    """
    clamped_arrival_ms = least(greatest("arrived_ms", lit(0)), lit(_MAX_ARRIVAL_MS))
    arrived_at = timestamp_millis(
        when(col("reason") == TICK, END_OF_STREAM_MS).otherwise(clamped_arrival_ms)
    )
    df = union_by_name(
        feed.withColumn("_at", arrived_at).withWatermark(
            "_at", f"{delay_ms} milliseconds"
        )
        for feed in feeds
    )
    columns = df.drop("_at").columns
    group_keys = layout.group(
        when(col("reason").isNull(), col("ts")).otherwise(col("arrived_ms")), *columns
    )

    # Null out the watermark column, or Spark would silently drop rows that are behind the watermark.
    null_timestamp = (
        lit(None).cast("timestamp").alias("_at", metadata=df.schema["_at"].metadata)
    )
    # Pandas would convert integer columns with nulls to floats, which cannot represent every id exactly.
    integer_columns = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    masked = df.select(
        *(
            zeroifnull(name).alias(name) if name in integer_columns else name
            for name in columns
        ),
        *(col(name).isNotNull().alias(f"_has_{name}") for name in integer_columns),
        *(column.alias(name) for name, column in group_keys.items()),
        null_timestamp,
    )
    output_schema = masked.drop(*group_keys, "_at").schema[:].add("frontier", "long")
    released = masked.groupBy(*group_keys).applyInPandasWithState(
        _emit_ready_rows,
        output_schema,
        "held binary",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    unmasked = released.withColumns(
        {name: when(col(f"_has_{name}"), col(name)) for name in integer_columns}
    )
    return unmasked.select(*columns, "frontier")


def _emit_ready_rows(
    _group: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs()
    frontier = (
        MIN_EPOCH_MS
        if watermark <= 1
        else MAX_EPOCH_MS if watermark > _MAX_ARRIVAL_MS else watermark
    )

    pending_tables, heartbeat = [], None
    for pdf in _iter_buffered_and_new_rows(frames, state, frontier):
        # Buffer the end-of-stream heartbeat too, so that the final batch has a ``frontier``.
        can_buffer = pdf["reason"].isna() | (pdf["reason"] == TICK)
        is_pending = can_buffer & (pdf["ts"] >= frontier) & (frontier < MAX_EPOCH_MS)
        heartbeat = pdf[:1].assign(reason=TICK) if heartbeat is None else heartbeat
        if is_pending.any():
            pending_tables.append(
                pa.Table.from_pandas(pdf[is_pending], preserve_index=False, nthreads=1)
            )
        if not is_pending.all():
            yield pdf[~is_pending].assign(frontier=frontier)

    if pending_tables:
        pending = pa.concat_tables(pending_tables, promote_options="permissive")
        serialized = BytesIO()
        feather.write_feather(pending, serialized)
        state.update((serialized.getvalue(),))
        state.setTimeoutTimestamp(
            min(max(pc.min(pending["ts"]).as_py(), 1), _MAX_ARRIVAL_MS)
        )
    else:
        state.remove()
    yield heartbeat.assign(frontier=frontier)


def _iter_buffered_and_new_rows(
    frames: Iterable[pd.DataFrame], state: GroupState, frontier: int
) -> Iterator[pd.DataFrame]:
    """Yield a group's rows in non-empty chunks of at most one Arrow batch, to avoid loading all as Python objects."""
    if state.exists:
        buffered = feather.read_table(BytesIO(state.get[0]), use_threads=False)
        yield from (
            batch.to_pandas(use_threads=False)
            for batch in buffered.to_batches()
            if len(batch)
        )
    for pdf in () if state.hasTimedOut else filter(len, frames):
        reason = pdf["reason"].mask(
            pdf["reason"].isna() & (pdf["ts"] < frontier), "overtaken"
        )
        yield pdf.drop(columns=["_span", "_lane", "_at"]).assign(reason=reason)
