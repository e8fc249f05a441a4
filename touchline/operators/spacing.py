"""Per-key throttling that enforces a minimum gap between selected timestamps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    try_add,
    try_element_at,
    when,
)

from touchline.functions.clock import elapsed_ms
from touchline.functions.frames import explode_rows
from touchline.operators.skew import (
    IN_MEMORY_SPLITS,
    has_hash_in,
    estimate_hot_key_splits,
    lookup_join,
)
from touchline.operators.timeline import Timeline, BackwardFill
from touchline.storage.scratch import materialize


def throttle_timestamps(
    df: DataFrame, key: str, time_col: str, min_gap: int
) -> DataFrame:
    """Select each key's first timestamp, then repeatedly the earliest one at least ``min_gap`` after the last selected.

    Keys that fit in one task are folded as a sorted array. Hot keys are never collected into a single task.
    """
    if min_gap < 1:
        raise ValueError("the gap must be positive")
    times = df.select(key, time_col)
    hot_hashes = list(
        estimate_hot_key_splits(times, [key], always_hot=IN_MEMORY_SPLITS)
    )
    is_hot = has_hash_in([key], hot_hashes)
    selected = _throttle_by_folding(times.where(~is_hot), key, time_col, min_gap)
    return (
        selected.unionByName(
            _throttle_by_pointer_jumping(times.where(is_hot), key, time_col, min_gap)
        )
        if hot_hashes
        else selected
    )


def _throttle_by_folding(
    times: DataFrame, key: str, time_col: str, min_gap: int
) -> DataFrame:
    def append_unless_throttled(acc: Column, time: Column) -> Column:
        is_throttled = elapsed_ms(try_element_at(acc, lit(-1)), time) < min_gap
        return when(is_throttled, acc).otherwise(array_append(acc, time))

    sorted_times = times.groupBy(key).agg(
        sort_array(collect_set(time_col)).alias(time_col)
    )
    return sorted_times.select(
        key,
        explode(
            aggregate(time_col, array().cast("array<bigint>"), append_unless_throttled)
        ).alias(time_col),
    )


def _throttle_by_pointer_jumping(
    times: DataFrame, key: str, time_col: str, min_gap: int
) -> DataFrame:
    """Point each timestamp to the earliest one at least ``min_gap`` later, then follow the pointers from the first.

    Each iteration doubles both the jump length and the number of selected timestamps, so it takes O(log n) iterations.
    """
    times = materialize(times.distinct())
    time = col(time_col)
    time_and_probe = explode_rows(
        ("_at", "_real"), (time, True), (try_add(time, lit(min_gap)), False)
    )
    probes = times.select(key, time_col, time_and_probe).dropna()
    timeline = Timeline.of(probes, [key], ["_at", "_real"]).scan(
        _to=BackwardFill(when(col("_real"), time))
    )
    pointers = materialize(
        timeline.rows.where(~col("_real")).select(key, time_col, "_to").dropna()
    )

    selected = materialize(times.groupBy(key).agg(F.min(time_col).alias(time_col)))
    while True:
        successors = materialize(
            pointers.join(selected, [key, time_col]).select(
                key, col("_to").alias(time_col)
            )
        )
        if successors.isEmpty():
            return selected
        selected = selected.unionByName(successors)
        first_hops = pointers.select(
            key, time.alias("_from"), col("_to").alias(time_col)
        )
        two_hops = lookup_join(first_hops, pointers, [key, time_col])
        pointers = materialize(
            two_hops.select(key, col("_from").alias(time_col), "_to")
        )
