"""Data skew handling: hot key detection and salted joins.

Sampling only determines how work is partitioned. It never affects results, since every row is still processed.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from touchline.functions.frames import nested_literal
from touchline.storage.scratch import cached

TASK_ROWS_SETTING = "spark.touchline.taskRows"
DEFAULT_TASK_ROWS = 20_000

# Hot keys are divided into splits of at least ``taskRows`` rows. This caps the number of splits for any input.
MAX_SPLITS = 32_768

_SAMPLES_PER_SPLIT = 32

# A key is hot if it is larger than an average shuffle partition or exceeds this many splits.
_ALWAYS_HOT_SPLITS = 100

# Maximum size, in splits, of a group that must be held in memory and cannot spill.
IN_MEMORY_SPLITS = 5

# Assumed row size. Inputs that Spark estimates at less than one split of such rows are not worth sampling.
_BYTES_PER_ROW = 100

# Below the first size a shuffle costs more than it saves. The second is the expected maximum size of an input split.
_MIN_REPARTITION_BYTES = 512 << 10
_BYTES_PER_INPUT_SPLIT = 32 << 20

KEY_HASH = "_key_hash"
_SALT = "_salt"


class HotKeys(NamedTuple):
    """Split counts by hot key hash (``shares``), and a ``sample`` in which ``per_share`` rows represent one split."""

    shares: dict[int, int]
    sample: DataFrame | None = None
    per_share: int = _SAMPLES_PER_SPLIT


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the split size: the number of rows of one key that a single task can safely process."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input that may have fewer partitions than cores. Use before expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or not _MIN_REPARTITION_BYTES
        < _estimated_bytes(rows)
        < parallelism * _BYTES_PER_INPUT_SPLIT
    ):
        return rows
    return rows.repartition(parallelism)


@contextmanager
def sampled_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    *columns: str,
    always_hot: int = _ALWAYS_HOT_SPLITS,
) -> Iterator[HotKeys]:
    """Yield the hot keys of ``rows`` with a sample of key hashes and ``columns``, capped at about a million rows."""
    spark = rows.sparkSession
    rows_per_split = get_rows_per_task(spark)
    if _estimated_bytes(rows) < rows_per_split * _BYTES_PER_ROW:
        yield HotKeys({})
        return
    samples_per_split = min(_SAMPLES_PER_SPLIT, rows_per_split)
    sample = rows.sample(samples_per_split / rows_per_split, seed=1).select(
        xxhash64(*keys).alias(KEY_HASH), *columns
    )
    with cached(sample):
        counts = sample.rollup(KEY_HASH).count().where(col("count") > samples_per_split)
        top_counts = dict(counts.orderBy(desc("count")).take(MAX_SPLITS))
        total = top_counts.pop(None, 1)  # The rollup's grand total row.
        fraction = min(1.0, MAX_SPLITS * samples_per_split / total)
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        threshold = max(
            samples_per_split / fraction,
            min(always_hot * samples_per_split, total / num_partitions),
        )
        splits = {
            key: math.ceil(count * fraction / samples_per_split)
            for key, count in top_counts.items()
            if count > threshold
        }
        yield HotKeys(splits, sample.sample(fraction, seed=2), samples_per_split)


def estimate_hot_key_splits(
    rows: DataFrame, keys: Sequence[str], always_hot: int = _ALWAYS_HOT_SPLITS
) -> dict[int, int]:
    """Return the estimated number of splits for each hot key, keyed by its hash."""
    with sampled_hot_keys(rows, keys, always_hot=always_hot) as hot_keys:
        return hot_keys.shares


def is_among(expression: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate for a 64-bit SQL expression and up to thousands of values in a single JVM call."""
    literals = ", ".join(f"{value}L" for value in values)
    return expr(f"{expression} IN ({literals})") if literals else lit(False)


def has_hash_in(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    """Return whether the hash of a row's key is in ``hashes``."""
    return is_among(f"xxhash64({', '.join(f'`{name}`' for name in keys)})", hashes)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    shares: dict[int, int] | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` table that may be large but has few rows per key.

    Adaptive query execution does not split a skewed join whose other side has just been aggregated, so hot keys are
    salted here: their rows are distributed across several tasks and only their lookup rows are replicated. ``how`` is
    ``inner``, ``left``, ``semi`` or ``anti``. ``rows`` is scanned twice unless the result of
    :func:`estimate_hot_key_splits` is passed as ``shares``.
    """
    shares = estimate_hot_key_splits(rows, keys) if shares is None else shares
    if not shares:
        return rows.join(lookup, list(keys), how)
    num_splits = nested_literal(shares, "map<string,int>")[
        xxhash64(*keys).cast("string")
    ]
    num_salts = when(has_hash_in(keys, list(shares)), num_splits).otherwise(1)
    salted = rows.withColumn(
        _SALT, pmod(F.hash(spark_partition_id(), *rows.columns), num_salts)
    )
    cast_lookup = lookup.withColumns(
        {name: col(name).cast(rows.schema[name].dataType) for name in keys}
    )
    replicated_lookup = cast_lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)
