"""Exact window functions over each key's ordered rows, with skew handling for hot keys.

A standard window sends all rows of a key to one task. A :class:`Timeline` range-partitions a hot key's rows into
roughly task-sized slices and evaluates the window within each slice. State that crosses slice boundaries, such as the
previous row or a running sum, is carried over from a table with one summary row per slice. Without hot keys, the plan
is a standard window.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from touchline.operators.skew import KEY_HASH, has_hash_in, is_among, sampled_hot_keys
from touchline.storage.scratch import materialize

SLICE = "_slice"

_STARTS_SLICE = "_starts_slice"
_ENDS_SLICE = "_ends_slice"


@dataclass(frozen=True)
class WindowFrames:
    """Window specs for one partitioning and ordering. ``is_complete`` is true if a group has all of its key's rows."""

    group: Sequence[str]
    order: Sequence[str]
    is_complete: Column | bool = True

    @cached_property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(*self.order)

    @property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def behind(self, inclusive: bool) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1
        )

    def ahead(self, inclusive: bool) -> WindowSpec:
        """Return the frame of following rows, reversed because Spark recomputes unbounded-following frames per row."""
        descending = Window.partitionBy(*self.group).orderBy(
            *(desc(name) for name in self.order)
        )
        return descending.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


class WindowScan(ABC):
    """A window function over ``value`` that can be computed per slice and then merged.

    Attributes:
        summarises_results: Whether the summary depends on the slice's partial results, which requires a sort.
        edges_suffice: Whether the summary needs only the slice's first and last rows.
    """

    summarises_results = False
    edges_suffice = False

    def __init__(self, value: Column | str):
        self.value = col(value) if isinstance(value, str) else value

    @abstractmethod
    def within(self, frames: WindowFrames) -> Column:
        """Return the partial result, computed over the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column, partial: Column) -> Column:
        """Return the aggregate expression that summarises a slice."""

    @abstractmethod
    def carry(self, summary: Column, slice_frames: WindowFrames) -> Column:
        """Return the value carried into a slice from the summaries of the key's other slices."""

    def merge(self, partial: Column, carry: Column) -> Column:
        """Combine the partial result and the carry value into the result over all of the key's rows."""
        return coalesce(partial, carry)


class Lag(WindowScan):
    """The previous row's value, or null for a key's first row."""

    edges_suffice = True

    def within(self, frames):
        return lag(self.value).over(frames.ordered)

    def summary(self, sort_key, partial):
        return max_by(self.value, sort_key)

    def carry(self, summary, slice_frames):
        return lag(summary).over(slice_frames.ordered)

    def merge(self, partial, carry):
        return when(col(_STARTS_SLICE), carry).otherwise(partial)


class Lead(WindowScan):
    """The next row's value, or null for a key's last row."""

    edges_suffice = True

    def within(self, frames):
        return lead(self.value).over(frames.ordered)

    def summary(self, sort_key, partial):
        return min_by(self.value, sort_key)

    def carry(self, summary, slice_frames):
        return lead(summary).over(slice_frames.ordered)

    def merge(self, partial, carry):
        return when(col(_ENDS_SLICE), carry).otherwise(partial)


class ForwardFill(WindowScan):
    """The nearest non-null value at or before the current row."""

    def within(self, frames):
        return F.last(self.value, ignorenulls=True).over(frames.behind(inclusive=True))

    def summary(self, sort_key, partial):
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary, slice_frames):
        return F.last(summary, ignorenulls=True).over(
            slice_frames.behind(inclusive=False)
        )


class BackwardFill(WindowScan):
    """The nearest non-null value at or after the current row."""

    def within(self, frames):
        return F.last(self.value, ignorenulls=True).over(frames.ahead(inclusive=True))

    def summary(self, sort_key, partial):
        return min_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary, slice_frames):
        return F.last(summary, ignorenulls=True).over(
            slice_frames.ahead(inclusive=False)
        )


class RunStart(WindowScan):
    """The value from the first row of the current run of consecutive rows. The value must be non-null.

    ``is_same_run`` receives the ``compare_cols`` of a row and of the next row, as two mappings keyed by column name,
    and returns whether both rows belong to the same run.
    """

    summarises_results = True
    edges_suffice = True

    def __init__(
        self,
        value: Column | str,
        compare_cols: Sequence[str],
        is_same_run: Callable[[Mapping, Mapping], Column],
    ):
        super().__init__(value)
        self.compared = compare_cols
        self.continues = is_same_run

    def within(self, frames):
        """Return null until a later row starts a run, since a slice's first row may continue an earlier slice's run."""
        previous = {name: lag(name).over(frames.ordered) for name in self.compared}
        current = {name: col(name) for name in self.compared}
        start = when(self.continues(previous, current), None).otherwise(self.value)
        is_resolved = lag(SLICE).over(frames.ordered).isNotNull() | frames.is_complete
        return F.last(when(is_resolved, start), ignorenulls=True).over(
            frames.behind(inclusive=True)
        )

    def summary(self, sort_key, partial):
        first = min_by(struct(*self.compared, self.value.alias("_value")), sort_key)
        last = max_by(struct(*self.compared, partial.alias("_start")), sort_key)
        return struct(first.alias("first"), last.alias("last"))

    def carry(self, summary, slice_frames):
        first, last = summary["first"], summary["last"]
        first_start = when(
            self.continues(lag(last).over(slice_frames.ordered), first), None
        ).otherwise(first["_value"])
        last_start = coalesce(last["_start"], first_start)
        return coalesce(
            first_start,
            F.last(last_start, ignorenulls=True).over(
                slice_frames.behind(inclusive=False)
            ),
        )


class RunningMax(WindowScan):
    """The cumulative maximum, including the current row."""

    def within(self, frames):
        return F.max(self.value).over(frames.behind(inclusive=True))

    def summary(self, sort_key, partial):
        return F.max(self.value)

    def carry(self, summary, slice_frames):
        return F.max(summary).over(slice_frames.behind(inclusive=False))

    def merge(self, partial, carry):
        return greatest(partial, carry)


class RunningSum(WindowScan):
    """The cumulative sum of a non-null value, including the current row."""

    def within(self, frames):
        return F.sum(self.value).over(frames.behind(inclusive=True))

    def summary(self, sort_key, partial):
        return F.sum(self.value)

    def carry(self, summary, slice_frames):
        return F.sum(summary).over(slice_frames.behind(inclusive=False))

    def merge(self, partial, carry):
        return partial + coalesce(carry, lit(0))


class Total(RunningSum):
    """The sum of a non-null value over all of the key's rows."""

    def within(self, frames):
        return F.sum(self.value).over(frames.whole)

    def carry(self, summary, slice_frames):
        return F.sum(summary).over(slice_frames.whole) - summary


@dataclass(frozen=True)
class Cuts:
    """Upper boundaries of the hot keys' slices. There are at most about ``skew.MAX_SPLITS``, for any input size."""

    positions: Column
    count: int
    key_hashes: list[int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Cuts | None":
        with sampled_hot_keys(df, keys, *order) as hot_keys:
            if not hot_keys.shares:
                return None
            rank = row_number().over(Window.partitionBy(KEY_HASH).orderBy(*order))
            ranked = hot_keys.sample.where(
                is_among(KEY_HASH, hot_keys.shares)
            ).withColumn("_rank", rank)
            boundaries = ranked.where(col("_rank") % hot_keys.per_share == 0)
            cuts_df = boundaries.agg(
                sort_array(collect_set(struct(KEY_HASH, *order))).alias("cuts")
            )
            cuts_json, count = cuts_df.select(to_json("cuts"), size("cuts")).first()
        return cls(
            from_json(lit(cuts_json), cuts_df.schema["cuts"].dataType),
            count,
            sorted(hot_keys.shares),
        )

    def count_before(self, sort_key: Column) -> Column:
        """Count the boundaries less than ``sort_key``, using binary search."""
        strides = lit(
            [1 << bit for bit in reversed(range(max(1, self.count.bit_length())))]
        )

        def binary_search(target: Column) -> Column:
            def advance(offset: Column, stride: Column) -> Column:
                return when(
                    get(self.positions, offset + stride - 1) < target, offset + stride
                ).otherwise(offset)

            return aggregate(strides, lit(0), advance)

        # Bind the sort key to a lambda argument so that it is evaluated once per row, not once per search step.
        return transform(array(sort_key), binary_search)[0]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order``, ascending with nulls first."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cuts: Cuts | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Detect hot keys in ``df`` and split them into slices.

        This samples ``df`` eagerly, so materialize expensive inputs first. Rows that tie on ``order`` stay in the
        same slice, so end it with a tiebreaker column.
        """
        timeline = cls(df, keys, order, Cuts.find(df, keys, order))
        return timeline.with_rows(df.withColumn(SLICE, timeline.slice_number))

    @property
    def rows(self) -> DataFrame:
        """The rows with any columns added by scans, without the slice column."""
        return self.sliced.drop(SLICE)

    @property
    def is_hot(self) -> Column:
        """Whether the row belongs to a hot key that is split into slices."""
        return has_hash_in(self.keys, self.cuts.key_hashes if self.cuts else [])

    @property
    def slice_number(self) -> Column:
        """The row's slice index. A key's slices are numbered consecutively, and each includes its upper boundary."""
        if self.cuts is None:
            return lit(0)
        sort_key = struct(xxhash64(*self.keys).alias(KEY_HASH), *self.order)
        return when(self.is_hot, self.cuts.count_before(sort_key)).otherwise(0)

    def with_rows(self, sliced_df: DataFrame) -> "Timeline":
        """Return a timeline with the same slice boundaries over rows derived from ``self.sliced``."""
        return replace(self, sliced=sliced_df)

    def where(self, condition: Column) -> "Timeline":
        """Return the timeline filtered by ``condition``."""
        return self.with_rows(self.sliced.where(condition))

    def scan(self, **scans: WindowScan) -> "Timeline":
        """Add one column per scan. Chained calls share one shuffle; each eagerly summarises the hot keys' rows."""
        if self.cuts is None:
            frames = WindowFrames(self.keys, self.order)
            return self.with_rows(
                self.sliced.withColumns(
                    {name: scan.within(frames) for name, scan in scans.items()}
                )
            )

        group_cols = [*self.keys, SLICE]
        frames = WindowFrames(group_cols, self.order, is_complete=~self.is_hot)
        partial_cols = {
            f"_within_{name}": scan.within(frames) for name, scan in scans.items()
        }
        partial_cols[_STARTS_SLICE] = lag(SLICE).over(frames.ordered).isNull()
        partial_cols[_ENDS_SLICE] = lead(SLICE).over(frames.ordered).isNull()

        hot_df = self.sliced.where(self.is_hot)
        if any(scan.summarises_results for scan in scans.values()):
            hot_df = hot_df.withColumns(partial_cols)
            if all(scan.edges_suffice for scan in scans.values()):
                hot_df = hot_df.where(col(_STARTS_SLICE) | col(_ENDS_SLICE))
        # Safe to broadcast: one row per hot-key slice, so at most about twice ``MAX_SPLITS`` rows.
        carry_df = broadcast(materialize(self._carries(hot_df, scans)))

        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in group_cols
        ]
        merged = {
            name: scan.merge(col(f"_within_{name}"), col(f"_for_{name}"))
            for name, scan in scans.items()
        }
        joined = self.sliced.withColumns(partial_cols).join(
            carry_df, join_condition, "left"
        )
        return self.with_rows(
            joined.withColumns(merged).drop(*partial_cols, *carry_df.columns)
        )

    def _carries(self, hot_df: DataFrame, scans: dict[str, WindowScan]) -> DataFrame:
        """Return one row per slice, with its join keys in ``_of_`` columns and its carry values in ``_for_`` ones."""
        group_cols = [SLICE, *self.keys]
        sort_key = struct(*self.order)
        slice_frames = WindowFrames(self.keys, [SLICE])
        summary_cols, carry_cols = [], []
        for name, scan in scans.items():
            summary_cols.append(
                scan.summary(sort_key, col(f"_within_{name}")).alias(f"_summary_{name}")
            )
            carry_cols.append(
                scan.carry(col(f"_summary_{name}"), slice_frames).alias(f"_for_{name}")
            )
        join_keys = (col(name).alias(f"_of_{name}") for name in group_cols)
        return (
            hot_df.groupBy(*group_cols)
            .agg(*summary_cols)
            .select(*join_keys, *carry_cols)
        )
