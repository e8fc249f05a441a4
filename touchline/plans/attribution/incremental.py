"""An attribution table maintained by incremental runs, which restate the pairs changed by late-arriving events.

A new event can only affect its own *chain* (a run of alternating clicks and registrations) and the adjacent chains.
Events and pairs are partitioned by day, and a run reads only the partitions that those chains cover.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from touchline.credit import OWN_EXPIRY, attribute
from touchline.functions.clock import (
    DAY_MS,
    MAX_EPOCH_MS,
    MIN_EPOCH_MS,
    elapsed_ms,
    epoch_ms,
    floor_div,
    saturating_add,
)
from touchline.functions.frames import first_matching_label, holds, union_by_name
from touchline.operators.pairing import run_start
from touchline.operators.skew import lookup_join
from touchline.operators.timeline import ForwardFill, Lead, Lag, Timeline, BackwardFill
from touchline.rules import WAIT_MS
from touchline.sources.events import EVENT_SCHEMA, is_registration, read_events
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from touchline.storage.tables import BatchTable, KeyedTable, keep_latest_by_key

_CHANGE_SCHEMA = (
    "run_no int, signup_id bigint, change string, touch_id bigint, "
    "user_id bigint, creative_id string, country string, ts bigint, device_id string, day bigint"
)
_DEVICE_DAY = ["device_id", "event_day"]

# Clock skew could create arbitrary day partitions, so events more than this many days from their arrival share one.
_STRAY_DAYS = 7


class _RunMetadata(NamedTuple):
    """A run's optional cutoff and its high-water mark, the latest arrival time ingested so far."""

    cutoff: int | None
    through: int


def _apply_changes(rows: DataFrame) -> DataFrame:
    return keep_latest_by_key("signup_id", "day")(rows).where(col("change") != "delete")


def _neighbour_days(ts: str) -> Column:
    """Return the one or two days that can contain events within ``WAIT_MS`` of ``ts``."""
    return sequence(
        floor_div(saturating_add(ts, -WAIT_MS), DAY_MS),
        floor_div(saturating_add(ts, WAIT_MS), DAY_MS),
    )


def _partition_by_day(events: DataFrame) -> DataFrame:
    """Add the ``day`` partition column and rebalance on it for writing."""
    is_plausible = elapsed_ms("ts", "arrived_ms").between(
        -_STRAY_DAYS * DAY_MS, _STRAY_DAYS * DAY_MS
    )
    return events.withColumn("day", when(is_plausible, floor_div("ts", DAY_MS))).hint(
        "rebalance", "day"
    )


class IncrementalAttribution:
    """Maintains the pairs for all events ingested so far, using the 20-minute attribution window.

    Attributes:
        table: One row per paired registration, keyed by ``signup_id``.
        change_log: Each run's inserts, updates and deletes.
    """

    def __init__(self, folder: Folder):
        self._runs = folder / "runs"
        self._events = BatchTable(
            folder / "events", f"{EVENT_SCHEMA}, day bigint", ["day"]
        )
        self._last_arrivals = BatchTable(
            folder / "last_arrivals", "side int, row_id bigint"
        )
        self.change_log = BatchTable(folder / "changes", _CHANGE_SCHEMA)
        self.table = KeyedTable(
            folder / "attributions", _CHANGE_SCHEMA, _apply_changes, ["day"]
        )

    def run(self, events: DataFrame, cutoff_ms: int | None = None) -> None:
        """Process the events that arrived since the last run and, if given, before ``cutoff_ms``.

        An interrupted run is completed first. Without new events or a new cutoff, no new run is created.
        """
        run_numbers = sorted(
            int(name.removesuffix(".json"))
            for name in self._runs.names()
            if name.endswith(".json")
        )
        runs = [
            _RunMetadata(*self._runs.read_json(f"{run_no}.json"))
            for run_no in run_numbers
        ]
        self._complete(events, runs)
        upper_bound = MAX_EPOCH_MS if cutoff_ms is None else cutoff_ms - 1
        if (
            cutoff_ms in (None, *(run.cutoff for run in runs))
            and self._not_taken(events, runs, upper_bound).isEmpty()
        ):
            return
        watermark = runs[-1].through if runs else MIN_EPOCH_MS
        observation = Observation()

        def record_run(_staged_df: DataFrame) -> None:
            """Write the run metadata before the events are committed, so a failure cannot leave orphaned events."""
            max_arrival = observation.get["newest"]
            runs.append(
                _RunMetadata(
                    cutoff_ms, watermark if max_arrival is None else max_arrival
                )
            )
            self._runs.write_json(f"{len(runs)}.json", runs[-1])

        new_events = _partition_by_day(
            self._not_taken(events, runs, max(upper_bound, watermark))
        )
        self._events.write(
            new_events.observe(observation, F.max("arrived_ms").alias("newest")),
            len(runs) + 1,
            record_run,
        )
        self._complete(events, runs)

    def _not_taken(
        self, events: DataFrame, runs: Sequence[_RunMetadata], upper_bound: int
    ) -> DataFrame:
        """Return the events that arrived at or before ``upper_bound`` and were not ingested by ``runs``.

        The high-water mark's millisecond is read again, since more events may have arrived within it.
        """
        arrival = col("arrived_ms")
        events = events.where(arrival <= upper_bound)
        if not runs:
            return events
        watermark = runs[-1].through
        ingested = self._last_arrivals.read(
            [run_no for run_no, run in enumerate(runs, 1) if run.through == watermark]
        )
        ingested = ingested.withColumn("arrived_ms", lit(watermark))
        return events.where(arrival >= watermark).join(
            ingested, ingested.columns, "anti"
        )

    def _complete(self, events: DataFrame, runs: Sequence[_RunMetadata]) -> None:
        """Execute any remaining steps of the latest run."""
        run_no = len(runs)
        if not runs or self.table.has(run_no):
            return
        if not self._events.has(run_no):
            self._events.write(
                _partition_by_day(self._not_taken(events, runs[:-1], runs[-1].through)),
                run_no,
            )
        new_events = self._events.read([run_no])
        self._last_arrivals.write(
            new_events.where(col("arrived_ms") == runs[-1].through), run_no
        )
        if not self.change_log.has(run_no):
            with scratch_scope():
                self.change_log.write(
                    self._changes(new_events, run_no, runs[-1].through), run_no
                )
        self.table.upsert(
            self.change_log.read([run_no]).hint("rebalance", "day"), run_no
        )

    def _changes(self, new_events: DataFrame, run_no: int, watermark: int) -> DataFrame:
        """Recompute the pairs of the affected chains and diff their registrations against the stored pairs."""
        loaded = new_events
        affected = new_events
        partition_filter = lit(True)
        if run_no > 1:
            loaded, affected, partition_filter = _affected_chains(
                new_events, self._events.read(range(1, run_no)), watermark
            )
        new_pairs = attribute(loaded, OWN_EXPIRY).select(
            "signup_id", "touch_id", "creative_id", "country"
        )
        old_pairs = (
            self.table.read()
            .where(partition_filter)
            .select("signup_id", col("touch_id").alias("old_touch_id"))
        )
        registrations = affected.where(is_registration()).drop("creative_id", "country")
        recomputed = registrations.withColumnRenamed("row_id", "signup_id").join(
            new_pairs, "signup_id", "left"
        )
        new_click = col("touch_id")
        old_click = col("old_touch_id")
        change_type = first_matching_label(
            {"insert": old_click.isNull(), "delete": new_click.isNull()}, "update"
        )
        changed = recomputed.join(old_pairs, "signup_id", "left").where(
            ~new_click.eqNullSafe(old_click)
        )
        return changed.withColumns({"run_no": lit(run_no), "change": change_type})


def _affected_chains(
    new_events: DataFrame, history: DataFrame, watermark: int
) -> tuple[DataFrame, DataFrame, Column]:
    """Return the events on the relevant days, the new or affected ones among them, and a partition filter for the days.

    Every new event is affected, so :func:`_affected_events` needs only the new events that are close to stored ones.
    When a chain reaches the boundary of the days loaded so far, the range is expanded for its device, doubling the
    distance each time. The next iteration processes only those devices and reads only their added days.
    """
    day = col("event_day")
    loaded_days, partition_filter = _materialize_with_partition_filter(
        _neighbour_device_days(new_events), watermark
    )
    neighbours = _filter_by_device_days(history.where(partition_filter), loaded_days)
    overlap_days, overlap_filter = _materialize_with_partition_filter(
        _neighbour_device_days(neighbours), watermark
    )
    events = _filter_by_device_days(
        new_events.where(overlap_filter), overlap_days
    ).withColumn("is_new", lit(True))
    loaded_dfs = [new_events, neighbours]
    affected_dfs = [new_events]
    for iteration in count():
        events = union_by_name([events, loaded_dfs[-1]])
        affected = materialize(_affected_events(events))
        required_days = _neighbour_device_days(affected.where("near_midnight"))
        missing_days = materialize(required_days.join(loaded_days, _DEVICE_DAY, "anti"))
        if missing_days.isEmpty():
            return (
                union_by_name(loaded_dfs),
                union_by_name([*affected_dfs, affected]),
                partition_filter,
            )

        pending_devices = missing_days.select("device_id").distinct()
        affected_dfs.append(
            lookup_join(affected, pending_devices, ["device_id"], "anti")
        )
        events = materialize(
            lookup_join(events, pending_devices, ["device_id"], "semi")
        )
        loaded_days = materialize(
            loaded_days.join(pending_devices, "device_id", "semi")
        )
        radius = 2**iteration - 1
        expanded = missing_days.withColumn(
            "event_day", explode(sequence(day - radius, day + radius))
        )
        added_days, added_filter = _materialize_with_partition_filter(
            expanded.distinct().join(loaded_days, _DEVICE_DAY, "anti"), watermark
        )
        loaded_dfs.append(
            _filter_by_device_days(history.where(added_filter), added_days)
        )
        loaded_days = loaded_days.unionByName(added_days)
        partition_filter = partition_filter | added_filter


def _neighbour_device_days(events: DataFrame) -> DataFrame:
    return events.select(
        "device_id", explode(_neighbour_days("ts")).alias("event_day")
    ).distinct()


def _materialize_with_partition_filter(
    device_days: DataFrame, watermark: int
) -> tuple[DataFrame, Column]:
    """Materialize ``device_days`` and return it with a filter for the partitions that contain their events."""
    day = col("event_day")
    observation = Observation()
    # Collect only days from 1970 to the latest arrival. Partitions for earlier days, if any, are always read.
    distinct_days = collect_set(
        when(day.between(0, watermark // DAY_MS + _STRAY_DAYS), day)
    )
    materialized = materialize(
        device_days.observe(observation, distinct_days.alias("days"))
    )
    return materialized, ~holds(col("day") >= 0) | col("day").isin(
        observation.get["days"]
    )


def _filter_by_device_days(events: DataFrame, device_days: DataFrame) -> DataFrame:
    events_with_day = events.withColumn("event_day", floor_div("ts", DAY_MS))
    return materialize(
        lookup_join(events_with_day, device_days, _DEVICE_DAY, "semi").drop("event_day")
    )


def _affected_events(events: DataFrame) -> DataFrame:
    """Return the stored registrations and ``near_midnight`` clicks of chains containing or adjacent to a new event.

    A new event does not affect a neighbour more than ``WAIT_MS`` away.
    """
    chain = col("chain")
    new_ts = when(col("is_new"), col("ts"))
    timeline = Timeline.of(events, ["device_id"], OWN_EXPIRY.order).scan(
        chain=run_start(struct(*OWN_EXPIRY.order), OWN_EXPIRY.clock, OWN_EXPIRY.wait),
        new_before=Lag(new_ts),
        new_after=Lead(new_ts),
    )
    is_adjacent = (col("new_before") >= saturating_add("ts", -WAIT_MS)) | (
        col("new_after") <= saturating_add("ts", WAIT_MS)
    )
    affected_chain = when(col("is_new") | is_adjacent, chain)
    flagged = timeline.scan(
        touched_behind=ForwardFill(affected_chain),
        touched_ahead=BackwardFill(affected_chain),
    ).rows
    return (
        flagged.where(
            (col("touched_behind") == chain) | (col("touched_ahead") == chain)
        )
        .withColumn("near_midnight", size(_neighbour_days("ts")) > 1)
        .where(~holds(col("is_new")) & (is_registration() | col("near_midnight")))
        .select("device_id", *OWN_EXPIRY.order, "user_id", "day", "near_midnight")
    )


def incremental_attribution_merge(
    spark: SparkSession,
    sf_dir: str,
    cutoffs: Sequence[str] = ("2025-03-14 15:00", "2025-03-28"),
) -> DataFrame:
    """Run once per arrival cutoff and once more without a cutoff, and return the combined change log."""
    attribution = IncrementalAttribution(create_scratch_folder(spark, "incremental"))
    events = read_events(spark, sf_dir)
    for cutoff_ms in (*map(epoch_ms, cutoffs), None):
        attribution.run(events, cutoff_ms)
    return attribution.change_log.read().drop("device_id", "day")
