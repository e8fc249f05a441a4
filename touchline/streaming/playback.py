"""Replay historical data through a streaming job, for backtesting and validation against the batch jobs."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, unix_millis
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.frames import union_by_name
from touchline.operators.sides import LEFT, RIGHT, SIDE
from touchline.session import settings
from touchline.sources.events import clicks, registrations
from touchline.sources.tables import SCHEMAS, TOPIC_TABLES, TYPED_TABLES, read_table
from touchline.sources.topics import FolderTopicSource, read_folder_stream
from touchline.storage.scratch import create_scratch_folder
from touchline.streaming.event_time import EventTimeStream
from touchline.streaming.job import StreamJob
from touchline.streaming.layout import StateLayout

MIN_BATCHES_CONF_KEY = "spark.touchline.playback.minInstalments"

_ROWS_PER_CORE = 1_000_000
_MIN_ROWS_PER_FILE = 2_000
_MAX_BATCHES = 200
_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

# A Python worker flushes state updates only with a full batch of output rows. While a task emits no output, all of its
# buffered events therefore stay in the worker's memory, where they cannot spill to disk.
_HELD_ROWS_PER_TASK = 100_000


class Playback:
    """Replays stored tables, unchanged and in arrival order, into directories that a job reads as streaming sources.

    The data is split by arrival time into at least two batches of similar size. The job is restarted for each batch,
    so every replay also exercises checkpoint recovery.

    A job with ``keeps_all_keys`` rewrites most of its state on every batch. Its batch count stays fixed as the input
    grows, because its runtime would otherwise be quadratic in the input size.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        arrival_ms: Column,
        keeps_all_keys: bool = False,
    ):
        self._spark = spark
        self._tables = tables
        self._arrival_ms = arrival_ms
        self._folder = create_scratch_folder(spark, "playback")
        self._inbox = self._folder / "inbox"
        for name in self._tables:
            (self._inbox / name).create()
        self.job = StreamJob(self._folder / "job")

        arrivals_df = union_by_name(
            table.select(arrival_ms.alias("at")) for table in self._tables.values()
        )
        fractions = ", ".join(
            f"{step / _MAX_BATCHES}D" for step in range(_MAX_BATCHES + 1)
        )
        summary_df = arrivals_df.selectExpr(
            "count(*)", f"percentile_approx(at, array({fractions}), 1000)"
        )
        self._rows, quantiles = summary_df.first()
        self._quantiles = quantiles or [0] * (_MAX_BATCHES + 1)
        self._cores = spark.sparkContext.defaultParallelism
        min_batches = int(spark.conf.get(MIN_BATCHES_CONF_KEY, "2"))
        target_batches = (
            min_batches
            if keeps_all_keys
            else max(min_batches, math.ceil(self._rows / self._cores / _ROWS_PER_CORE))
        )
        self._instalments = min(target_batches, _MAX_BATCHES)

    @classmethod
    def of_topics(
        cls, spark: SparkSession, tables_folder: str, keeps_all_keys: bool = False
    ) -> "Playback":
        """Create a replay of the records from both topics."""
        tables = {
            name: read_table(spark, tables_folder, name)
            for name in TOPIC_TABLES.values()
        }
        return cls(spark, tables, unix_millis("appended_at"), keeps_all_keys)

    @classmethod
    def of_typed(
        cls,
        spark: SparkSession,
        tables_folder: str,
        *names: str,
        keeps_all_keys: bool = False,
    ) -> "Playback":
        """Create a replay of the named typed tables (both by default)."""
        tables = {
            name: read_table(spark, tables_folder, name)
            for name in names or TYPED_TABLES.values()
        }
        return cls(spark, tables, col("arrived_ms"), keeps_all_keys)

    def stream(self, name: str) -> DataFrame:
        return read_folder_stream(self._spark, (self._inbox / name).path, SCHEMAS[name])

    def feeds(self) -> list[DataFrame]:
        """Return the click and registration streams from the typed tables, each tagged with its ``side``."""
        events_by_side = {
            LEFT: clicks(self.stream("ad_touches")),
            RIGHT: registrations(self.stream("signups")),
        }
        return [
            events.withColumn(SIDE, lit(side))
            for side, events in events_by_side.items()
        ]

    def events(self) -> DataFrame:
        """Return the union of both :meth:`feeds`."""
        return union_by_name(self.feeds())

    @property
    def topics(self) -> FolderTopicSource:
        return FolderTopicSource(root=self._inbox.path)

    @property
    def layout(self) -> StateLayout:
        """A state layout sized for the input's volume and arrival rate."""
        arrival_iqr_ms = (
            self._quantiles[3 * _MAX_BATCHES // 4] - self._quantiles[_MAX_BATCHES // 4]
        )
        batch_rows = self._rows // self._instalments
        batch_span_ms = 2 * arrival_iqr_ms // self._instalments
        return StateLayout.sized_for(
            batch_rows, batch_span_ms, self._cores, self._instalments
        )

    def _cut_into_instalments(self) -> None:
        steps = range(1, self._instalments)
        bounds = [
            self._quantiles[step * _MAX_BATCHES // self._instalments] for step in steps
        ]
        batch_index = size(
            F.filter(
                lit(bounds).cast("array<bigint>"),
                lambda bound: bound < self._arrival_ms,
            )
        )
        # Write enough files for all cores to read each batch in parallel.
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, self._rows // self._instalments // self._cores // 2
        )

        def write_table(name: str) -> None:
            batched_df = self._tables[name].withColumn("instalment", batch_index)
            writer = batched_df.write.option(
                "maxRecordsPerFile", rows_per_file
            ).partitionBy("instalment")
            writer.parquet((self._folder / name).path)

        with ThreadPoolExecutor(len(self._tables)) as pool:
            list(
                pool.map(
                    inheritable_thread_target(self._spark)(write_table), self._tables
                )
            )

    def run(
        self,
        start: Callable[[], StreamingQuery],
        last: Callable[[], StreamingQuery] | None = None,
        task_rows: int = _ROWS_PER_CORE,
    ) -> None:
        """Replay the batches in order, processing each with ``start``, or with ``last`` for the final batch if given.

        Each stateful task receives at most about ``task_rows`` rows per batch.
        """
        self._cut_into_instalments()
        # Stateful operators cannot change their partition count, so derive it from the batch size up front.
        num_partitions = max(self._cores, self._rows // self._instalments // task_rows)
        for batch_index in range(self._instalments):
            for name in self._tables:
                batch_folder = self._folder / name / f"instalment={batch_index}"
                if batch_folder.exists():
                    batch_folder.rename(self._inbox / name / str(batch_index))
            with settings(
                self._spark, {_SHUFFLE_PARTITIONS_CONF_KEY: str(num_partitions)}
            ):
                query = (
                    last() if last and batch_index == self._instalments - 1 else start()
                )
            query.awaitTermination()

    def run_to_end(self, stream: EventTimeStream) -> None:
        """Replay an event-time stream with :meth:`run`, finalizing it on the last batch."""
        self.run(
            lambda: stream.start(release_when_idle=False),
            stream.finish,
            _HELD_ROWS_PER_TASK,
        )
