"""Common streaming job configuration: a dedicated directory, a trigger, and state store defaults."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.session import settings
from touchline.storage.files import Folder

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"

# Applied unless already set on the session. Keep state on disk in RocksDB, checkpoint only the changelog, and skip the
# extra lookups needed to track the state row count.
_STREAM_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that resumes from its checkpoint when restarted with the same folder.

    Attributes:
        folder: The directory for the checkpoint and other job data. Must be accessible from every executor.
        every: The trigger interval, such as ``"1 minute"``. If ``None``, the job processes all available data
            and then stops.
    """

    folder: Folder
    every: str | None = None

    @property
    def spark(self) -> SparkSession:
        return self.folder.spark

    @property
    def checkpoint(self) -> Folder:
        return self.folder / "checkpoint"

    def has_begun(self, batch_id: int) -> bool:
        """Return whether Spark has recorded micro-batch ``batch_id`` in the offset log."""
        return (self.checkpoint / "offsets" / str(batch_id)).exists()

    def start(
        self, writer: DataStreamWriter, emits_on_watermark: bool = False
    ) -> StreamingQuery:
        """Start or resume the query. No-data micro-batches run only if ``emits_on_watermark`` is set."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        defaults = {
            key: value
            for key, value in _STREAM_DEFAULTS.items()
            if self.spark.conf.get(key, None) is None
        }
        no_data_batch_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(emits_on_watermark)
        }
        with settings(self.spark, defaults | no_data_batch_conf):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint.path)
                .start()
            )

    def pinned(self, name: str, default_factory: Callable[[], object]):
        """Return a persisted JSON value, computing it on the first start so that it stays the same across restarts."""
        filename = f"{name}.json"
        if not (self.folder / filename).exists():
            self.folder.write_json(filename, default_factory())
        return self.folder.read_json(filename)


def make_idempotent_batch_writer(
    is_written: Callable[[int], bool], write: Callable[[DataFrame, int], object]
) -> Callable:
    """Return a ``foreachBatch`` function that writes each batch unless a previous attempt already wrote it.

    An already written batch is still evaluated, because upstream stateful operators must commit their state for it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_written(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write(batch_df, batch_id)

    return process_batch
