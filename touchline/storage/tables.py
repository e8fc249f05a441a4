"""Parquet tables that support append, replace and upsert without deleting files from earlier runs.

Each write is a numbered subfolder committed by an atomic rename. A job that fails midway leaves the table unchanged,
and writes are idempotent per batch number. Each table supports one writer at a time.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from touchline.storage.files import Folder, Schema, as_struct, empty_dataframe

BATCH = "batch"


def list_batch_numbers(folder: Folder) -> list[int]:
    """List the numbers of the ``batch=N`` subfolders in ascending order."""
    prefix = f"{BATCH}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in folder.names()
        if name.startswith(prefix)
    )


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered batches. Read all of them as an append-only log, or only the latest as a snapshot."""

    folder: Folder
    schema: Schema
    partition_by: Sequence[str] = ()

    def numbers(self) -> list[int]:
        return list_batch_numbers(self.folder)

    def batch_folder(self, batch_id: int) -> Folder:
        return self.folder / f"{BATCH}={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.batch_folder(batch_id).exists()

    def write(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Write ``df`` as batch ``batch_id``, by default the next one, unless that batch already exists.

        ``check`` receives the staged rows and can raise to abort the commit.
        """
        if batch_id is None:
            batch_id = max(self.numbers(), default=-1) + 1
        if self.has(batch_id):
            return batch_id
        with self.folder.publishing(f"{BATCH}={batch_id}") as staging:
            df.select(as_struct(self.schema).names).write.parquet(
                staging.path, "append", list(self.partition_by)
            )
            if check:
                check(staging.read(self.schema))
        return batch_id

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), with the batch number in the ``batch`` column."""
        batch_ids = self.numbers() if batch_ids is None else batch_ids
        schema = as_struct(self.schema)[:].add(BATCH, "long")
        if not batch_ids:
            return empty_dataframe(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(self.batch_folder(batch_id).path for batch_id in batch_ids)
        ).select(schema.names)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default)."""
        return self.read_numbered(batch_ids).drop(BATCH)

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self.read(self.numbers()[-1:])


@dataclass(frozen=True)
class Export:
    """A table for downstream systems, at the stable path :attr:`current`, which holds only the latest export.

    Previous exports are archived under ``_replaced``, which readers ignore.
    """

    folder: Folder
    schema: Schema
    partition_by: Sequence[str] = ()

    @property
    def current(self) -> Folder:
        return self.folder / "current"

    def replace(
        self, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Publish ``df`` and return the written rows. ``check`` can raise to abort the commit."""
        with self.folder.publishing("current") as staging:
            df.select(as_struct(self.schema).names).write.parquet(
                staging.path, "append", list(self.partition_by)
            )
            if check:
                check(staging.read(self.schema))
            if self.current.exists():
                self.current.rename(self.folder / "_replaced" / str(time.time_ns()))
        return self.read()

    def read(self) -> DataFrame:
        return self.current.read(self.schema)


def keep_latest_by_key(*key_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a :class:`KeyedTable` merge function that keeps the latest row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*key_columns, BATCH)
        ]
        return (
            df.groupBy(*key_columns)
            .agg(max_by(struct(*value_columns), BATCH).alias("newest"))
            .select(*key_columns, "newest.*")
        )

    return merge


class KeyedTable:
    """A merge-on-read table with one row per key, updated by upserts.

    ``merge`` reduces the rows of each key to one; its input has the batch number in the ``batch`` column. Upserts are
    stored as deltas next to the base batch and merged on read. They are compacted once their relative size or count
    reaches a threshold, so frequent small upserts do not rewrite a large table. Batches written by this instance are
    deleted one compaction after they were superseded, which gives in-flight readers time to finish.
    """

    FOLD_AT_SHARE = 0.25
    FOLD_AT_COUNT = 200

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        self._schema = as_struct(schema)
        self._merge = merge
        self._merged = BatchTable(folder / "merged", self._schema, partition_by)
        self._upserts = BatchTable(folder / "upserts", self._schema, partition_by)
        self._written: list[tuple[BatchTable, int]] = []

    def has(self, batch_id: int) -> bool:
        """Return whether upsert ``batch_id`` or a later one has been committed."""
        base_ids, delta_ids = self._parts()
        return any(batch_id <= committed_id for committed_id in (*base_ids, *delta_ids))

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        needed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Upsert ``df``, which has at most one row per key, as ``batch_id`` or the next batch. Idempotent per batch.

        If this triggers a compaction, only the rows selected by ``needed`` are retained.
        """
        base_ids, delta_ids = self._parts()
        latest_id = max(base_ids + delta_ids, default=-1)
        batch_id = latest_id + 1 if batch_id is None else batch_id
        if not base_ids:
            self._write(self._merged, df, batch_id)
        elif batch_id > latest_id:
            self._write(self._upserts, df, batch_id)
            if self._worth_folding(base_ids[0], [*delta_ids, batch_id]):
                self._write(
                    self._merged,
                    needed(self._read(base_ids, [*delta_ids, batch_id])),
                    batch_id,
                )
                self._remove_written_before(base_ids[0])

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self._read(*self._parts())

    def _write(self, table: BatchTable, df: DataFrame, batch_id: int) -> None:
        self._written.append((table, table.write(df, batch_id)))

    def _remove_written_before(self, batch_id: int) -> None:
        while self._written[0][1] < batch_id:
            table, obsolete_id = self._written.pop(0)
            table.batch_folder(obsolete_id).discard()

    def _parts(self) -> tuple[list[int], list[int]]:
        """Return the batch numbers of the latest base batch, if any, and of the deltas written after it."""
        base_ids = self._merged.numbers()[-1:]
        return base_ids, [
            batch_id for batch_id in self._upserts.numbers() if batch_id > base_ids[0]
        ]

    def _read(self, base_ids: list[int], delta_ids: list[int]) -> DataFrame:
        if not delta_ids:
            return self._merged.read(base_ids)
        df = self._merged.read_numbered(base_ids).unionByName(
            self._upserts.read_numbered(delta_ids)
        )
        return self._merge(df).select(self._schema.names)

    def _worth_folding(self, base_id: int, delta_ids: list[int]) -> bool:
        if len(delta_ids) >= self.FOLD_AT_COUNT:
            return True
        delta_bytes = sum(
            self._upserts.batch_folder(batch_id).size() for batch_id in delta_ids
        )
        return (
            delta_bytes
            >= self.FOLD_AT_SHARE * self._merged.batch_folder(base_id).size()
        )
