"""Scratch space in the cluster's shared checkpoint folder, where data survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from touchline.session import settings
from touchline.storage.files import Folder

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "made_in_scope", default=None
)


def is_single_node(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's disk."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_single_node(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a folder that is deleted when the enclosing :func:`scratch_scope`, or else the application, exits."""
    folder = (
        Folder(spark, _shared_root(spark)) / f"touchline-{purpose}-{uuid4().hex}"
    ).create()
    created_folders = _scoped_folders.get()
    if created_folders is None:
        fs, path = folder.hadoop()
        fs.deleteOnExit(path)
    else:
        created_folders.append(folder)
    return Folder(spark, folder.uri)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, so that a streaming job does not accumulate them."""
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    This truncates the lineage, keeps generated ids stable, and gives later steps column pruning and accurate size
    statistics.
    """
    table = create_scratch_folder(rows.sparkSession, "table") / "rows"
    rows.write.parquet(table.path)
    return table.read(rows.schema)


class IterationTable:
    """A table carried between loop iterations. Each update materializes a new version and deletes the previous one."""

    def __init__(self, rows: DataFrame):
        self._folder: Folder | None = None
        self.replace(rows)

    def replace(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "loop"
        )
        rows.write.parquet((self._folder / "rows").path)
        self.rows = (self._folder / "rows").read(rows.schema)
        if previous_folder:
            previous_folder.discard()
        return self.rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the context. Cached blocks are recomputed after executor loss."""
    # Without this, a small cached result keeps all of its shuffle partitions and is written as that many files.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
