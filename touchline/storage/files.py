"""File operations on any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from touchline.functions.frames import quoted

Schema = StructType | str


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in as_struct(schema)
    ]
    return spark.range(1).select(null_columns).limit(0)


@dataclass(frozen=True)
class Folder:
    """A folder identified by a path or URI. It does not have to exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        sc = self.spark.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def names(self) -> list[str]:
        """List the names of this folder's direct children."""
        fs, path = self.hadoop()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def rename(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist."""
        (fs, path), (_, target_path) = self.hadoop(), target.hadoop()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def discard(self) -> None:
        """Delete recursively. Use only on staging, scratch or state folders that the caller created in this run."""
        fs, path = self.hadoop()
        fs.delete(path, True)

    def draft(self) -> "Folder":
        """Create a staging subfolder that Spark ignores when reading this folder."""
        return (self / f"_draft-{uuid4().hex}").create()

    @contextmanager
    def publishing(self, name: str) -> Iterator["Folder"]:
        """Yield a staging folder and rename it to the child ``name`` if the block succeeds."""
        staging = self.draft()
        yield staging
        staging.rename(self / name)

    def write_json(self, name: str, value: object) -> None:
        """Atomically write a small JSON document to the new file ``name``."""
        staging = self / f"_draft-{uuid4().hex}"
        fs, path = staging.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        staging.rename(self / name)

    def read_json(self, name: str):
        fs, path = (self / name).hadoop()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def read(self, schema: Schema) -> DataFrame:
        """Read this folder as Parquet, or return an empty DataFrame if it does not exist."""
        schema = as_struct(schema)
        if not self.exists():
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*map(quoted, schema.names))
        )
