"""Erasure of users past the retention period, including clicks from devices linked only to those users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit, unix_millis

from touchline.functions.clock import epoch_ms
from touchline.functions.frames import union_by_name
from touchline.operators.skew import lookup_join
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from touchline.storage.tables import BatchTable

RETENTION_CUTOFF_MS = epoch_ms("2025-03-10")

# Tables that contain personal data, mapped to their row id columns.
ROW_ID_COLUMNS = {
    "index_docs": "doc_id",
    "signups": "signup_id",
    "ad_touches": "touch_id",
}


def rows_to_erase(tables: Mapping[str, DataFrame], cutoff_ms: int) -> DataFrame:
    """Return the ``table_name`` and ``row_id`` of every row to erase.

    A user with a positive id is dormant if all their registrations and index documents arrived before the cutoff. Those
    rows are erased, along with pre-cutoff clicks from devices that have at least one user and only dormant users.
    """
    documents, signups = (
        tables[name].where("user_id > 0") for name in ("index_docs", "signups")
    )
    activity = union_by_name(
        [signups, documents.withColumn("arrived_ms", unix_millis("indexed_at"))]
    )
    users = materialize(
        activity.groupBy("user_id").agg(
            (F.max("arrived_ms") < cutoff_ms).alias("dormant")
        )
    )
    signup_status = materialize(
        lookup_join(
            signups.select("signup_id", "user_id", "device_id"), users, ["user_id"]
        )
    )

    devices = (
        signup_status.where("device_id != ''")
        .groupBy("device_id")
        .agg(bool_and("dormant").alias("abandoned"))
    )
    old_clicks = (
        tables["ad_touches"]
        .where(col("arrived_ms") < cutoff_ms)
        .select("touch_id", "device_id")
    )
    deletes_by_table = {
        "index_docs": lookup_join(
            documents.select("doc_id", "user_id"),
            users.where("dormant"),
            ["user_id"],
            "semi",
        ),
        "signups": signup_status.where("dormant"),
        "ad_touches": lookup_join(
            old_clicks, devices.where("abandoned"), ["device_id"], "semi"
        ),
    }
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            col(ROW_ID_COLUMNS[name]).cast("string").alias("row_id"),
        )
        for name, df in deletes_by_table.items()
    )


class RetainedTables:
    """Personal data tables with erasures applied, plus a log of erased row ids that contains no user or device ids.

    Each table is read from its input until the first erasure writes the retained rows, so the rows it erases never
    reach ``folder``. Later erasures delete superseded versions only if this instance wrote them. The job does not own
    the inputs or versions from earlier runs and never deletes them: :meth:`left_behind` lists the latter for cleanup.
    """

    def __init__(self, inputs: Mapping[str, DataFrame], folder: Folder):
        self._inputs = inputs
        self._log = BatchTable(
            folder / "log", "table_name string, row_id string", ["table_name"]
        )
        self._tables = {
            name: BatchTable(folder / name, inputs[name].schema)
            for name in ROW_ID_COLUMNS
        }
        self._written: dict[str, Folder] = {}

    @classmethod
    def of_stored(cls, tables_folder: str, folder: Folder) -> "RetainedTables":
        return cls(
            {
                name: read_table(folder.spark, tables_folder, name)
                for name in ROW_ID_COLUMNS
            },
            folder,
        )

    def read(self, name: str) -> DataFrame:
        return (
            self._tables[name].read_last()
            if self._tables[name].numbers()
            else self._inputs[name]
        )

    def erase(self, cutoff_ms: int) -> DataFrame:
        """Erase the users who are dormant at the cutoff and return the log entries for that cutoff.

        Erasures go to a write-ahead log, with the cutoff as the batch number, before being applied to the tables. A
        retried or resumed run therefore never computes dormancy from partially erased tables.
        """
        self._follow_log()
        if not self._log.has(cutoff_ms):
            with scratch_scope():
                self._log.write(
                    rows_to_erase(
                        {name: self.read(name) for name in ROW_ID_COLUMNS}, cutoff_ms
                    ),
                    cutoff_ms,
                )
            self._follow_log()
        return self._log.read([cutoff_ms])

    def left_behind(self) -> list[Folder]:
        """List superseded versions and uncommitted writes from earlier runs, which may still contain erased rows."""
        current = [
            table.batch_folder(version)
            for table in self._tables.values()
            for version in table.numbers()[-1:]
        ]
        stored = (
            table.folder / name
            for table in self._tables.values()
            for name in sorted(table.folder.names())
        )
        return [folder for folder in stored if folder not in current]

    def _follow_log(self) -> None:
        for name, table in self._tables.items():
            versions = table.numbers()
            pending = [
                cutoff
                for cutoff in self._log.numbers()
                if not versions or cutoff > versions[-1]
            ]
            if not pending:
                continue
            df = self.read(name)
            deletes = self._log.read(pending).where(col("table_name") == name)
            table.write(
                df.join(
                    deletes,
                    df[ROW_ID_COLUMNS[name]].cast("string") == deletes["row_id"],
                    "anti",
                ),
                pending[-1],
            )
            if name in self._written:
                self._written[name].discard()
            self._written[name] = table.batch_folder(pending[-1])


def dormant_user_erasure(
    spark: SparkSession, sf_dir: str, cutoff_ms: int = RETENTION_CUTOFF_MS
) -> DataFrame:
    """Erase dormant users and return the log of erased index documents, registrations and clicks."""
    return RetainedTables.of_stored(
        sf_dir, create_scratch_folder(spark, "erasure")
    ).erase(cutoff_ms)
