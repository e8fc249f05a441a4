"""Incrementally updated user profiles with each user's first and latest attributed creative."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, unix_millis

from touchline.credit import stored_attributions
from touchline.functions.clock import epoch_ms
from touchline.sinks.index import DOCUMENT_FIELDS, DOCUMENT_SCHEMA
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import create_scratch_folder
from touchline.storage.tables import BatchTable, KeyedTable

_CREDIT_TYPE = "struct<ts:bigint, creative_id:string, country:string>"
_PROFILE_SCHEMA = (
    f"user_id bigint, first {_CREDIT_TYPE}, last {_CREDIT_TYPE}, attributions bigint"
)


def _merge_profiles(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("attributions").alias("attributions"),
    )


class UserProfiles:
    """A persisted profile table that is unaffected by load order or by duplicates across loads."""

    def __init__(self, folder: Folder):
        self._counted = BatchTable(folder / "counted", DOCUMENT_SCHEMA)
        self._profiles = KeyedTable(
            folder / "profiles", _PROFILE_SCHEMA, _merge_profiles
        )

    def load(self, index_docs: DataFrame, load_no: int) -> None:
        """Upsert the attributions in ``index_docs``, deduplicated against earlier loads. Idempotent per ``load_no``."""
        batch_ids = self._counted.numbers()
        if load_no not in batch_ids:
            if batch_ids and load_no < batch_ids[-1]:
                raise ValueError(f"load {load_no} comes after load {batch_ids[-1]}")
            new_df = stored_attributions(index_docs).join(
                self._counted.read(batch_ids), list(DOCUMENT_FIELDS), "anti"
            )
            batch_ids.append(self._counted.write(new_df, load_no))
        for batch_id in batch_ids:
            if not self._profiles.has(batch_id):
                attribution = struct("ts", "creative_id", "country")
                profile_cols = {
                    "first": attribution,
                    "last": attribution,
                    "attributions": lit(1),
                }
                self._profiles.upsert(
                    _merge_profiles(
                        self._counted.read([batch_id]).withColumns(profile_cols)
                    ),
                    batch_id,
                )

    def read(self) -> DataFrame:
        return self._profiles.read().selectExpr(
            "user_id",
            "first.creative_id AS first_creative_id",
            "first.ts AS first_ts",
            "last.creative_id AS last_creative_id",
            "last.country AS last_country",
            "last.ts AS last_ts",
            "attributions",
        )


def user_attribution_upsert(
    spark: SparkSession,
    sf_dir: str,
    cutoffs: Sequence[str] = ("2025-01-01", "2025-03-01"),
) -> DataFrame:
    """Load the documents indexed before each of ``cutoffs``, then the remainder, and return the profiles."""
    index_docs = read_table(spark, sf_dir, "index_docs")
    assigned_load = sum(
        (
            (unix_millis("indexed_at") >= epoch_ms(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )
    profiles = UserProfiles(create_scratch_folder(spark, "profiles"))
    for load_no in range(len(cutoffs) + 1):
        profiles.load(index_docs.where(assigned_load == load_no), load_no)
    return profiles.read()
