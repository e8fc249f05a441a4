"""Deduplication, reconciliation and rollover for an index whose documents were written without ids."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    format_string,
    least,
    lit,
    month,
    struct,
    unix_millis,
    when,
    year,
)

from touchline.credit import OWN_EXPIRY, attribute
from touchline.functions.clock import utc_day
from touchline.functions.frames import first_matching_label, union_by_name
from touchline.sinks.index import DOCUMENT_FIELDS
from touchline.sources.events import read_events
from touchline.sources.tables import SCHEMAS, read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from touchline.storage.tables import Export

ARCHIVE_AFTER_MONTHS = 3


@dataclass(frozen=True)
class DeduplicationResult:
    """The retained documents, each with its original number of ``copies``, and the ids of the removed duplicates."""

    survivors: DataFrame
    removed_ids: DataFrame


def deduplicate(index_docs: DataFrame, folder: Folder) -> DeduplicationResult:
    """Deduplicate documents, keeping the earliest copy, and write the cleaned index and the removed ids."""
    cleaned_export = Export(
        folder / "cleaned", f"{SCHEMAS['index_docs']}, copies bigint"
    )
    removed_export = Export(folder / "removed_ids", "doc_id string")
    earliest = F.min(struct("indexed_at", "doc_id")).alias("earliest")
    groups = index_docs.groupBy(*DOCUMENT_FIELDS).agg(
        earliest, count("*").alias("copies")
    )
    with scratch_scope():
        # The cleaned index is replaced last, since it may be the input.
        deduplicated = materialize(groups.select("*", "earliest.*").drop("earliest"))
        removed_ids = removed_export.replace(
            index_docs.join(deduplicated, "doc_id", "anti")
        )
        return DeduplicationResult(cleaned_export.replace(deduplicated), removed_ids)


def _month_number(day: Column) -> Column:
    return year(day) * 12 + month(day)


def roll_over(index_docs: DataFrame, folder: Folder) -> DataFrame:
    """Write the documents to ``folder/current``, partitioned by ``tier`` and monthly ``index_name``, and read them back.

    The new output replaces the previous one only if every monthly index's document count matches the source.
    """
    latest_month = index_docs.select(
        _month_number(utc_day(unix_millis(F.max("indexed_at"))))
    ).first()[0]
    day = utc_day(coalesce("ts", unix_millis("indexed_at")))
    should_archive = lit(latest_month) - _month_number(day) >= ARCHIVE_AFTER_MONTHS
    routed = index_docs.withColumns(
        {
            "index_name": format_string(
                "attributions_%04d_%02d", year(day), month(day)
            ),
            "tier": when(should_archive, "archive").otherwise("live"),
        }
    )

    def validate_counts(written: DataFrame) -> None:
        deltas = union_by_name(
            [
                routed.withColumn("surplus", lit(-1)),
                written.withColumn("surplus", lit(1)),
            ]
        )
        per_index = deltas.groupBy("tier", "index_name").agg(
            F.sum("surplus").alias("surplus")
        )
        mismatch = per_index.where("surplus != 0").first()
        if mismatch:
            raise RuntimeError(
                f"{mismatch.index_name} was written with {mismatch.surplus:+d} documents"
            )

    export = Export(folder, routed.schema, partition_by=("tier", "index_name"))
    return export.replace(routed.hint("rebalance", "index_name"), check=validate_counts)


def index_deduplicate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the index documents without the duplicates created by replays."""
    return deduplicate(
        read_table(spark, sf_dir, "index_docs"),
        create_scratch_folder(spark, "deduplicate"),
    ).survivors


def index_monthly_rollover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the index into monthly indices and report the size and tier of each."""
    stored = roll_over(
        read_table(spark, sf_dir, "index_docs"),
        create_scratch_folder(spark, "rollover"),
    )
    return stored.groupBy("index_name", "tier").agg(
        count("*").alias("documents"),
        count_distinct("user_id").alias("users"),
        F.max("indexed_at").alias("last_indexed_at"),
    )


def index_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the index against attributions recomputed from the feeds, by user and registration time."""
    recomputed = attribute(read_events(spark, sf_dir), OWN_EXPIRY).withColumn(
        "stored", lit(False)
    )
    stored = (
        read_table(spark, sf_dir, "index_docs")
        .dropna(subset=["user_id", "ts"])
        .withColumn("stored", lit(True))
    )
    per_registration = (
        union_by_name([recomputed, stored])
        .groupBy(*DOCUMENT_FIELDS)
        .agg(
            count_if(~col("stored")).alias("pairs"),
            count_if("stored").alias("documents"),
        )
        .groupBy("user_id", "ts")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.sum("documents").alias("documents"),
            bool_or(least("pairs", "documents") == 0).alias("credit_on_one_side"),
        )
    )
    problems = {
        "missing": col("documents") == 0,
        "index_only": col("pairs") == 0,
        "conflicting": col("credit_on_one_side"),
        "miscounted": col("pairs") != col("documents"),
    }
    return per_registration.select(
        "user_id",
        "ts",
        "pairs",
        "documents",
        first_matching_label(problems, "ok").alias("status"),
    )
