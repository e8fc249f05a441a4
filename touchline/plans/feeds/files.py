"""Load the feeds' text files into typed tables and quarantine malformed lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from touchline.functions.frames import union_by_name
from touchline.operators.skew import lookup_join
from touchline.rules import COUNTRIES, REGISTRATION_PATHS
from touchline.sources.messages import (
    FILTERED,
    FORMATS,
    KEPT,
    AdMessages,
    Formats,
    GatewayMessages,
    MessageFormat,
    is_accepted,
    is_rejected,
    validate_feeds,
)
from touchline.sources.tables import LINE_TABLES, read_feeds, read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder, scratch_scope
from touchline.storage.tables import BATCH, BatchTable, Export


class LoadedFiles:
    """Accepted messages from all loaded files. Reloading a file replaces its rows, even if it now yields none."""

    def __init__(self, folder: Folder, message_format: MessageFormat):
        self._messages = message_format
        self._rows = BatchTable(
            folder / "rows",
            f"file_name string, line_no bigint, {message_format.event_schema}",
        )
        self._files = BatchTable(folder / "files", "file_name string")

    def load(self, lines: DataFrame) -> None:
        """Load complete files, given as numbered lines. The load is committed once its file manifest is written."""
        batch_id = self._rows.write(self._messages.judge(lines).where(is_accepted()))
        self._files.write(lines.select("file_name").distinct(), batch_id)

    def read(self) -> DataFrame:
        batch_ids = self._files.numbers()
        if len(batch_ids) <= 1:
            return self._rows.read(batch_ids)
        latest_loads = (
            self._files.read_numbered()
            .groupBy("file_name")
            .agg(F.max(BATCH).alias(BATCH))
        )
        return lookup_join(
            self._rows.read_numbered(batch_ids),
            latest_loads,
            ["file_name", BATCH],
            "semi",
        ).drop(BATCH)


def quarantine(
    feeds: Mapping[str, DataFrame], folder: Folder, formats: Formats = FORMATS
) -> DataFrame:
    """Overwrite ``folder/current`` with both feeds' rejected lines, partitioned by feed and reason, and return them.

    The output is published only if the accepted, filtered and rejected row counts reconcile with the input.
    """
    schema = (
        "feed string, file_name string, line_no bigint, reason string, line_text string"
    )
    source_cols = (
        when(is_rejected(), col(name)).alias(name)
        for name in ("file_name", "line_no", "line_text")
    )
    observations = {feed: Observation() for feed in feeds}
    observed_feeds = {
        feed: df.observe(observations[feed], count("*").alias("lines"))
        for feed, df in feeds.items()
    }
    with scratch_scope():
        validated = materialize(
            validate_feeds(observed_feeds, formats).select(
                "feed", "verdict", *source_cols
            )
        )
        input_count = sum(
            observation.get.get("lines", 0) for observation in observations.values()
        )

        def reconcile_counts(staged_df: DataFrame) -> None:
            output_count = union_by_name(
                [validated.where(col("verdict").isin(KEPT, FILTERED)), staged_df]
            ).count()
            if output_count != input_count:
                raise RuntimeError(
                    f"{input_count} lines were read, but {output_count} were kept, filtered or rejected"
                )

        rejected = validated.where(is_rejected()).withColumnRenamed("verdict", "reason")
        return Export(folder, schema, partition_by=("feed", "reason")).replace(
            rejected, check=reconcile_counts
        )


def ingest_ad_clicks(
    spark: SparkSession, sf_dir: str, countries: Sequence[str] = COUNTRIES
) -> DataFrame:
    """Load eligible clicks from the ad files into a typed table, with each click's source file and line number."""
    table = LoadedFiles(create_scratch_folder(spark, "clicks"), AdMessages(countries))
    table.load(read_table(spark, sf_dir, "ad_lines"))
    return table.read()


def ingest_registrations(
    spark: SparkSession, sf_dir: str, paths: Sequence[str] = REGISTRATION_PATHS
) -> DataFrame:
    """Extract registrations from the message envelopes in the gateway files and load them into a typed table."""
    table = LoadedFiles(
        create_scratch_folder(spark, "registrations"), GatewayMessages(paths)
    )
    table.load(read_table(spark, sf_dir, "gateway_lines"))
    return table.read()


def feed_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both feeds' malformed lines with their reason and source, excluding lines filtered by business rules."""
    return quarantine(
        read_feeds(spark, sf_dir, LINE_TABLES),
        create_scratch_folder(spark, "quarantine"),
    )
