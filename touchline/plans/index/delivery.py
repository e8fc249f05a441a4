"""Index sink stages: serialized documents, bulk request items and the resulting index contents."""

from pyspark.sql import DataFrame, SparkSession

from touchline.credit import BY_ARRIVAL, attribute
from touchline.sinks.index import (
    bulk_actions,
    index_documents,
    document_json,
    folder_index,
    read_index,
)
from touchline.sources.events import read_events
from touchline.sources.tables import read_table
from touchline.storage.scratch import create_scratch_folder


def attribution_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute events in arrival order and serialize each attribution as a JSON document."""
    return attribute(read_events(spark, sf_dir), BY_ARRIVAL).select(
        "signup_id", document_json().alias("document")
    )


def index_bulk_items(
    spark: SparkSession, sf_dir: str, index: str = "attributions"
) -> DataFrame:
    """Build the bulk action and document lines for writing each stored document to ``index`` under its id."""
    return bulk_actions(read_table(spark, sf_dir, "index_docs"), index)


def index_bulk_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bulk load the stored documents into a new index and return its contents."""
    target = folder_index(create_scratch_folder(spark, "delivery"))
    index_documents(read_table(spark, sf_dir, "index_docs"), target)
    return read_index(spark, target)
