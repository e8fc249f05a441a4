"""Readers and sampling helpers for the corpus and its quality labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from touchline.functions.frames import holds, quoted
from touchline.operators.skew import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint",
}


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return _read(spark, corpus_dir, "documents")


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, where ``quality`` is 1 for high-quality documents and 0 for low-quality ones."""
    return _read(spark, corpus_dir, "labels")


def _read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet"
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``good``.

    Null ids, null labels and ids with conflicting labels are excluded. If an id has several texts, the minimum is used.
    """
    valid_df = labels_df.where(
        holds(col("doc_id").isNotNull() & col("quality").isin(0, 1))
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .where(col("quality").isin(0, 1))
    )
    sampled_df = consistent_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled_df = docs_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    return labelled_df.groupBy("doc_id", (col("quality") == 1).alias("good")).agg(
        F.min("text").alias("text")
    )


def select_ids_and_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with enough partitions to use every core."""
    return spread(docs_df).select("doc_id", "text")


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Return a seeded hash of all columns that is deterministic across partitions and runs."""
    values = [col(quoted(name)).cast("string") for name in df.columns]
    return xxhash64(lit(seed), *values, *(value.isNull() for value in values))
