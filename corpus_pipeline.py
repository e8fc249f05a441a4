"""Pipeline from raw documents to token IDs: filter, deduplicate, redact PII, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and processes the
full output of the previous stage. All stages but the last preserve their input columns, including any extra ones.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from touchline.llm import bpe, jaccard, mixing, pii, quality_rules
from touchline.llm.corpus import read_documents, read_labels
from touchline.llm.queries import SOURCE_WEIGHTS
from touchline.operators.skew import spread
from touchline.storage.scratch import IterationTable


def filter_by_quality_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter documents with quality rules learned from the stored labelled data. Null and empty texts are dropped."""
    rules = quality_rules.learn_quality_rules(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return quality_rules.filter_passing_documents(docs, rules)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per group of exact or near duplicates. Texts with no words are all kept."""
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type and recompute ``n_chars``. Null text stays null."""
    return pii.redact(spread(docs)).withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights. Texts with no words are dropped."""
    return mixing.mixed_rows(
        docs, mixing.MixConfig(mixing.round_robin_weights(*SOURCE_WEIGHTS))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``n_tokens`` per row, including duplicates. Null or empty text has no tokens."""
    return bpe.encode(docs, bpe.Vocabulary.load()).withColumn(
        "n_tokens", size("ids").cast("long")
    )


STAGES = [
    ("quality_rules", filter_by_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in shared scratch storage."""
    first_stage, *remaining_stages = (stage for _, stage in STAGES)
    result = IterationTable(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for stage in remaining_stages:
        result.replace(stage(spark, result.rows, sf_dir))
    return result.rows
