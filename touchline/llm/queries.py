"""Per-document report queries that run the corpus operators on the ``documents`` table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from touchline.llm import (
    bpe,
    jaccard,
    licenses,
    mixing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    token_counts,
)
from touchline.llm.corpus import select_ids_and_texts, read_documents, read_labels
from touchline.storage.scratch import create_scratch_folder

SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
FOLDS = 5
MIN_QUALITY_SCORE = 0.3


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII in each document: counts and a digest of the core spans, plus all spans and their scores."""

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    def count_core_spans(kind: str) -> Column:
        return (
            size(F.filter(core_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    core_spans = F.filter("spans", lambda span: span["core"])
    return pii.find_spans(select_ids_and_texts(read_documents(spark, sf_dir))).select(
        "doc_id",
        *map(count_core_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(core_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        concat_ws(",", col("spans.score").cast("array<string>")).alias("scores"),
    )


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's statistics, whether it passes the quality rules, and the first learned rule it matches."""
    docs = read_documents(spark, sf_dir)
    evaluated_df = quality_rules.judge(
        docs, quality_rules.learn_quality_rules(docs, read_labels(spark, sf_dir))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated_df.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per token length, with its quantile and the tokens retained when truncating to that length."""
    return token_counts.length_histogram(
        read_documents(spark, sf_dir), bpe.Vocabulary.load()
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards with balanced row counts, and report the contents of the written files."""
    written_df = sharding.write_shards(
        read_documents(spark, sf_dir),
        create_scratch_folder(spark, "shards") / "corpus",
        SHARDS,
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return written_df.select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def neighbour_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's quality score. Labels from one of the five folds are held out for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    docs = read_documents(spark, sf_dir)
    scored_df = quality_classifier.score(
        docs,
        quality_classifier.fit(docs, read_labels(spark, sf_dir).where(~is_held_out)),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's confirmed licenses, plus all its notices and their wording differences as JSON."""
    return licenses.scan_licenses(read_documents(spark, sf_dir)).select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        concat_ws(",", "licenses").alias("licenses"),
        to_json("notices").alias("notices"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate group and how many documents share 75% of five-word shingles with it."""
    return jaccard.similarity_groups(read_documents(spark, sf_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampled word count and assigned shards in a mix of the same size as the corpus."""
    usage_df = mixing.document_usage(
        read_documents(spark, sf_dir),
        mixing.MixConfig(mixing.round_robin_weights(*SOURCE_WEIGHTS)),
    )
    shards = concat_ws(",", col("shards").cast("array<string>")).alias("shards")
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", shards)


def byte_pair_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load()
    return bpe.decode(
        bpe.encode(read_documents(spark, sf_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
