"""Compute exact corpus token counts for all context limits at once.

Documents are aggregated into a histogram of token lengths. Cumulative sums over the longer lengths then give totals,
quantiles and token counts after truncation without rescanning the corpus. A corpus of ``n`` tokens has at most
√(2n) + 1 distinct lengths.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from touchline.llm.batches import map_texts
from touchline.llm.bpe import SLICE_BYTES, Vocabulary
from touchline.llm.corpus import select_ids_and_texts
from touchline.llm.totals import with_prefix_sums
from touchline.storage.scratch import materialize


def token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens`` (0 for null or empty text). Other columns are ignored."""
    return map_texts(
        select_ids_and_texts(docs),
        lambda texts: [vocabulary.encode(texts).value_lengths()],
        "n_tokens long",
        SLICE_BYTES,
    )


def length_histogram(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, counting all input rows, including duplicates and null ids.

    ``n_docs`` counts the documents of that length. ``docs_longer`` and ``tokens_longer`` count the longer documents and
    their tokens. ``quantile`` is the fraction of documents at or below that length, and ``truncated_tokens`` is the
    token count after truncating every document to it. ``total_docs`` and ``total_tokens`` are the same in all rows.
    An empty corpus yields no rows.
    """
    length, count = col("n_tokens"), col("n_docs")
    counts_df = materialize(
        token_lengths(docs, vocabulary)
        .groupBy(length)
        .agg(F.count("*").alias("n_docs"))
    )
    total_docs, total_tokens = counts_df.agg(
        F.sum(count), F.sum(count * length)
    ).first()
    cumulative_df = with_prefix_sums(
        counts_df, -length, 10, {"docs_longer": count, "tokens_longer": count * length}
    )
    totals = {
        "total_docs": lit(total_docs).cast("long"),
        "total_tokens": lit(total_tokens).cast("long"),
    }
    return cumulative_df.withColumns(totals).withColumns(
        {
            "quantile": _docs_within_length() / col("total_docs"),
            "truncated_tokens": _tokens_after_truncation(length),
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the documents over each ``context_limit`` (``truncated_docs``) and tokens kept (``truncated_tokens``)."""
    limit = col("context_limit")
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit(list(limits)).cast("array<long>"))
    )
    within_limit = col("n_tokens") <= limit
    # Both values decrease as the length approaches the limit, so min picks the last row within it, which is exact.
    return exploded_df.groupBy(limit).agg(
        F.min(
            when(within_limit, col("docs_longer")).otherwise(col("total_docs"))
        ).alias("truncated_docs"),
        F.min(
            when(within_limit, _tokens_after_truncation(limit)).otherwise(
                limit * col("total_docs")
            )
        ).alias("truncated_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    exploded_df = histogram.withColumn(
        "share", explode(lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded_df.where(col("quantile") >= col("share"))
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _docs_within_length() -> Column:
    return col("total_docs") - col("docs_longer")


def _tokens_after_truncation(limit: Column) -> Column:
    return col("total_tokens") - col("tokens_longer") + limit * col("docs_longer")
