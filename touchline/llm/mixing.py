"""Mixing sources to target weights, with built-in functions only.

Each source's documents are put in a seeded order, repeated as often as its target needs, and cut into blocks of about
equally many words. The exact numbers of blocks are split among the output shards by a tree of multivariate
hypergeometric draws. Each shard then takes that many blocks from a permutation of the source's blocks, none of which
another shard gets, and shuffles its documents. All of this is planned on ids and sizes; texts move only at the end.
The targets and quotas, one row or number per source, are worked out in one task.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.llm.corpus import row_hash
from touchline.llm.expressions import sanitize_text, words
from touchline.llm.hypergeometric import split_quotas
from touchline.llm.totals import with_prefix_sums
from touchline.operators.skew import lookup_join, spread
from touchline.storage.scratch import materialize

# Multiplying by this prime permutes the numbers modulo any quota below it.
_STRIDE = 2_654_435_761

# A source is put in order in 4,096 stretches of the 64-bit hash, so that a large one is spread over many tasks.
_BAND_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """What to mix. Sizes are in words.

    ``weight`` is an expression of ``source`` and ``source_no``, its place by code point from 0, with null last. The
    sources share ``budget`` times the size of the corpus by weight. None gives more than ``max_repeats`` times its own
    size; what it cannot give is shared by weight among the others.
    """

    weight: Column
    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 1 << 14
    shard_words: int = 1 << 22
    min_shards: int = 8
    seed: int = 0


def weights_by_name(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Column:
    named = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*named, lit(float(otherwise)))


def round_robin_weights(*weights: float) -> Column:
    """The given weights, over and over, for the sources in their order."""
    return get(
        lit([float(weight) for weight in weights]), col("source_no") % len(weights)
    )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as it is drawn, with its ``shard`` and its ``slot`` there.

    Documents stay whole, so a source misses its target by at most half its longest document. The null source is a
    source. A text that is null or has no word is never drawn. Rows with a null id and repeated rows are documents like
    any other. The result depends only on the rows and the recipe. Columns named ``shard`` or ``slot`` are replaced.
    """
    return _build_mixed_corpus(docs.drop("shard", "slot"), recipe).select(
        "row.*", "shard", "slot"
    )


def mixed_rows(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The rows of :func:`mix` with just the columns of ``docs``. Each shard lies in one partition, in its order."""
    return (
        _build_mixed_corpus(docs, recipe)
        .sortWithinPartitions("shard", "slot")
        .select("row.*")
    )


def document_usage(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """What :func:`mix` does with each row of ``docs``.

    The columns are ``doc_id``, its ``size``, ``source``, ``source_size``, the source's ``target``, the words ``taken``
    with repeats counted, and the ``shards`` that the copies go to.
    """
    described = ["identity", "size", "source", "source_size", "target"]
    shards = sort_array(collect_list("shard")).alias("shards")
    used = _build_sampling_plan(docs, recipe).groupBy(*described, "place").agg(shards)
    return used.select(
        "identity.doc_id",
        *described[1:],
        (col("size") * F.size("shards")).alias("taken"),
        "shards",
    )


def _row_key(docs: DataFrame, recipe: MixConfig) -> Column:
    """Its fields are nullable, as they are once stored. Otherwise a join would cast it and shuffle the texts again."""
    fields = (
        StructType().add("doc_id", docs.schema["doc_id"].dataType).add("hash", "long")
    )
    return struct("doc_id", row_hash(docs, recipe.seed)).cast(fields).alias("identity")


def _build_mixed_corpus(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    drawn = _build_sampling_plan(docs, recipe).where(col("shard").isNotNull())
    distinct_rows = docs.select(
        _row_key(docs, recipe), struct("*").alias("row")
    ).dropDuplicates(["identity"])
    in_shard = Window.partitionBy("shard").orderBy(
        xxhash64("identity", "middle"), "source_no", "middle"
    )
    return drawn.join(distinct_rows, "identity").withColumn(
        "slot", row_number().over(in_shard).cast("long") - 1
    )


def _build_sampling_plan(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """A row for each copy of a document, with its ``shard``; one with a null shard for a document that is not drawn."""
    docs = spread(docs)
    size = F.size(words(sanitize_text("text"))).cast("long")
    # As the field of a struct, a null source is equal to itself in a join.
    ledger = materialize(
        docs.select(
            _row_key(docs, recipe), struct("source").alias("origin"), size.alias("size")
        )
    )
    sources = materialize(_compute_source_targets(ledger, recipe))

    sums = {"place": lit(1), "offset": col("size")}
    described = lookup_join(ledger, sources, ["origin"])
    ordered = with_prefix_sums(
        described, col("identity.hash"), _BAND_BITS, sums, within=["source_no"]
    )

    # A copy belongs to the block that holds its middle word, and is drawn if that word lies within the target.
    first_middle = col("offset") + shiftright("size", 1)
    middles = array(
        *(
            first_middle + repeat * col("source_size")
            for repeat in range(recipe.max_repeats)
        )
    )
    within_target = F.filter(
        middles, lambda middle: (col("size") > 0) & (middle < F.round("target"))
    )
    copies = ordered.withColumn("middle", explode_outer(within_target))
    # Documents that are not drawn get distinct numbers that no block has, or they would all meet in one task.
    block = coalesce(floor(col("middle") / recipe.block_words), -1 - col("place"))
    return copies.withColumn("block", block).join(
        _assign_blocks_to_shards(sources, recipe), ["source_no", "block"], "left"
    )


def _compute_source_targets(ledger: DataFrame, recipe: MixConfig) -> DataFrame:
    """One row per source, with its ``target`` in words and its ``quota`` of blocks."""
    sized = (
        ledger.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "origin.source")
    )
    numbered = sized.withColumn(
        "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    weighted = numbered.withColumn(
        "weight", greatest(recipe.weight.cast("double"), lit(0.0))
    )

    # Sources reach their limits in this order. If just those before one did, the others would get this many words for
    # a unit of weight. No such guess is too high and one is right, so the true rate is the greatest.
    weight = col("weight")
    limit = col("source_size") * recipe.max_repeats
    by_room = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "source_no")
    everything = by_room.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    words_left = recipe.budget * F.sum("source_size").over(everything) - (
        F.sum(limit).over(by_room) - limit
    )
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(by_room) + weight
    guessed = weighted.withColumn(
        "rate", when(weight > 0, words_left / weight_left).otherwise(0.0)
    )
    target = least(limit.cast("double"), weight * F.max("rate").over(everything))
    quota = ceil(F.round("target") / recipe.block_words)
    return (
        guessed.withColumn("target", target)
        .withColumn("quota", quota)
        .drop("rate", "weight")
    )


def _assign_blocks_to_shards(sources: DataFrame, recipe: MixConfig) -> DataFrame:
    """The ``shard`` of every ``block`` of every source."""
    total, most_blocks = sources.agg(F.sum("target"), F.max("quota")).first()
    if (most_blocks or 0) >= _STRIDE:
        raise ValueError(
            f"block_words is too small: a source would have {most_blocks} blocks"
        )
    shards = max(recipe.min_shards, math.ceil((total or 0) / recipe.shard_words))
    quotas = sources.agg(
        sort_array(collect_list(struct("source_no", "quota")))["quota"].alias("quotas")
    )
    counts = split_quotas(quotas, shards, recipe.seed).withColumnRenamed(
        "kind", "source_no"
    )

    source = Window.partitionBy("source_no")
    ranges = counts.withColumns(
        {
            "end": F.sum("count").over(source.orderBy("shard")),
            "quota": F.sum("count").over(source),
        }
    )
    draws = ranges.withColumn(
        "draw", explode(sequence(col("end") - col("count"), col("end") - 1))
    )
    shift = pmod(xxhash64(lit(recipe.seed), "source_no"), "quota")
    return draws.select(
        "source_no",
        pmod(col("draw") * _STRIDE + shift, "quota").alias("block"),
        "shard",
    )
