import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from touchline.llm.corpus import read_documents
from touchline.llm.hypergeometric import (
    hypergeometric,
    multivariate_hypergeometric,
    split_quotas,
)
from touchline.llm.mixing import (
    MixConfig,
    mix,
    mixed_rows,
    document_usage,
    weights_by_name,
    round_robin_weights,
)
from touchline.llm.queries import source_mix
from tests.llm.support import (
    documents,
    edge_case_rows,
    uses_python_workers,
    split_words,
)
from tests.support.compare import collect_sorted_rows


def reference_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, repeatedly capping sources over their limit and redistributing the remainder."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        sources_over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * rate > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * rate for source, weight in uncapped_weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(usage_rows: list, input_rows: list[tuple]) -> None:
    assert Counter((r.doc_id, r.size, r.source) for r in usage_rows) == Counter(
        (i, len(split_words(t)), s) for i, t, s in input_rows
    )
    sizes = {
        source: sum(row.size for row in usage_rows if row.source == source)
        for _, _, source in input_rows
    }
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in usage_rows if row.source == source]
        assert all(
            row.source_size == sizes[source] and math.isclose(row.target, target)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        repeats = {row.taken / row.size for row in source_rows if row.size}
        assert (
            repeats <= {0, 1, 2, 3}
            and max(repeats, default=0) - min(repeats, default=0) <= 1
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = rng.choices(
        ["B", "a", "hot", "z", "é", "😀", None], [1, 10, 40, 4, 10, 10, 7], k=700
    )
    return [
        (n, "word " * rng.randrange(30), source) for n, source in enumerate(sources)
    ] + [(-1, None, "mute")]


@pytest.fixture
def recipe(spark):
    return MixConfig(round_robin_weights(5, 2, 1), block_words=50, shard_words=900)


def test_samples_follow_hypergeometric_distribution(spark):
    counts, trials = [3, 0, 5, 2, 4], 6000
    sample_col = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(6), xxhash64("id")
    )
    frequencies = Counter(
        tuple(row[0]) for row in spark.range(trials).select(sample_col).collect()
    )
    for outcome, observed in frequencies.items():
        expected = (
            trials * math.prod(map(math.comb, counts, outcome)) / math.comb(14, 6)
        )
        assert (
            sum(outcome) == 6
            and expected > 0
            and abs(observed - expected) < 5 * math.sqrt(expected) + 1
        )

    params = (lit(count).cast("long") for count in (1_000_000, 300_000, 100_000))
    samples = np.array(
        [
            row[0]
            for row in spark.range(400)
            .select(hypergeometric(*params, xxhash64("id")))
            .collect()
        ]
    )
    assert (
        abs(samples.mean() - 30_000) < 30
        and abs(samples.std() - math.sqrt(100_000 * 0.21 * 0.9)) < 20
    )


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_split_quotas_preserves_totals_and_balances_shards(spark, shards):
    quotas = [5000, 0, 1, 777]
    quotas_df = spark.range(1).select(lit(quotas).cast("array<long>").alias("quotas"))
    allocations = np.zeros((shards, len(quotas)), int)
    for shard, category, count in split_quotas(quotas_df, shards, seed=1).collect():
        allocations[shard, category] += count
    assert (
        allocations.sum(axis=0).tolist() == quotas
        and np.ptp(allocations.sum(axis=1)) <= 1
    )


def test_sources_meet_capped_targets_regardless_of_partitioning(spark, rows, recipe):
    docs = documents(spark, rows)
    usage_df = document_usage(docs, recipe)
    assert_meets_targets(usage_df.collect(), rows)
    assert not usage_df.where(
        "target = 3 * source_size AND target > 0"
    ).isEmpty() and not uses_python_workers(usage_df)
    assert (
        collect_sorted_rows(document_usage(docs.repartition(5), recipe))
        == collect_sorted_rows(usage_df)
        != collect_sorted_rows(document_usage(docs, replace(recipe, seed=1)))
    )


def test_mix_matches_planned_usage_with_balanced_shuffled_shards(spark, rows, recipe):
    docs = documents(spark, rows)
    output_rows = sorted(mix(docs, recipe).collect(), key=lambda row: row.slot)
    planned = [
        (row.doc_id, shard)
        for row in document_usage(docs, recipe).collect()
        for shard in row.shards
    ]
    assert sorted((row.doc_id, row.shard) for row in output_rows) == sorted(planned)
    for shard in {row.shard for row in output_rows}:
        shard_rows = [row for row in output_rows if row.shard == shard]
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        assert 650 < sum(len(split_words(row.text)) for row in shard_rows) < 1100
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 2
        )


def test_mix_respects_named_weights_and_reduced_budget(spark):
    docs = documents(
        spark, [(n, "two words", ["a", None, "left out"][n % 3]) for n in range(300)]
    )
    mixed_df = mix(docs, MixConfig(weights_by_name({"a": 4, None: 1}), budget=0.5))
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        (None, 30),
        ("a", 120),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    config = MixConfig(round_robin_weights(5, 2, 1))
    usage_rows = document_usage(odd_docs, config).collect()
    assert_meets_targets(usage_rows, edge_case_rows())
    mixed_df = mixed_rows(odd_docs, config)
    assert mixed_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in usage_rows for _ in row.shards
    )
    assert document_usage(no_docs, config).isEmpty() and mix(no_docs, config).isEmpty()
    assert collect_sorted_rows(document_usage(documents(spark, [(1, "")]), config)) == [
        (1, 0, None, 0, 0.0, 0, [])
    ]


def test_source_mix_query_meets_targets(spark, tables):
    docs = read_documents(spark, tables)
    usage_df = source_mix(spark, tables).join(docs.select("doc_id", "source"), "doc_id")
    assert_meets_targets(
        usage_df.collect(), docs.select("doc_id", "text", "source").collect()
    )
