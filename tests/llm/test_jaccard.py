import random
from pathlib import Path

import duckdb
import numpy as np
import pytest

from touchline.definitions import load_sql_definition
from touchline.llm.incidence import Similarity
from touchline.llm.jaccard import drop_near_duplicates, similarity_groups
from touchline.llm.queries import near_duplicate_groups
from touchline.llm.sparse import Entries, overlap_counts
from tests.llm.support import documents, edge_case_rows, prose, split_words
from tests.support.compare import assert_same_rows, collect_sorted_rows


def brute_force_groups(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - similarity.width + 1, 1) if words else 0)
        return {tuple(words[i : i + similarity.width]) for i in starts}

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    threshold_pct = similarity.percent
    adjacency = [
        {
            j
            for j, b in enumerate(shingle_sets)
            if a and 100 * len(a & b) >= threshold_pct * len(a | b)
        }
        for a in shingle_sets
    ]
    groups = []
    for i, row in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        min_doc_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        groups.append(
            (row[0], len(shingle_sets[i]), min_doc_id, len(adjacency[i] - {i}))
        )
    return groups


def mixed_corpus() -> list[tuple]:
    """Build near duplicates around the threshold, a chain, exact duplicates, a shared passage and very short texts."""
    rng = random.Random(4)
    texts = []
    for cluster_id, cluster_size in enumerate([70, 9, 5, 3, 2, 2]):
        original = split_words(prose(cluster_id, 40 + 25 * cluster_id))
        for _ in range(cluster_size):
            variant = list(original[: len(original) - rng.randrange(8)])
            for _ in range(rng.randrange(3)):
                variant[rng.randrange(len(variant))] = rng.choice("xyz")
            texts.append(" ".join(variant))
    chain_words = [f"w{i}" for i in range(400)]
    texts += [" ".join(chain_words[start : start + 39]) for start in range(0, 300, 5)]
    texts += [prose("copied", 30)] * 60 + [
        f"{prose(n, 4 + n)} {prose('passage', 60)}" for n in range(40)
    ]
    texts += ["a b", "A\tB\n", "b a", "a b a b a", "a b a b a b a", "É", "é"]
    texts += ["a" * 17, "a" * 16, "a" * 16 + "\0", "", ""]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, options",
    [
        (Similarity(), {}),
        (Similarity(), {"block_bytes": 4000, "tile_rows": 12}),
        (Similarity(2, 50), {}),
    ],
)
def test_groups_and_edge_counts_match_brute_force(spark, similarity, options):
    rows = mixed_corpus()
    groups_df = similarity_groups(documents(spark, rows), similarity, **options)
    assert_same_rows(
        collect_sorted_rows(groups_df), brute_force_groups(rows, similarity)
    )


def test_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs = documents(
        spark,
        enumerate(
            [
                make_text("a", 100),
                make_text("a", 75),
                make_text("b", 100),
                make_text("b", 74),
            ]
        ),
    )
    assert collect_sorted_rows(similarity_groups(docs)) == [
        (0, 100, 0, 1),
        (1, 75, 0, 1),
        (2, 100, 2, 0),
        (3, 74, 3, 0),
    ]


def test_overlap_counts_match_dense_matrix_product():
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 900)) < np.geomspace(0.001, 0.9, 900)
        for n_rows in (150, 170)
    )
    entries = (
        Entries.of(matrix.sum(axis=1), np.nonzero(matrix)[1] * -7)
        for matrix in (left, right)
    )
    assert np.array_equal(overlap_counts(*entries), left.astype(int) @ right.T)


def test_deduplication_keeps_one_document_per_group(spark):
    rows = mixed_corpus()
    representative_ids = sorted(
        {(min_doc_id,) for _, _, min_doc_id, _ in brute_force_groups(rows)}
    )
    assert (
        collect_sorted_rows(
            drop_near_duplicates(documents(spark, rows)).select("doc_id")
        )
        == representative_ids
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_same_rows(
        collect_sorted_rows(similarity_groups(odd_docs)),
        brute_force_groups(edge_case_rows()),
    )
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (doc_id,) for doc_id in (None, None, 1, 2, 3, 4, 6, 6, 7, 8)
    ]
    assert (
        similarity_groups(no_docs).isEmpty() and drop_near_duplicates(no_docs).isEmpty()
    )


def test_near_duplicate_groups_query_matches_reference_sql(spark, tables):
    with duckdb.connect() as connection:
        connection.read_parquet(str(Path(tables) / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(
            load_sql_definition("near_duplicate_groups")
        ).fetchall()
    assert_same_rows(
        collect_sorted_rows(near_duplicate_groups(spark, tables)), expected
    )
