"""Tests for deduplication when a group of near duplicates spans many tiles."""

from touchline.llm import jaccard
from tests.llm.support import documents

SHARED_PASSAGE = [f"common{number}" for number in range(100)]


def deduplicated_ids(spark, texts: list[list[str]], tile_rows: int) -> list[int]:
    docs = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    return sorted(
        row.doc_id
        for row in jaccard.drop_near_duplicates(docs, tile_rows=tile_rows).collect()
    )


def expected_representative_ids(texts: list[list[str]]) -> list[int]:
    shingle_sets = [
        set(zip(*(words[offset:] for offset in range(5)))) for words in texts
    ]
    group_ids = list(range(len(shingle_sets)))
    for shingles in shingle_sets:
        connected_ids = {
            group_ids[i]
            for i, other in enumerate(shingle_sets)
            if 100 * len(shingles & other) >= 75 * len(shingles | other)
        }
        group_ids = [
            min(connected_ids) if group_id in connected_ids else group_id
            for group_id in group_ids
        ]
    return sorted(set(group_ids))


def test_work_scales_linearly_with_group_size(spark, monkeypatch):
    original_multiply = jaccard._multiply
    input_row_counts = []

    def multiply_spy(tiles, similarity):
        input_row_counts.append(tiles.count())
        return original_multiply(tiles, similarity)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    assert deduplicated_ids(
        spark, [[*SHARED_PASSAGE, f"own{i}"] for i in range(1500)], tile_rows=30
    ) == [0]
    assert sum(input_row_counts) <= 3 * 1500


def test_preserves_edges_between_distant_tiles(spark):
    """Combine a large group with chains of overlapping windows, where each text matches only its neighbours."""
    group = [[*SHARED_PASSAGE, f"own{i}"] for i in range(40)]
    suffixed_texts = [
        [*SHARED_PASSAGE, *(f"tail{suffix_id}x{i}" for i in range(40))]
        for suffix_id in range(25)
    ]
    chains = [
        words[start : start + 100]
        for suffix_id, words in enumerate(suffixed_texts)
        for start in (13 + suffix_id % 2, 26, 39)
    ]
    pairs = [
        [*words[:135], last_word]
        for words in suffixed_texts
        for last_word in ("this", "that")
    ]
    texts = group + chains + pairs
    expected = expected_representative_ids(texts)
    assert (
        1 < len(expected) < 40
        and deduplicated_ids(spark, texts, tile_rows=3) == expected
    )
