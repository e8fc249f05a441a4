import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from touchline.llm.queries import shuffled_shards
from touchline.llm.sharding import (
    fisher_yates_permutation,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, edge_case_rows
from tests.support.compare import assert_same_rows, collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    positions = collect_sorted_rows(sharded_df.select("shard", "slot"))
    base_size, remainder = divmod(len(positions), num_shards)
    assert positions == [
        (shard, slot)
        for shard in range(num_shards)
        for slot in range(base_size + (shard < remainder))
    ]


def test_permutations_are_uniformly_distributed():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates_permutation(4, rng)) for _ in range(12_000))
    assert len(counts) == 24 and all(400 < count < 600 for count in counts.values())
    assert fisher_yates_permutation(0, rng) == []


def test_shuffle_depends_on_seed_not_input_order(spark):
    docs_df = documents(
        spark,
        [(doc_id, "copy" if doc_id % 2 else str(doc_id)) for doc_id in range(2003)],
    )
    baseline_df = shuffle_into_shards(docs_df, 5, bucket_bytes=1000)
    assert_balanced_and_contiguous(baseline_df, 5)
    assert collect_sorted_rows(baseline_df) == collect_sorted_rows(
        shuffle_into_shards(docs_df.repartition(7), 5, bucket_bytes=1000)
    )
    orderings = [
        [
            row[-1]
            for row in collect_sorted_rows(
                shuffled_df.select("shard", "slot", "doc_id")
            )
        ]
        for shuffled_df in (baseline_df, shuffle_into_shards(docs_df, 5, seed=-1))
    ]
    assert np.abs(np.corrcoef([*orderings, range(2003)]) - np.eye(3)).max() < 0.08


def test_heavily_duplicated_rows_are_distributed_evenly(spark):
    rows = [(0, "again")] * 3000 + [(doc_id, "twice") for doc_id in range(1, 3001)] * 2
    docs_df = documents(spark, rows)
    sharded_df = shuffle_into_shards(docs_df, 6)
    assert_balanced_and_contiguous(sharded_df, 6)
    actual = collect_sorted_rows(sharded_df.select("doc_id", "text", "shard"))
    assert_same_rows([row[:2] for row in actual], rows)
    copies_per_shard = Counter(shard for doc_id, _, shard in actual if doc_id == 0)
    assert all(400 < copies_per_shard[shard] < 600 for shard in range(6))
    assert 400 < sum(count == 2 for count in Counter(actual).values()) < 600
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        shuffle_into_shards(docs_df.repartition(5), 6)
    )


@pytest.mark.parametrize("shards", [1, 5, 20])
def test_writes_all_edge_case_rows(odd_docs, folder, shards):
    written_df = write_shards(
        odd_docs.withColumnsRenamed({"lang": "shard", "n_chars": "slot"}),
        folder / "out",
        shards,
    )
    assert_balanced_and_contiguous(written_df, shards)
    assert_same_rows(
        collect_sorted_rows(written_df.select("doc_id", "text", "source", "hash")),
        [(*row, "extra") for row in edge_case_rows()],
    )


def test_files_are_sorted_by_slot_and_empty_corpus_writes_no_rows(
    spark, no_docs, folder, tmp_path
):
    write_shards(
        documents(spark, [(doc_id, "x") for doc_id in range(500)]), folder / "full", 3
    )
    slots_per_file = [
        pq.read_table(path, columns=["slot"])["slot"].to_pylist()
        for path in tmp_path.glob("full/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == 500 and all(
        slots == sorted(slots) for slots in slots_per_file
    )
    assert write_shards(no_docs, folder / "empty", 3).isEmpty()


def test_shard_report_matches_stored_documents(spark, tables, stored_texts):
    report_df = shuffled_shards(spark, tables)
    assert_balanced_and_contiguous(report_df, 8)
    contents = {doc_id: text.encode() for doc_id, text in stored_texts.items()}
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents.items()
    ]
    assert_same_rows(collect_sorted_rows(report_df.drop("shard", "slot")), expected)
