"""Sparse incidence matrix of distinct texts by word shingles, pruned to the entries that can contribute to a match.

Texts are shuffled once, into blocks of bounded size. Each block emits its local document frequency for every shingle
and receives the global frequencies of the shingles found in multiple texts. A passage repeated in a third of the corpus
therefore costs only one count per block. Shingles are 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from touchline.llm.batches import (
    ngram_hashes,
    lengths_to_offsets,
    raw_bytes,
    text_slices,
    word_hashes,
)
from touchline.llm.expressions import sanitize_text

_COUNTS_SCHEMA = "sender long, receiver long, counts binary"
_ROWS_SCHEMA = "digest binary, first_id long, copies long, row long, size long, prefix array<long>, shingles binary"

# Shingle counts are keyed by bucket and a 32-bit tag. A hash collision can only inflate a count, so no match is missed.
_COUNT_DTYPE = np.dtype([("tag", "<u4"), ("texts", "u1")])
_MAX_COUNT = 255


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent."""

    width: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive and percent from 1 to 100")

    def least_overlap(self, size):
        """Return the minimum number of shingles that a text of this size shares with any matching text."""
        return -(-self.percent * size // 100)

    def needed_overlap(self, size, other_size):
        """Return the number of shared shingles required for two texts of these sizes to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))


def text_digest() -> Column:
    return substring(unhex(sha2(sanitize_text("text"), 256)), 1, 16)


def build_incidence_matrix(
    docs: DataFrame, similarity: Similarity, num_blocks: int
) -> DataFrame:
    """Return one ``row`` per distinct text, with its ``digest``, minimum id, number of ``copies`` and ``size``.

    A text with too few shared shingles cannot match any other, so its ``shingles`` and ``prefix`` are null. Otherwise,
    ``shingles`` packs all of its shared shingles and ``prefix`` lists the rarest of them for prefix filtering: enough
    that the prefixes of two matching texts always intersect (Chaudhuri, Ganti and Kaushik, 2006).
    """
    texts_by_block = _deduplicate_texts(docs, num_blocks).groupBy("block")

    def count_block_shingles(key: tuple, block: pa.Table) -> pa.Table:
        shingles, _ = _shingle_sets(block["text"], similarity.width)
        shingle_keys, counts = np.unique(
            _keys(shingles, num_blocks), return_counts=True
        )
        return _pack_counts(key[0].as_py(), shingle_keys >> 32, shingle_keys, counts)

    def aggregate_bucket_counts(key: tuple, messages: pa.Table) -> pa.Table:
        senders, counts = _unpack_counts(messages)
        _, tag_indices = np.unique(counts["tag"], return_inverse=True)
        totals = np.bincount(tag_indices, counts["texts"])[tag_indices]
        is_shared = totals > 1
        return _pack_counts(
            key[0].as_py(),
            senders[is_shared],
            counts["tag"][is_shared],
            _frequency_bucket(totals[is_shared]),
        )

    def build_block_rows(key: tuple, block: pa.Table, messages: pa.Table) -> pa.Table:
        shingles, sizes = _shingle_sets(block["text"], similarity.width)
        buckets, counts = _unpack_counts(messages)
        log_frequencies = _look_up(
            _keys(shingles, num_blocks), buckets << 32 | counts["tag"], counts["texts"]
        )
        prefixes, packed = _linkable_rows(shingles, sizes, log_frequencies, similarity)
        metadata = {name: block[name] for name in ("digest", "first_id", "copies")}
        row_ids = key[0].as_py() << 32 | np.argsort(pc.sort_indices(block["digest"]))
        return pa.table(
            {
                **metadata,
                "row": row_ids,
                "size": sizes,
                "prefix": prefixes,
                "shingles": packed,
            }
        )

    global_counts = (
        texts_by_block.applyInArrow(count_block_shingles, _COUNTS_SCHEMA)
        .groupBy("receiver")
        .applyInArrow(aggregate_bucket_counts, _COUNTS_SCHEMA)
    )
    return texts_by_block.cogroup(global_counts.groupBy("receiver")).applyInArrow(
        build_block_rows, _ROWS_SCHEMA
    )


def _deduplicate_texts(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Deduplicate texts by digest, within each batch before the shuffle and globally after it."""

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.table(
                {
                    "digest": batch["digest"],
                    "doc_id": batch["doc_id"],
                    "at": np.arange(len(batch)),
                }
            )
            aggregated = ids.group_by("digest", use_threads=False).aggregate(
                [("doc_id", "min"), ("at", "count"), ("at", "min")]
            )
            for chunk in aggregated.to_batches(max_chunksize=1000):
                columns = (
                    chunk["digest"],
                    chunk["doc_id_min"],
                    chunk["at_count"],
                    batch["text"].take(chunk["at_min"]),
                )
                yield pa.record_batch(
                    list(columns), names=["digest", "first_id", "copies", "text"]
                )

    hashed_df = docs.select(
        text_digest().alias("digest"),
        col("doc_id").cast("long"),
        sanitize_text("text").alias("text"),
    )
    preaggregated_df = hashed_df.mapInArrow(
        deduplicate_batches, "digest binary, first_id long, copies long, text string"
    )
    partitioned_df = preaggregated_df.withColumn(
        "block", pmod(xxhash64("digest"), lit(num_blocks))
    ).repartition("block")
    return partitioned_df.groupBy("block", "digest").agg(
        F.min("first_id").alias("first_id"),
        F.sum("copies").alias("copies"),
        first("text").alias("text"),
    )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles concatenated into one array, and the shingle count per text."""
    shingle_chunks, size_chunks = [], []
    for text_slice in text_slices(texts):
        hashes, counts = ngram_hashes(
            *word_hashes(texts[text_slice].combine_chunks()), width
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        shingle_chunks.append(hashes[is_new[:-1]])
        size_chunks.append(np.diff(lengths_to_offsets(is_new)[offsets]))
    return np.concatenate(shingle_chunks), np.concatenate(size_chunks)


def _keys(shingles: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return a key per shingle, with its bucket in the high 32 bits and its tag in the low 32 bits."""
    high_mask = np.uint64(0xFFFFFFFF00000000)
    low_mask = np.uint64(0xFFFFFFFF)
    return (
        ((shingles >> np.uint64(32)) * np.uint64(num_buckets)) & high_mask
        | shingles & low_mask
    ).view(np.int64)


def _frequency_bucket(doc_frequencies: np.ndarray) -> np.ndarray:
    """Quantize document frequencies on a log scale to fit in one byte.

    Any shingle ordering gives correct results; rarest first is the fastest.
    """
    return np.rint(8 * np.log2(doc_frequencies))


def _pack_counts(
    sender: int, receivers: np.ndarray, tags: np.ndarray, frequencies: np.ndarray
) -> pa.Table:
    """Serialize the counts into one message per run of equal receivers."""
    counts = np.empty(len(tags), _COUNT_DTYPE)
    counts["tag"], counts["texts"] = tags, np.minimum(frequencies, _MAX_COUNT)
    run_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    offsets = (np.append(run_starts, len(tags)) * _COUNT_DTYPE.itemsize).astype(
        np.int32
    )
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(run_starts),
        [None, *map(pa.py_buffer, (offsets, counts.tobytes()))],
    )
    return pa.table(
        {
            "sender": np.full(len(run_starts), sender),
            "receiver": receivers[run_starts],
            "counts": packed,
        }
    )


def _unpack_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into parallel arrays of senders and counts, ordered by sender and tag."""
    messages = messages.sort_by("sender")
    data, offsets = raw_bytes(messages["counts"].combine_chunks())
    return np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // _COUNT_DTYPE.itemsize
    ), data.view(_COUNT_DTYPE)


def _look_up(
    query_keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the value for each query key, or 0 if the key is missing."""
    indices = np.searchsorted(sorted_keys, query_keys)
    return np.where(
        np.append(sorted_keys, -1)[indices] == query_keys,
        np.append(values, np.uint8(0))[indices],
        np.uint8(0),
    )


def _linkable_rows(
    shingles: np.ndarray,
    sizes: np.ndarray,
    log_frequencies: np.ndarray,
    similarity: Similarity,
) -> tuple[pa.Array, pa.Array]:
    offsets = lengths_to_offsets(log_frequencies > 0)[lengths_to_offsets(sizes)]
    shingles = shingles[log_frequencies > 0].view(np.int64)
    log_frequencies = log_frequencies[log_frequencies > 0]
    overlap_slack = np.diff(offsets) - similarity.least_overlap(sizes)
    prefixes = [None] * len(sizes)
    packed = [None] * len(sizes)
    for row in np.flatnonzero((overlap_slack >= 0) & (sizes > 0)):
        row_slice = slice(offsets[row], offsets[row + 1])
        prefixes[row] = shingles[row_slice][
            np.argsort(log_frequencies[row_slice], kind="stable")[
                : overlap_slack[row] + 1
            ]
        ]
        packed[row] = shingles[row_slice].tobytes()
    return pa.array(prefixes, pa.list_(pa.int64())), pa.array(packed, pa.binary())
