"""Byte-level BPE encoding and decoding from a ranks file, matching tiktoken's output.

Each slice of texts is pre-tokenised into pieces, which are deduplicated and bucketed by length into padded matrices.
Each iteration merges the leftmost lowest-rank pair in every row, compacts the rows, and removes fully merged ones.
"""

import base64
import heapq
import os
from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from touchline.llm.batches import (
    map_texts,
    lengths_to_offsets,
    raw_bytes,
    slice_by_size,
)
from touchline.llm.corpus import select_ids_and_texts

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in the width, so the rare pieces that exceed the largest width use a heap instead.
_PADDED_WIDTHS = (4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256)

# Larger slices benefit more from deduplicating pieces.
SLICE_BYTES = 2 << 20

# Sentinel used both for padding and as the rank of an unmergeable pair.
_NO_RANK = np.iinfo(np.int32).max


class PairTable:
    """An open-addressing hash table mapping a pair of token ids to the merged token's id, which is also its rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._bits = len(merged).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_RANK, np.int32)
        keys, slots = self._home(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = self._next(slots[~inserted])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._home(left.ravel(), right.ravel())
        slot_keys = self._keys[slots]
        probing = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(probing):
            slots[probing] = self._next(slots[probing])
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
        return self._merged[slots].reshape(left.shape)

    def _home(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return keys, (hashes >> np.uint64(64 - self._bits)).view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._keys) - 1)


class Vocabulary:
    """A byte-level BPE vocabulary. It takes a few megabytes and is serialised with the tasks that use it."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        self._pattern = pattern
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = PairTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def load(
        cls,
        filename: str = MULTILINGUAL_RANKS,
        directory: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ):
        """Load a file with one base64 token and rank per line from ``directory`` (default: ``$TOKENIZER_DIR``)."""
        lines = (
            (Path(directory or os.environ["TOKENIZER_DIR"]) / filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line.strip())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        split = regex.compile(self._pattern).findall
        pieces = pa.array(
            (split(text) for text in texts.to_pylist()),
            pa.list_(pa.string()),
            size=len(texts),
        )
        distinct = pieces.values.cast(pa.binary()).dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes; null if the list is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self._tokens.take(in_range_ids), mask=ids.is_null()
            ),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        encoded = list(self._finished_pieces(pieces))
        piece_indices = np.concatenate([piece_indices for piece_indices, _ in encoded])
        lengths = np.concatenate(
            [np.count_nonzero(ids != _NO_RANK, axis=1) for _, ids in encoded]
        )
        flat_ids = np.concatenate([ids[ids != _NO_RANK] for _, ids in encoded])
        return pa.ListArray.from_arrays(lengths_to_offsets(lengths), flat_ids).take(
            np.argsort(piece_indices)
        )

    def _finished_pieces(
        self, pieces: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield piece indices and their token ids as padded rows. Pieces already in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        yield np.flatnonzero(vocab_ids != _NO_RANK), vocab_ids[
            vocab_ids != _NO_RANK, None
        ]

        data, offsets = raw_bytes(pieces)
        lengths = np.where(vocab_ids == _NO_RANK, np.diff(offsets), -1)
        byte_ids = np.concatenate(
            [self._byte_ids[data], np.full(_PADDED_WIDTHS[-1], _NO_RANK, np.int32)]
        )
        for prev_width, width in pairwise((-1, *_PADDED_WIDTHS)):
            piece_indices = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            columns = np.arange(width)
            matrix = np.where(
                columns < lengths[piece_indices, None],
                byte_ids[offsets[piece_indices, None] + columns],
                _NO_RANK,
            )
            yield from self._merge_rows(piece_indices, matrix)
        for index in np.flatnonzero(lengths > _PADDED_WIDTHS[-1]):
            yield np.array([index]), self._merge_long_piece(
                byte_ids[offsets[index] : offsets[index + 1]]
            )[None]

    def _merge_rows(
        self, piece_indices: np.ndarray, ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Pad one column on each side so that every token has two neighbours.
        ids = np.pad(ids, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = np.pad(
            self._pairs.ranks(ids[:, 1:-2], ids[:, 2:-1]),
            ((0, 0), (1, 1)),
            constant_values=_NO_RANK,
        )
        while len(piece_indices):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            can_merge = merged != _NO_RANK
            if not can_merge.all():
                yield piece_indices[~can_merge], ids[~can_merge]
                piece_indices, ids, ranks, pos, merged = (
                    arr[can_merge] for arr in (piece_indices, ids, ranks, pos, merged)
                )
            rows = np.arange(len(pos))
            prefix_mask = np.arange(ranks.shape[1]) < pos[:, None]
            ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
            ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
            ids[rows, pos] = merged
            ranks[rows, pos - 1] = self._pairs.ranks(ids[rows, pos - 1], merged)
            ranks[rows, pos] = self._pairs.ranks(merged, ids[rows, pos + 1])

    def _merge_long_piece(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge in the same order as ``_merge_rows``, in O(n log n) using a heap. Removed tokens become padding."""
        ids = [_NO_RANK, *byte_ids.tolist(), _NO_RANK]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        rank_cache: dict[tuple[int, int], int] = {}

        def rank_at(pos: int) -> int:
            pair = ids[pos], ids[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = int(self._pairs.ranks(*np.array(pair)[:, None])[0])
            return rank_cache[pair]

        heap = sorted(
            rank << 32 | pos
            for pos in range(len(ids) - 1)
            if (rank := rank_at(pos)) != _NO_RANK
        )
        while heap:
            merged, pos = divmod(heapq.heappop(heap), 1 << 32)
            if rank_at(pos) == merged:
                removed_pos = next_pos[pos]
                ids[pos], ids[removed_pos] = merged, _NO_RANK
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := rank_at(changed_pos)) != _NO_RANK:
                        heapq.heappush(heap, rank << 32 | changed_pos)
        return np.array(ids, np.int32)


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each document's full text, returning ``doc_id`` and token ``ids``.

    Null or empty text yields an empty list, and special tokens are encoded as ordinary text. Null document ids and
    duplicate rows are preserved. Other columns are dropped.
    """
    return map_texts(
        select_ids_and_texts(docs_df),
        lambda texts: [vocabulary.encode(texts)],
        "ids array<int>",
        SLICE_BYTES,
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes, which are null if ``ids`` is null or has an invalid id.

    The result is binary because a token sequence can end in the middle of a character. Other columns are dropped.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch["ids"].value_lengths().fill_null(0).to_numpy()
            ):
                yield batch[row_slice].append_column(
                    "decoded", vocabulary.decode(batch["ids"][row_slice])
                )

    ids_df = encoded_df.select("doc_id", "ids")
    return ids_df.mapInArrow(decode_batches, ids_df.schema[:].add("decoded", "binary"))
