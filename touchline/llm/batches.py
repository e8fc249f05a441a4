"""Vectorised text processing on Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.llm.expressions import sanitize_text

SLICE_BYTES = 1 << 20

# Per-row overhead added to the text size, to limit the row count in slices of very short texts.
_ROW_BYTES = 512

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Group rows of the given sizes into contiguous slices of roughly ``max_bytes``, without splitting a row."""
    boundaries = (
        np.flatnonzero(
            np.diff(np.cumsum(sizes + _ROW_BYTES, dtype=np.int64) // max_bytes)
        )
        + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(sizes)])
        if start < end
    )


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns in ``output_ddl``, computed by ``func`` on slices of texts (never null)."""
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], max_bytes):
                passthrough_cols = batch[row_slice].drop_columns("text").columns
                yield pa.record_batch(
                    [*passthrough_cols, *func(batch["text"][row_slice])],
                    schema=arrow_schema,
                )

    return df.withColumn("text", sanitize_text("text")).mapInArrow(
        process_batches, schema
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count per text."""
    data, offsets = raw_bytes(pc.ascii_lower(texts))
    data = np.concatenate(
        [np.insert(data, offsets[:-1], ord(" ")), np.full(8, ord(" "), np.uint8)]
    )
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    word_counts = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))

    # Read each word in 8-byte chunks and hash each chunk with its distance from the end of the word.
    chunk_counts = (ends - starts + 7) // 8
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    bytes_left = np.repeat(ends, chunk_counts) - chunk_starts
    chunks = (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    chunk_hashes = mix64(mix64(chunks) + bytes_left.astype(np.uint64) * _GOLDEN_GAMMA)
    return (
        np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]),
        word_counts,
    )


def ngram_hashes(
    hashed_words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``width``-word n-gram hashes and their count per text. Shorter texts yield one, empty texts none."""
    padded_counts = np.where(word_counts > 0, np.maximum(word_counts, width), 0)
    starts = lengths_to_offsets(padded_counts)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = hashed_words
    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        hashes = (hashes + padded[shift : shift + len(hashes)]) * _GOLDEN_GAMMA
        hashes ^= hashes >> np.uint64(32)
    ngram_counts = np.maximum(padded_counts - width + 1, 0)
    return hashes[concat_ranges(starts[:-1], ngram_counts)], ngram_counts
