"""Compute one tile of the product of two sparse binary matrices."""

from typing import NamedTuple

import numpy as np

from touchline.llm.batches import lengths_to_offsets, segment_ids, concat_ranges

# Dense multiplication is cheaper than per-cell accumulation for columns that fill more than this fraction of the output.
_DENSITY_THRESHOLD = 1 / 256

# Number of cells to process per block.
_MAX_BLOCK_CELLS = 1 << 20


class Entries(NamedTuple):
    """A sparse binary matrix with ``height`` rows, in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of(cls, row_lengths: np.ndarray, columns: np.ndarray) -> "Entries":
        """Build a matrix from row lengths and column indices in row-major order. Entries are sorted by column."""
        order = np.argsort(columns)
        return cls(len(row_lengths), segment_ids(row_lengths)[order], columns[order])


def overlap_counts(left: Entries, right: Entries) -> np.ndarray:
    """Compute ``left @ right.T``, the number of columns shared by each pair of left and right rows."""
    product = np.zeros((left.height, right.height), np.int64)
    columns, left_starts, left_counts = np.unique(
        left.columns, return_index=True, return_counts=True
    )
    right_starts = np.searchsorted(right.columns, columns)
    right_counts = np.searchsorted(right.columns, columns, "right") - right_starts
    cell_counts = left_counts * right_counts

    dense_cols = np.flatnonzero(cell_counts > _DENSITY_THRESHOLD * product.size)
    for block in np.array_split(
        dense_cols, len(dense_cols) * max(product.shape) // _MAX_BLOCK_CELLS + 1
    ):
        left_dense = _to_dense(left, left_starts[block], left_counts[block])
        product += (
            left_dense @ _to_dense(right, right_starts[block], right_counts[block]).T
        ).astype(np.int64)

    sparse_cols = np.flatnonzero(
        (cell_counts > 0) & (cell_counts <= _DENSITY_THRESHOLD * product.size)
    )
    for block in np.split(
        sparse_cols,
        np.flatnonzero(
            np.diff(lengths_to_offsets(cell_counts[sparse_cols]) // _MAX_BLOCK_CELLS)
        ),
    ):
        left_rows = left.rows[concat_ranges(left_starts[block], left_counts[block])]
        col_indices = block[segment_ids(left_counts[block])]
        right_rows = right.rows[
            concat_ranges(right_starts[col_indices], right_counts[col_indices])
        ]
        flat_indices = (
            np.repeat(left_rows, right_counts[col_indices]) * right.height + right_rows
        )
        product += np.bincount(flat_indices, minlength=product.size).reshape(
            product.shape
        )
    return product


def _to_dense(entries: Entries, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    dense = np.zeros((entries.height, len(starts)), np.float32)
    dense[entries.rows[concat_ranges(starts, counts)], segment_ids(counts)] = 1
    return dense
