"""Pairwise group intersection sizes, computed without enumerating each member's group pairs.

The counts are the Gram matrix of the member-by-group incidence matrix. Groups are hashed into tiles of a few hundred,
and each task multiplies the blocks for its own members. Even a member of every group adds only one row per block, and
a task's output size depends only on the number of groups.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from touchline.storage.scratch import materialize

GROUPS_PER_TILE = 512

_CELL_COLUMNS = ("tile_a", "tile_b", "slot_a", "slot_b", "shared")


def group_overlaps(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    groups_per_tile: int = GROUPS_PER_TILE,
) -> DataFrame:
    """Count the members ``shared`` by each pair of overlapping groups.

    Each pair appears once, as ``group_a`` < ``group_b``, with the group sizes ``size_a`` and ``size_b``.
    """
    deduplicated = materialize(
        memberships.select(
            col(group_col).alias("group"), col(member_col).alias("member")
        ).distinct()
    )
    sizes = materialize(deduplicated.groupBy("group").agg(count("*").alias("size")))
    num_tiles = max(1, math.ceil(sizes.count() / groups_per_tile))
    group_index = sizes.withColumn(
        "tile", pmod(xxhash64("group"), lit(num_tiles))
    ).withColumn(
        "slot", row_number().over(Window.partitionBy("tile").orderBy("group")) - 1
    )
    width = group_index.agg(zeroifnull(F.max("slot")) + 1).first()[0]

    member_slots = (
        deduplicated.join(group_index, "group")
        .groupBy("member", "tile")
        .agg(collect_list("slot").alias("slots"))
    )
    multi_group = member_slots.where(size("slots") > 1)
    blocks = multi_group.selectExpr(
        "tile AS tile_a", "slots AS slots_a", "tile AS tile_b", "slots AS slots_b"
    )
    if num_tiles > 1:
        tile_pairs = member_slots.toDF("member", "tile_a", "slots_a").join(
            member_slots.toDF("member", "tile_b", "slots_b"), "member"
        )
        blocks = blocks.unionByName(tile_pairs.where("tile_a < tile_b").drop("member"))
        blocks = blocks.sortWithinPartitions("tile_a", "tile_b")
    partial_counts = blocks.mapInArrow(
        partial(_multiply_blocks, width=width),
        ", ".join(f"{name} bigint" for name in _CELL_COLUMNS),
    )
    overlaps = partial_counts.groupBy(*_CELL_COLUMNS[:-1]).agg(
        F.sum("shared").alias("shared")
    )

    for suffix in "ab":
        lookup = group_index.select("tile", "slot", struct("group", "size")).toDF(
            f"tile_{suffix}", f"slot_{suffix}", suffix
        )
        overlaps = overlaps.join(lookup, [f"tile_{suffix}", f"slot_{suffix}"])
    ordered_pairs = overlaps.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b"), "shared"
    )
    return ordered_pairs.selectExpr(
        "a.group AS group_a",
        "b.group AS group_b",
        "a.size AS size_a",
        "b.size AS size_b",
        "shared",
    )


def _multiply_blocks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of the block product for each tile pair. The input must be sorted by tile pair."""
    for (tile_a, tile_b), chunks in groupby(
        _split_by_tile_pair(batches), key=itemgetter(0)
    ):
        product = np.zeros((width, width), np.int64)
        for _, chunk in chunks:
            product += (
                _incidence_matrix(chunk["slots_a"], width).T
                @ _incidence_matrix(chunk["slots_b"], width)
            ).astype(np.int64)
        slot_a, slot_b = np.nonzero(
            np.triu(product, 1) if tile_a == tile_b else product
        )
        cells = (
            np.full(len(slot_a), tile_a),
            np.full(len(slot_a), tile_b),
            slot_a,
            slot_b,
            product[slot_a, slot_b],
        )
        yield pa.record_batch(dict(zip(_CELL_COLUMNS, cells)))


def _split_by_tile_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in batches:
        tile_a = batch["tile_a"].to_numpy()
        tile_b = batch["tile_b"].to_numpy()
        starts = np.flatnonzero(
            (np.diff(tile_a, prepend=-1) != 0) | (np.diff(tile_b, prepend=-1) != 0)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield (tile_a[start], tile_b[start]), batch.slice(start, end - start)


def _incidence_matrix(slots: pa.ListArray, width: int) -> np.ndarray:
    """Build a dense 0/1 incidence matrix. float32 is exact here, since a batch has far fewer than 2**24 rows."""
    matrix = np.zeros((len(slots), width), np.float32)
    matrix[
        pc.list_parent_indices(slots).to_numpy(), pc.list_flatten(slots).to_numpy()
    ] = 1
    return matrix
