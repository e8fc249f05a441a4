"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

Given the text-by-shingle matrix ``A``, ``A @ A.T`` holds the overlap of every pair of texts. Only blocks that can
contain a link (a matching pair) are computed: the anchor of a prefix shingle is the largest text with it in its prefix,
and texts that share an anchor form a block. Large blocks are split into tiles that are multiplied in separate tasks.
Each tile product discards overlaps below the threshold for the two text sizes, and returns link counts and a spanning
forest instead of pairs.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from touchline.functions.frames import holds, sum_if
from touchline.llm.batches import raw_bytes
from touchline.llm.corpus import row_hash
from touchline.llm.incidence import Similarity, build_incidence_matrix, text_digest
from touchline.llm.sparse import Entries, overlap_counts
from touchline.operators.graph import connected_components, min_component_labels
from touchline.operators.skew import lookup_join
from touchline.session import settings
from touchline.storage.scratch import materialize

BLOCK_BYTES = 8 << 20
TILE_ROWS = 1_000

# A text with more shingles than this counts as multiple rows when sizing tiles.
_SHINGLES_PER_ROW = 500

# Per-row overhead in a block, in addition to the text bytes.
_ROW_BYTES = 64

# The shuffle files for texts and counts are not needed once the matrix is materialized. By default, Spark keeps them
# until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def similarity_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign each row to a connected component of the similarity graph.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the component) and ``n_links``.

    Only A-Z are lowercased. A text shorter than the shingle width has a single shingle of all its words. A null text,
    or one without words, has no shingles and no links. Rows with a null id and duplicate rows are linked like any
    other; a component's id is null only if all its ids are null. Other columns are ignored. ``block_bytes`` and
    ``tile_rows`` bound per-task memory and do not affect the result.
    """
    doc_digests, texts = _similarity_join(
        docs, similarity, block_bytes, tile_rows, _find_all_links
    )
    has_words = col("size") > 0
    return lookup_join(doc_digests, texts, ["digest"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(has_words, col("leader.first_id"))
        .otherwise(col("doc_id"))
        .alias("component_id"),
        when(has_words, col("links") + col("copies") - 1).otherwise(0).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`similarity_groups` component, with all its columns.

    Duplicate rows are reduced to one. Rows without words are singleton components and are all kept. Links are not
    counted, so the cost of a large near-duplicate cluster is linear in its size.
    """
    _, texts = _similarity_join(
        docs, similarity, block_bytes, tile_rows, _find_connecting_links
    )
    representatives = texts.where(
        (col("size") > 0) & (col("digest") == col("leader.digest"))
    )
    representative_keys = representatives.select(
        struct(col("first_id").alias("id"), "digest").alias("key")
    )

    join_key = struct(
        col("doc_id").cast("long").alias("id"), text_digest().alias("digest")
    )
    has_words = coalesce(col("text").rlike(r"\S"), lit(False))
    keyed_df = docs.where(has_words).select(
        join_key.alias("key"), row_hash(docs).alias("tie"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("tie"))
    deduplicated_df = (
        keyed_df.join(representative_keys, "key", "semi")
        .withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
    )
    return deduplicated_df.union(docs.where(~has_words))


def _similarity_join(
    docs: DataFrame,
    similarity: Similarity,
    block_bytes: int,
    tile_rows: int,
    find_links: Callable[..., DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``digest`` and, per digest, its ``links`` and component representative (``leader``)."""
    row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    doc_digests = materialize(
        docs.select("doc_id", text_digest().alias("digest"), row_bytes.alias("bytes"))
    )
    total_bytes = doc_digests.agg(F.sum("bytes")).first()[0] or 0
    num_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )

    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        matrix = materialize(build_incidence_matrix(docs, similarity, num_blocks))
    edges = find_links(matrix, similarity, tile_rows)

    sort_key = struct(col("first_id").isNull().alias("nameless"), "first_id", "digest")
    link_counts = (
        edges.groupBy("row")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(edges), "row")
    )
    texts = matrix.select("row", "digest", "first_id", "size", "copies")
    linked_df = materialize(
        texts.join(link_counts, "row").select(
            "row", "links", "component", sort_key.alias("leader")
        )
    )
    representatives = linked_df.groupBy("component").agg(
        F.min("leader").alias("leader")
    )
    labeled_df = texts.join(
        lookup_join(linked_df.drop("leader"), representatives, ["component"]),
        "row",
        "left",
    )
    singleton_defaults = {
        "links": coalesce("links", lit(0)),
        "leader": coalesce("leader", sort_key),
    }
    return doc_digests.drop("bytes"), labeled_df.withColumns(singleton_defaults)


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.where("row != root").selectExpr("row AS a", "root AS b")
    ).toDF("row", "component")


def _find_all_links(
    matrix: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Find all links by multiplying every pair of tiles in each block."""
    return _multiply(
        _pair_tiles(_assign_tiles(matrix, tile_rows), matrix, lit(0), col("tiles")),
        similarity,
    )


def _find_connecting_links(
    matrix: DataFrame, similarity: Similarity, tile_rows: int
) -> DataFrame:
    """Find enough links to produce the same connected components as :func:`_find_all_links`.

    Each tile is first multiplied only with itself and adjacent tiles. Rows in a block's largest resulting component
    need no further comparison with each other, so only the remaining rows are then multiplied with the whole block.
    """
    tile, num_tiles, num_pending_tiles, is_connected = map(
        col, ("tile", "tiles", "loose_tiles", "is_joined")
    )
    tiled_df = materialize(_assign_tiles(matrix, tile_rows))
    adjacent_links = _multiply(
        _pair_tiles(
            tiled_df, matrix, greatest(tile - 1, lit(0)), least(tile + 2, num_tiles)
        ),
        similarity,
    )
    large_blocks = tiled_df.where(num_tiles > 2).drop("tile", "tiles")
    if large_blocks.isEmpty():
        return adjacent_links

    labeled_df = materialize(
        large_blocks.join(_find_components(adjacent_links), "row", "left")
    )
    component_sizes = labeled_df.groupBy("anchor", "component").agg(
        count("component").alias("rows")
    )
    largest_components = component_sizes.groupBy("anchor").agg(
        F.max(struct("rows", "component"))["component"].alias("largest")
    )
    in_largest = holds(col("component") == col("largest"))
    flagged_df = materialize(
        lookup_join(labeled_df, largest_components, ["anchor"]).withColumn(
            "is_joined", in_largest
        )
    )

    subset_tile_counts = flagged_df.groupBy("anchor", is_connected).agg(
        _tile_count(tile_rows)
    )
    block_tile_counts = subset_tile_counts.groupBy("anchor").agg(
        sum_if(~is_connected, "tiles").alias("loose_tiles"),
        F.sum(num_tiles).alias("tiles"),
    )
    new_tile = when(
        is_connected, num_pending_tiles + _tile_id(num_tiles - num_pending_tiles)
    ).otherwise(_tile_id(num_pending_tiles))
    retiled_df = lookup_join(
        flagged_df, block_tile_counts.where(num_pending_tiles > 0), ["anchor"]
    ).withColumn("tile", new_tile)
    remaining_pairs = _pair_tiles(
        retiled_df,
        matrix,
        lit(0),
        when(is_connected, num_pending_tiles).otherwise(num_tiles),
    )
    return adjacent_links.union(_multiply(remaining_pairs, similarity))


def _assign_tiles(matrix: DataFrame, tile_rows: int) -> DataFrame:
    """Return the rows of each ``anchor`` block, with their ``tile`` and the block's number of ``tiles``."""
    prefix_entries = matrix.select("row", "size", explode("prefix").alias("shingle"))
    shingle_stats = prefix_entries.groupBy("shingle").agg(
        F.max(struct("size", "row"))["row"].alias("anchor"), count("*")
    )
    anchors = (
        shingle_stats.toDF("shingle", "anchor", "texts")
        .where("texts > 1")
        .drop("texts")
    )
    by_row = lookup_join(prefix_entries, anchors, ["shingle"]).groupBy("row", "size")
    row_anchors = materialize(
        by_row.agg(sort_array(collect_set("anchor")).alias("anchors"))
    )

    # Two texts can share several anchors. Count their link only under the first one to avoid double counting.
    block_rows = row_anchors.select(
        "row", "size", "anchors", posexplode("anchors").alias("rank", "anchor")
    )
    block_rows = block_rows.select(
        "row", "size", "anchor", F.slice("anchors", 1, col("rank")).alias("earlier")
    )
    rows_with_tile_counts = lookup_join(
        block_rows, block_rows.groupBy("anchor").agg(_tile_count(tile_rows)), ["anchor"]
    )
    return rows_with_tile_counts.withColumn("tile", _tile_id(col("tiles")))


def _tile_count(tile_rows: int) -> Column:
    weighted_rows = F.sum(
        greatest(col("size") / _SHINGLES_PER_ROW, lit(1.0)).cast("decimal(18,3)")
    )
    return least(ceil(weighted_rows / tile_rows), count("*")).cast("int").alias("tiles")


def _tile_id(tiles: Column) -> Column:
    return pmod(F.hash("row"), tiles)


def _pair_tiles(
    tiled_df: DataFrame, matrix: DataFrame, first: Column, end: Column
) -> DataFrame:
    """Replicate each row for every pair (``low``, ``high``) that its tile forms with a tile in ``[first, end)``."""
    rows_with_shingles = tiled_df.join(
        matrix.where(col("shingles").isNotNull()).select("row", "copies", "shingles"),
        "row",
    )
    tile, other_tile = col("tile"), col("other")
    paired_df = rows_with_shingles.withColumn(
        "other", explode(sequence(first, end - 1))
    )
    pair_columns = {
        "low": least(tile, other_tile),
        "high": greatest(tile, other_tile),
        "is_low": tile <= other_tile,
    }
    return paired_df.withColumns(pair_columns).select(
        "anchor", *pair_columns, "row", "size", "earlier", "copies", "shingles"
    )


def _multiply(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each tile pair's linked rows, with their count of document ``links`` and spanning tree ``root``."""

    def multiply_pair(key: tuple, members: pa.Table) -> pa.Table:
        _, low, high = key
        members = members.sort_by("row")
        row_ids, sizes, copies, is_low = (
            members[name].to_numpy() for name in ("row", "size", "copies", "is_low")
        )
        left = np.flatnonzero(is_low)
        right = left if low == high else np.flatnonzero(~is_low)

        def compute_overlaps(get_entries) -> np.ndarray:
            left_entries = get_entries(members.take(left))
            return overlap_counts(
                left_entries,
                left_entries if low == high else get_entries(members.take(right)),
            )

        is_linked = compute_overlaps(_shingles) >= similarity.needed_overlap(
            sizes[left, None], sizes[right]
        )
        is_linked = np.triu(is_linked, 1) if low == high else is_linked
        is_counted = is_linked & (compute_overlaps(_earlier_anchors) == 0)
        link_counts = np.zeros(len(members), np.int64)
        link_counts[left] += is_counted @ copies[right]
        link_counts[right] += copies[left] @ is_counted

        src, dst = np.nonzero(is_linked)
        roots = min_component_labels(len(members), left[src], right[dst])
        linked_indices = np.union1d(
            left[is_linked.any(axis=1)], right[is_linked.any(axis=0)]
        )
        return pa.table(
            {
                "row": row_ids[linked_indices],
                "root": row_ids[roots[linked_indices]],
                "links": link_counts[linked_indices],
            }
        )

    tile_pairs = tiles.groupBy("anchor", "low", "high")
    return materialize(
        tile_pairs.applyInArrow(multiply_pair, "row long, root long, links long")
    )


def _shingles(members: pa.Table) -> Entries:
    data, offsets = raw_bytes(members["shingles"].combine_chunks())
    return Entries.of(np.diff(offsets) // 8, data.view(np.int64))


def _earlier_anchors(members: pa.Table) -> Entries:
    anchors = members["earlier"]
    return Entries.of(
        pc.list_value_length(anchors).to_numpy(), pc.list_flatten(anchors).to_numpy()
    )
