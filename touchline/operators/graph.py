"""Connected components and shortest distances in an undirected graph, given as distinct edges ``a`` and ``b``."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from touchline.functions.frames import explode_rows, union_by_name
from touchline.operators.skew import IN_MEMORY_SPLITS, lookup_join, get_rows_per_task
from touchline.storage.scratch import IterationTable, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge with its connected ``component``.

    Applies randomised contraction (Bögeholz, Brand and Todor, 2020) until no edges remain. Each node merges into the
    lowest-hash node it is connected to within any one edge batch, whose hash is no higher than any neighbour's. Every
    graph, even a long chain, therefore shrinks by a constant factor per iteration, and a high-degree node produces only
    one row per batch.
    """
    contractions = []
    while True:
        stars = _contract_to_stars(edges, seed=len(contractions))
        node_roots = stars.groupBy("node").agg(
            sort_array(collect_set(struct("rank", "root")))["root"].alias("roots")
        )
        parents = materialize(node_roots).withColumn("parent", col("roots")[0])
        contractions.append(parents.select("node", "parent"))
        if parents.where(size("roots") > 1).isEmpty():
            break
        root_edges = parents.select(
            col("parent").alias("a"), explode("roots").alias("node")
        )
        edges = (
            lookup_join(root_edges, contractions[-1].toDF("node", "b"), ["node"])
            .where("a != b")
            .select("a", "b")
        )

    labels = contractions.pop().toDF("node", "component")
    for parents in reversed(contractions):
        parent_labels = lookup_join(
            parents, labels.toDF("parent", "component"), ["parent"], "left"
        )
        labels = materialize(
            parent_labels.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return labels


def min_component_labels(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node ``0 .. count - 1`` of an edge batch with the smallest node in its component."""
    labels = np.arange(count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-``rank`` ``root`` of its component within each edge batch."""
    batch_size = IN_MEMORY_SPLITS * get_rows_per_task(edges.sparkSession)

    def contract_batch(edges: pa.Table) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [*edges["a"].chunks, *edges["b"].chunks]
        ).dictionary_encode()
        indices = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[indices] = np.concatenate([edges["a_rank"], edges["b_rank"]])
        rank_order = np.argsort(ranks)
        roots = rank_order[
            min_component_labels(
                len(ranks), *np.argsort(rank_order)[indices].reshape(2, -1)
            )
        ]
        nodes = endpoints.dictionary
        return pa.record_batch(
            {
                "node": nodes.take(rank_order),
                "root": nodes.take(roots),
                "rank": ranks[roots],
            }
        )

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                buffer.append(batch[start : start + batch_size])
                if sum(map(len, buffer)) >= batch_size:
                    yield contract_batch(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield contract_batch(pa.Table.from_batches(buffer))

    # Sort the edges so that batches are deterministic across task retries.
    ranks = (
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_rank") for endpoint in "ab"
    )
    ranked = edges.select("a", "b").sortWithinPartitions("a", "b").select("*", *ranks)
    node_type = edges.schema["a"].dataType
    return ranked.mapInArrow(
        contract_partition,
        StructType().add("node", node_type).add("root", node_type).add("rank", "long"),
    )


def nearest_sources(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with the ``distance`` and ``source`` of its nearest seed.

    ``seeds`` has one (``node``, ``source``) row per starting node. Ties go to the smallest ``source``.

    Each edge becomes two directed arcs, which are relaxed until convergence. An arc ending at a degree-2 node is
    extended along that node's next arc (pointer jumping). Arc lengths double, so a chain takes O(log n) iterations;
    only branching nodes cost one iteration each.
    """
    a, b = col("a"), col("b")
    seed_distances = materialize(
        seeds.selectExpr("node", "struct(0L AS distance, source) AS best")
    )
    directed = edges.select(
        explode_rows(
            ("node", "via", "end", "before_end", "least"),
            (a, b, b, a, a),
            (b, a, a, b, b),
        )
    )
    arcs = IterationTable(
        lookup_join(
            directed.withColumn("length", lit(1).cast("long")),
            seed_distances,
            ["node"],
            "left",
        )
    )
    while not arcs.replace(_relax_and_jump(arcs.rows)).where("changed").isEmpty():
        pass
    candidates = union_by_name(
        [seed_distances, arcs.rows.select("node", "best").dropna()]
    )
    return (
        candidates.groupBy("node")
        .agg(F.min("best").alias("best"))
        .select("node", "best.*")
    )


def _relax_and_jump(arcs: DataFrame) -> DataFrame:
    """Run one iteration of edge relaxation and pointer jumping.

    ``least`` is the smallest node an arc has visited. Reaching it again means the chain is a cycle.
    """
    arc = struct("via", "end", "before_end", "least", "length")
    nodes = arcs.groupBy("node").agg(
        F.min("best").alias("offered"),
        F.count("*").alias("degree"),
        F.min(arc).alias("one"),
        F.max(arc).alias("other"),
    )
    next_arc = when(col("one.via") == col("before_end"), col("other")).otherwise(
        col("one")
    )
    joined = lookup_join(arcs, nodes.withColumnRenamed("node", "end"), ["end"])
    joined = joined.withColumn(
        "onward",
        when((col("degree") == 2) & (next_arc["least"] != col("least")), next_arc),
    )
    best = least(
        "best",
        col("offered").withField("distance", col("offered.distance") + col("length")),
    )
    return joined.select(
        "node",
        "via",
        *(
            coalesce(f"onward.{name}", name).alias(name)
            for name in ("end", "before_end")
        ),
        least("least", "onward.least").alias("least"),
        (col("length") + zeroifnull("onward.length")).alias("length"),
        best.alias("best"),
        (col("onward").isNotNull() | ~best.eqNullSafe(col("best"))).alias("changed"),
    )
