"""Shuffle a corpus into shards with a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in task memory. The second applies a Fisher-Yates
shuffle to each bucket. The concatenated buckets form a uniform permutation, which is split into equal-sized shards.
No task has to hold a whole shard in memory.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.llm.corpus import row_hash
from touchline.llm.totals import with_prefix_sums
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize

BUCKET_BYTES = 16 << 20

# Ensures parallelism even for a small corpus. Fixed so that the output order does not depend on the cluster.
_MIN_BUCKETS = 64

# Per-row memory overhead, excluding the text.
_ROW_BYTES = 128

# Copies of a duplicate row to generate locally in its task. Larger counts are generated in parallel.
_COPIES_IN_PLACE = 1024


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Shard row counts differ by at most one. The result depends only on the rows and the arguments. Nulls and empty texts
    get no special handling, and each copy of a duplicate row gets an independent slot, so large sources, duplicate
    texts and duplicate rows do not skew the buckets. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    input_df = docs.drop("shard", "slot")
    size = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
    hashed_df = input_df.select(
        row_hash(input_df, seed).alias("hash"),
        size.alias("size"),
        struct("*").alias("row"),
    )

    metadata_df = materialize(hashed_df.drop("row"))
    total_rows, total_bytes = metadata_df.agg(F.count("*"), F.sum("size")).first()
    duplicate_hashes_df = materialize(
        metadata_df.groupBy("hash").count().where("count > 1").select("hash")
    )
    rehashed_df = _with_unique_hash(
        hashed_df.join(duplicate_hashes_df, "hash", "semi").select("row.*"), seed
    )
    metadata_df = (
        metadata_df.join(duplicate_hashes_df, "hash", "anti")
        .select("hash")
        .union(rehashed_df.select("hash"))
    )
    hashed_df = (
        hashed_df.join(duplicate_hashes_df, "hash", "anti")
        .select("hash", "row")
        .union(rehashed_df)
    )

    bucket = pmod(
        "hash", lit(max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes)))
    ).alias("bucket")
    offsets_df = with_prefix_sums(
        metadata_df.groupBy(bucket).count(), col("bucket"), 12, {"start": col("count")}
    )

    def shuffle_bucket(key: tuple, rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        # Sort first so that the result does not depend on the order in which rows were fetched.
        hash_order = np.argsort(rows["hash"].to_numpy())
        order = hash_order[
            fisher_yates_permutation(
                len(rows), np.random.default_rng([seed % 2**64, key[0].as_py()])
            )
        ]
        shard, slot = _shard_and_offset(
            bucket_offset["start"][0].as_py() + np.arange(len(rows)),
            total_rows,
            num_shards,
        )
        return pa.table(
            {
                "row": rows["row"].take(order),
                "shard": shard.astype(np.int32),
                "slot": slot,
            }
        )

    schema = (
        StructType()
        .add("row", input_df.schema.toNullable())
        .add("shard", "integer")
        .add("slot", "long")
    )
    bucket_groups = hashed_df.select(
        bucket, "hash", col("row").cast(schema["row"].dataType)
    ).groupBy("bucket")
    shuffled_df = bucket_groups.cogroup(offsets_df.groupBy("bucket")).applyInArrow(
        shuffle_bucket, schema
    )
    return shuffled_df.select("row.*", "shard", "slot")


def write_shards(
    docs: DataFrame,
    folder: Folder,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` to a new ``folder``, partitioned by ``shard``, and read it back.

    Each file is sorted by ``slot``.
    """
    sharded_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder.path
    )
    return folder.spark.read.schema(sharded_df.schema).parquet(folder.path)


def fisher_yates_permutation(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation of ``range(count)`` using the Fisher-Yates shuffle."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def _with_unique_hash(df: DataFrame, seed: int) -> DataFrame:
    """Give each ``row`` a unique ``hash``. Duplicates are counted, collapsed and regenerated with a per-copy salt."""
    # Use two hashes, since a single hash will have collisions across billions of distinct rows.
    row_key = array(row_hash(df, seed), row_hash(df, ~seed)).alias("identity")
    duplicate_groups = df.select(row_key, struct("*").alias("row")).groupBy("identity")
    deduplicated_df = materialize(
        duplicate_groups.agg(F.count("*").alias("copies"), first("row").alias("row"))
    )

    chunk_start = col("first")
    num_copies = col("copies")
    chunk_size = greatest(ceil(sqrt(num_copies)), lit(_COPIES_IN_PLACE))
    chunks_df = deduplicated_df.withColumn(
        "first", explode(sequence(lit(0), num_copies - 1, chunk_size))
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    balanced_df = chunks_df.where(chunk_start == 0).union(
        chunks_df.where(chunk_start > 0).repartition(
            num_partitions, "identity", chunk_start
        )
    )
    copies_df = balanced_df.withColumn(
        "copy",
        explode(sequence(chunk_start, least(chunk_start + chunk_size, num_copies) - 1)),
    )
    return copies_df.select(xxhash64("identity", "copy").alias("hash"), "row")


def _shard_and_offset(
    positions: np.ndarray, total_rows: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map global positions to (shard, offset) in equal-sized shards. Any remainder goes to the first shards, one each."""
    shard_size, remainder = divmod(total_rows, num_shards)
    shard = np.where(
        positions < remainder * (shard_size + 1),
        positions // (shard_size + 1),
        (positions - remainder) // max(shard_size, 1),
    )
    return shard, positions - shard * shard_size - np.minimum(shard, remainder)
