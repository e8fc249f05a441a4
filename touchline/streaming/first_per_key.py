"""Streaming deduplication that keeps the first row for each key."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from touchline.streaming.bundles import starts_of_runs
from touchline.streaming.layout import StateLayout


def first_per_key(
    stream: DataFrame,
    key: str,
    order_by: Sequence[str],
    layout: StateLayout = StateLayout(),
) -> DataFrame:
    """For each non-null ``key``, keep the first row by ``order_by`` from the first micro-batch containing that key.

    ``dropDuplicates`` alone keeps an arbitrary row of that batch, so each batch is first reduced to one row per key:
    within each Arrow batch, which reduces hot-key skew before the shuffle, and then within each shard of keys.
    """

    def deduplicate(batch):
        batch = batch.sort_by([(name, "ascending") for name in (key, *order_by)])
        return batch.filter(starts_of_runs(batch, key))

    def deduplicate_shard(shard: pa.Table) -> pa.Table:
        return deduplicate(shard.drop_columns("_shard"))

    reduced = stream.mapInArrow(
        lambda batches: map(deduplicate, batches), stream.schema
    )
    shards = reduced.withColumn(
        "_shard", pmod(xxhash64(key), lit(layout.shards))
    ).groupBy("_shard")
    return shards.applyInArrow(deduplicate_shard, stream.schema).dropDuplicates([key])
