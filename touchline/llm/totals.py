"""Distributed prefix sums for inputs too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct


def with_prefix_sums(
    df: DataFrame,
    order: Column,
    bucket_bits: int,
    sums: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an exclusive prefix sum for each of ``sums``, partitioned by ``within`` and sorted by the integer ``order``.

    Rows whose ``order`` differs only in its lowest ``bucket_bits`` bits share a bucket (``_band``). Buckets are summed
    in parallel, then offset by the totals of the preceding buckets. The ``within`` columns must be non-null.
    ``df`` is scanned twice.
    """
    bucketed = df.withColumn("_band", shiftright(order, bucket_bits))
    bucket_keys = [*within, "_band"]
    preceding_buckets = (
        Window.partitionBy(*within)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def sum_over(value: Column | str, window) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    totals = bucketed.groupBy(bucket_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = totals.select(
        *bucket_keys,
        struct(*(sum_over(name, preceding_buckets).alias(name) for name in sums)).alias(
            "_carry"
        )
    )
    prefix_sums = {
        name: col("_carry")[name] + sum_over(value, preceding_rows)
        for name, value in sums.items()
    }
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumns(prefix_sums)
        .drop("_band", "_carry")
    )
