"""Helpers for combining two inputs with different schemas into one event sequence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from touchline.functions.frames import union_by_name

SIDE = "side"

# Sort order for equal timestamps: left events, then right events, then timers.
LEFT, RIGHT, TIMER = 0, 1, 2


def union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both inputs and tag each row with its ``side``. Missing columns are filled with nulls."""
    return union_by_name(
        [left.withColumn(SIDE, lit(LEFT)), right.withColumn(SIDE, lit(RIGHT))]
    )


def on_side(side: int) -> Column:
    """Return whether an event belongs to the given side."""
    return col(SIDE) == side
