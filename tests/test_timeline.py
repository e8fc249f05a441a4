import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from touchline.operators.skew import estimate_hot_key_splits, lookup_join
from touchline.operators.timeline import (
    SLICE,
    ForwardFill,
    Lead,
    Lag,
    RunningMax,
    RunningSum,
    RunStart,
    Timeline,
    Total,
    BackwardFill,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import create_dataframe


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows with two hot keys (one null), many tied timestamps and long runs of null values."""
    rng = random.Random(3)
    keys = (
        ["hot"] * 400 + [None] * 300 + [f"key {rng.randrange(80)}" for _ in range(300)]
    )
    return [
        (key, rng.randrange(60) ** 2, n, rng.choice([None] * 25 + [n]))
        for n, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_dataframe(
        spark, rows, "key string, at bigint, n bigint, value bigint"
    )


def reference_scan(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), *row[1:3])), key=lambda row: row[0]
    ):
        group = list(group)
        timestamps, row_numbers, values = (
            [row[column] for row in group] for column in (1, 2, 3)
        )
        for i, row in enumerate(group):
            preceding, following = (
                [value for value in frame if value is not None]
                for frame in (values[: i + 1], values[i:])
            )
            run_start = max(
                j
                for j in range(i + 1)
                if j == 0 or timestamps[j] - timestamps[j - 1] > 60
            )
            yield (
                *row,
                values[i - 1] if i else None,
                values[i + 1] if i + 1 < len(group) else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
                max(preceding, default=None),
                sum(row_numbers[: i + 1]),
                sum(row_numbers),
                row_numbers[run_start],
            )


def scan_all_aggregates(timeline):
    timeline = timeline.scan(
        before=Lag("value"),
        after=Lead("value"),
        latest=ForwardFill("value"),
        upcoming=BackwardFill("value"),
    )
    return timeline.scan(
        peak=RunningMax("value"),
        so_far=RunningSum("n"),
        total=Total("n"),
        run=RunStart(
            "n", ["at"], lambda previous, row: row["at"] - previous["at"] <= 60
        ),
    )


def test_scans_without_slices(table, rows):
    timeline = Timeline.of(table, ["key"], ["at", "n"])
    assert timeline.cuts is None
    assert_same_rows(
        collect_sorted_rows(scan_all_aggregates(timeline).rows),
        list(reference_scan(rows)),
    )


def test_scans_across_slices(table, rows, tiny_tasks):
    timeline = Timeline.of(table, ["key"], ["at", "n"])
    assert len(timeline.cuts.key_hashes) == 2
    assert_same_rows(
        collect_sorted_rows(scan_all_aggregates(timeline).rows),
        list(reference_scan(rows)),
    )


def test_scans_skip_slices_emptied_by_filter(table, rows, tiny_tasks):
    timeline = Timeline.of(table, ["key"], ["at", "n"]).where(
        ~col("at").between(100, 2000)
    )
    filtered_rows = [row for row in rows if not 100 <= row[1] <= 2000]
    assert_same_rows(
        collect_sorted_rows(scan_all_aggregates(timeline).rows),
        list(reference_scan(filtered_rows)),
    )


def test_slice_size_is_bounded_when_all_timestamps_are_equal(spark, tiny_tasks):
    tied_df = create_dataframe(
        spark, [("hot", 0, n) for n in range(1000)], "key string, at bigint, n bigint"
    )
    slice_sizes_df = (
        Timeline.of(tied_df, ["key"], ["at", "n"]).sliced.groupBy(SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] <= 20


def test_sampling_detects_and_splits_hot_key_in_large_input(spark):
    large_df = spark.range(3_000_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    slice_sizes_df = (
        Timeline.of(large_df, ["key"], ["id"])
        .sliced.where("key = -1")
        .groupBy(SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, table, tiny_tasks, how):
    lookup_df = create_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("key 1", 3), (None, 4), ("absent", 5)],
        "key string, found int",
    )
    assert estimate_hot_key_splits(table, ["key"])
    assert collect_sorted_rows(
        lookup_join(table, lookup_df, ["key"], how)
    ) == collect_sorted_rows(table.join(lookup_df, "key", how))
