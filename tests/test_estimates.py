"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from touchline.definitions import load_sql_definition
from touchline.functions.clock import DAY_MS, epoch_ms
from touchline.plans.estimates import reach, traffic
from tests.support.awkward import write_tables
from tests.support.compare import collect_sorted_rows, collect_sql_rows


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write tables whose device cardinality for one creative and week is too high for any sketch to stay exact."""

    def make_timestamps(n):
        arrived_ms = epoch_ms("2025-03-03") + n % 9 * DAY_MS + n
        return arrived_ms - n**2 % 100_003, arrived_ms

    def make_device_id(n):
        return f"device {n % 700 if n % 3 == 0 else n % 150_001}"

    touches = [
        (n, "42", make_device_id(n), "US" if n % 5 else "GB", *make_timestamps(n))
        for n in range(300_000)
    ]
    signups = [
        (n, 1, make_device_id(7 * n), *make_timestamps(n)) for n in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), ad_touches=touches, signups=signups
    )


@pytest.fixture(params=["larger_tables", "awkward_tables", "crowded_tables"])
def data(request):
    return request.getfixturevalue(request.param)


def keyed(rows, width):
    assert len({row[:width] for row in rows}) == len(rows)
    return {row[:width]: row[width:] for row in rows}


def pair_estimates_with_exact(result_df, tables_folder, sql, key_width):
    estimated = keyed(collect_sorted_rows(result_df), key_width)
    exact = keyed(collect_sql_rows(tables_folder, sql), key_width)
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def close(estimate, truth, scale=None):
    return abs(estimate - truth) <= max(2, 0.05 * (truth if scale is None else scale))


def test_creative_reach(spark, data):
    sql = f"""
        SELECT creative_id, coalesce(country, 'ALL'), count(*), count(DISTINCT device_id)
        FROM ({load_sql_definition("clicks")}) GROUP BY GROUPING SETS ((creative_id, country), creative_id)"""
    for estimated, exact in pair_estimates_with_exact(
        reach.approx_creative_reach(spark, data), data, sql, 2
    ):
        assert (
            estimated[0] == exact[0]
            and estimated[1] >= 1
            and close(estimated[1], exact[1])
        )


def test_rolling_channel_reach(spark, data):
    sql = f"""
        WITH seen AS (
            SELECT coalesce(channel, 'unknown') AS name, epoch_ms(arrived_ms)::DATE AS day, device_id
            FROM ({load_sql_definition("clicks")}) LEFT JOIN creatives USING (creative_id))
        SELECT d.name, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT device_id) FILTER (s.day = d.day),
            count(DISTINCT device_id) FILTER (s.day > d.day - 7), count(DISTINCT device_id)
        FROM (SELECT DISTINCT name, day FROM seen) d JOIN seen s ON s.name = d.name AND s.day <= d.day GROUP BY 1, 2"""
    for estimated, exact in pair_estimates_with_exact(
        reach.approx_rolling_channel_reach(spark, data), data, sql, 2
    ):
        assert estimated[0] == exact[0] and all(map(close, estimated, exact))


def test_feed_device_overlap(spark, data):
    sql = f"""
        SELECT week, count_if(low = 0)::BIGINT, count_if(high = 1)::BIGINT, count_if(low < high)::BIGINT, count(*)
        FROM (
            SELECT date_trunc('week', epoch_ms(arrived_ms))::DATE AS week, min(side) AS low, max(side) AS high
            FROM ({load_sql_definition("events")}) GROUP BY week, device_id)
        GROUP BY week"""
    for estimated, exact in pair_estimates_with_exact(
        reach.approx_feed_device_overlap(spark, data), data, sql, 1
    ):
        assert all(map(close, estimated[:2], exact)) and close(
            estimated[2], exact[2], scale=exact[3]
        )
        assert 0 <= estimated[2] <= min(estimated[:2])


def test_arrival_delay_quantiles(spark, data):
    sql = f"""
        SELECT feed, epoch_ms(arrived_ms)::DATE, list_sort(list(arrived_ms - ts))
        FROM ({load_sql_definition("feed_rows")}) WHERE ts IS NOT NULL GROUP BY ALL"""
    result_df = traffic.approx_arrival_delay_quantiles(spark, data)
    for (event_count, *quantiles, max_delay), (delays,) in pair_estimates_with_exact(
        result_df, data, sql, 2
    ):
        assert (event_count, max_delay) == (
            len(delays),
            delays[-1],
        ) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert bisect_left(delays, value) / event_count <= probability + 0.002
            assert bisect_right(delays, value) / event_count >= probability - 0.002


def test_hot_devices(spark, data):
    sql = f"""
        SELECT feed, device_id, count(*), (sum(count(*)) OVER (PARTITION BY feed))::BIGINT
        FROM ({load_sql_definition("feed_rows")}) WHERE device_id IS NOT NULL GROUP BY feed, device_id"""
    estimated = keyed(collect_sorted_rows(traffic.approx_hot_devices(spark, data)), 2)
    exact = keyed(collect_sql_rows(data, sql), 2)
    assert {
        key for key, (row_count, total) in exact.items() if row_count >= 0.002 * total
    } <= estimated.keys()
    for key, (estimate, feed_row_count) in estimated.items():
        row_count, total = exact[key]
        assert (
            feed_row_count == total
            and row_count >= 0.001 * total
            and abs(estimate - row_count) <= max(1, 0.0005 * total)
        )
