from dataclasses import replace

import pytest

from touchline.credit import BY_ARRIVAL, NO_EXPIRY, OWN_EXPIRY, SHARED_TIMERS
from touchline.functions.clock import DAY_MS, MAX_EPOCH_MS, MINUTE_MS, MIN_EPOCH_MS
from touchline.operators import shared_timers
from touchline.operators.pairing import PairingRule, pairs, pair_events, waiting
from touchline.operators.sides import TIMER
from touchline.plans.matching.matches import match_own_expiry
from touchline.storage.scratch import materialize
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe, physical_plan
from tests.support.model import (
    EVENT_SCHEMA,
    Event,
    all_short_sequences,
    generate_skewed_events,
    reference_pairs,
    parse_events,
)

RULES = {"none": NO_EXPIRY, "own": OWN_EXPIRY, "shared": SHARED_TIMERS}

# Event sequence -> expected pair positions with no expiry, per-event expiry and shared timers.
CASES = {
    "C@0 R@5": ("1-2", "1-2", "1-2"),
    "R@0 C@5": ("1-2", "1-2", "1-2"),
    "C@0 C@1 R@2": ("2-3", "2-3", "2-3"),
    "R@0 R@1 C@2": ("2-3", "2-3", "2-3"),
    "C@0 R@1 R@2": ("1-2", "1-2", "1-2"),
    "C@0 R@1 C@2 R@3": ("1-2 3-4", "1-2 3-4", "1-2 3-4"),
    "C@0 R@1 R@2 C@3": ("1-2 3-4", "1-2 3-4", "1-2 3-4"),
    "C@0 C@1 R@2 R@3": ("2-3", "2-3", "2-3"),
    "C@0 R@20": ("1-2", "1-2", "1-2"),
    "C@0 R@21": ("1-2", "", ""),
    "C@0 C@15 R@25": ("2-3", "2-3", ""),
    "C@0 R@1 C@15 R@25": ("1-2 3-4", "1-2 3-4", "1-2"),
    "C@0 R@30 C@35": ("1-2", "2-3", "2-3"),
    "C@0 C@1": ("", "", ""),
    "R@0 C@0": ("1-2", "1-2", "1-2"),
}


def collect_paired_ids(spark, events, rule):
    pairs_df = pairs(
        pair_events(create_dataframe(spark, events, EVENT_SCHEMA), rule), rule
    )
    return collect_sorted_rows(
        pairs_df.select("device_id", "left_row_id", "right_row_id")
    )


@pytest.mark.parametrize("expiry", RULES)
def test_example_sequences_produce_expected_pairs(spark, expiry):
    paired_ids = collect_paired_ids(
        spark,
        [event for sequence in CASES for event in parse_events(sequence, sequence)],
        RULES[expiry],
    )
    for sequence, expected in CASES.items():
        positions = sorted(
            "-".join(map(str, sorted(ids)))
            for device, *ids in paired_ids
            if device == sequence
        )
        assert " ".join(positions) == expected[list(RULES).index(expiry)], sequence


@pytest.mark.parametrize("expiry", RULES)
def test_all_short_sequences_match_sequential_reference(spark, expiry):
    events = all_short_sequences(5)
    assert collect_paired_ids(spark, events, RULES[expiry]) == reference_pairs(
        events, RULES[expiry]
    )


@pytest.mark.parametrize(
    "rule", [*RULES.values(), BY_ARRIVAL, replace(SHARED_TIMERS, wait=DAY_MS // 4)]
)
def test_sliced_hot_keys_match_sequential_reference(spark, tiny_tasks, rule):
    events = generate_skewed_events(seed=1)
    assert collect_paired_ids(spark, events, rule) == reference_pairs(events, rule)


def test_shared_timers_job_count_does_not_scale_with_slice_count(spark, tiny_tasks):
    def count_spark_jobs(length: int) -> int:
        """Pair alternating events that follow one extra click, and return the number of Spark jobs used.

        Each device has its own event interval, so the extra click's effect ends on some and persists on others.
        """
        sides = [0, *(position % 2 for position in range(length))]
        intervals_ms = (1_000, 5 * MINUTE_MS + 1, 7 * MINUTE_MS, 11 * MINUTE_MS)
        events = [
            Event(str(interval), interval * i, side, i, 0)
            for interval in intervals_ms
            for i, side in enumerate(sides)
        ]
        spark.sparkContext.setJobGroup(f"timers {length}", "")
        assert collect_paired_ids(spark, events, SHARED_TIMERS) == reference_pairs(
            events, SHARED_TIMERS
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"timers {length}")
        )

    assert count_spark_jobs(2000) <= count_spark_jobs(120) + 3


@pytest.mark.parametrize("expiry", RULES)
def test_extreme_timestamps_do_not_overflow(spark, expiry):
    timestamps = [
        MIN_EPOCH_MS,
        MIN_EPOCH_MS + 1,
        0,
        MAX_EPOCH_MS - 1,
        MAX_EPOCH_MS,
        MAX_EPOCH_MS,
    ]
    events = [
        Event("d", ts, row_id % 2, row_id, 0) for row_id, ts in enumerate(timestamps)
    ]
    assert collect_paired_ids(spark, events, RULES[expiry]) == reference_pairs(
        events, RULES[expiry]
    )


def test_only_unpaired_last_event_is_pending(spark):
    events = parse_events("paired", "C@0 C@1 R@2") + parse_events(
        "left over", "C@0 R@1 R@2"
    )
    pending_df = waiting(
        pair_events(create_dataframe(spark, events, EVENT_SCHEMA), NO_EXPIRY), NO_EXPIRY
    )
    assert collect_sorted_rows(pending_df) == [events[-1]]


def test_pairing_plan_has_one_shuffle_no_python_udfs_and_prunes_columns(spark, tables):
    plan = physical_plan(match_own_expiry(spark, tables))
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1
    assert not any(term in plan for term in ("Python", "Arrow", "Pandas", "arrived_ms"))


def test_shared_timers_plan_has_one_shuffle_one_sort_and_one_window(spark):
    plan = physical_plan(
        pair_events(
            create_dataframe(spark, parse_events("a", "C@0 C@15 R@25"), EVENT_SCHEMA),
            SHARED_TIMERS,
        )
    )
    assert [plan.count(node) for node in ("Exchange", "Sort [", "Window [")] == [
        1,
        1,
        1,
    ]


def test_shared_timers_materialize_only_hot_keys(spark, tiny_tasks, monkeypatch):
    materialized_devices = set()

    def materialize_spy(df):
        materialized_df = materialize(df)
        if "device_id" in materialized_df.columns:
            materialized_devices.update(
                collect_sorted_rows(materialized_df.select("device_id"))
            )
        return materialized_df

    monkeypatch.setattr(shared_timers, "materialize", materialize_spy)
    events = parse_events(
        "hot", " ".join(f"{'CR'[n % 2]}@{n}" for n in range(200))
    ) + parse_events("quiet", "C@0 R@5")
    assert collect_paired_ids(spark, events, SHARED_TIMERS) == reference_pairs(
        events, SHARED_TIMERS
    )
    assert materialized_devices == {("hot",)}


def test_pending_timers_fire_in_order_and_are_excluded_from_previous_and_next_ts(spark):
    # Each case: event sequence, firing times of pending timers in minutes, row IDs of events that close a pair.
    cases = [
        ("C@0 R@5", [-1], {2}),
        ("C@0 R@5", [0], set()),
        ("C@0 R@5", [3, 3], set()),
        ("C@0 R@5", [5], {2}),
        ("C@0 R@5 C@8", [-30, 3, 20], {3}),
        ("C@0 R@5 C@50 R@55 C@100 R@105", [52], {2, 6}),
        ("C@0 C@15 R@25", [90], set()),
        ("C@0", [-5, 20], set()),
        ("", [1, 2, 3], set()),
    ]
    rows, expected = [], []
    for device, (sequence, timer_minutes, closing_ids) in zip("abcdefghi", cases):
        events = parse_events(device, sequence)
        timers = parse_events(
            device, " ".join(f"C@{minute}" for minute in timer_minutes)
        )
        rows += events + [timer._replace(side=TIMER, row_id=None) for timer in timers]
        timestamps = [None, *(event.ts for event in events), None]
        expected += [
            (device, n, n in closing_ids, timestamps[n - 1], timestamps[n + 1])
            for n in range(1, len(events) + 1)
        ]
    result_df = pair_events(create_dataframe(spark, rows, EVENT_SCHEMA), SHARED_TIMERS)
    assert (
        collect_sorted_rows(
            result_df.select("device_id", "row_id", "closes", "previous_ts", "next_ts")
        )
        == expected
    )


def test_shared_timers_handle_nulls_duplicate_ids_and_empty_input(spark):
    events = (
        parse_events(None, "C@0 C@1 R@2")
        + 2 * parse_events("twice", "C@0 R@5")
        + parse_events("untimed", "R@0")
    )
    events.append(Event("untimed", None, 0, 9, 0))
    assert sorted(collect_paired_ids(spark, events, SHARED_TIMERS), key=str) == [
        ("twice", 1, 2),
        (None, 2, 3),
    ]
    assert collect_paired_ids(spark, [], SHARED_TIMERS) == []


def test_invalid_pairing_rules_raise_value_error():
    with pytest.raises(ValueError):
        PairingRule("key", "ts", (), shared_timers=True)
    with pytest.raises(ValueError):
        PairingRule("key", "ts", (), wait=-1)
