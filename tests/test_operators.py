"""Tests comparing the graph, overlap, Markov chain, throttling and k-means operators with brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from touchline.functions.clock import MAX_EPOCH_MS, MIN_EPOCH_MS
from touchline.operators import graph
from touchline.operators.graph import connected_components, nearest_sources
from touchline.operators.kmeans import fit_centroids, nearest_centroid
from touchline.operators.markov import compute_removal_probabilities
from touchline.operators.overlap import group_overlaps
from touchline.operators.spacing import throttle_timestamps
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import create_dataframe


@pytest.fixture(scope="module")
def edges():
    """Return edges forming a long shuffled chain, a large star with a tail, a cycle and isolated pairs."""
    chain = random.Random(5).sample(range(100), 40)
    star = [(1000, leaf) for leaf in range(1001, 1200)] + [(1199, 1200), (1200, 1201)]
    cycle = list(pairwise([*range(2000, 2008), 2000]))
    return [
        *pairwise(chain),
        *star,
        *cycle,
        *((node, node + 1) for node in range(3000, 3020, 2)),
    ]


def shortest_distances(start, edges):
    distances, directed_edges = {start: 0}, [*edges, *(edge[::-1] for edge in edges)]
    while frontier := {
        b: distances[a] + 1
        for a, b in directed_edges
        if a in distances and b not in distances
    }:
        distances |= frontier
    return distances


@pytest.mark.parametrize("distributed", [False, True])
def test_connected_components(spark, edges, request, distributed):
    if distributed:
        request.getfixturevalue("tiny_tasks")
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        connected_components(create_dataframe(spark, edges, "a bigint, b bigint"))
    ):
        members[component].append(node)
    assert len(members) == 13
    assert all(
        nodes == sorted(shortest_distances(nodes[0], edges))
        for nodes in members.values()
    )


@pytest.mark.parametrize("large_components", [False, True])
def test_nearest_sources(spark, edges, request, large_components):
    if large_components:
        request.getfixturevalue("tiny_tasks")
    seeds = [
        (edges[0][0], "z"),
        (edges[30][0], "y"),
        (1001, "b"),
        (1002, "a"),
        (2000, "q"),
        (2004, "p"),
        (9999, "x"),
    ]
    candidates_by_node = defaultdict(list)
    for seed, source in seeds:
        for node, distance in shortest_distances(seed, edges).items():
            candidates_by_node[node].append((distance, source))
    edges_df = create_dataframe(spark, edges, "a bigint, b bigint")
    result = nearest_sources(
        edges_df, create_dataframe(spark, seeds, "node bigint, source string")
    )
    assert_same_rows(
        collect_sorted_rows(result),
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_nearest_sources_converges_in_logarithmic_passes_on_long_chain(
    spark, monkeypatch
):
    calls, original = [], graph._relax_and_jump
    monkeypatch.setattr(
        graph, "_relax_and_jump", lambda arcs: calls.append(None) or original(arcs)
    )
    edge_rows = [
        *pairwise(range(2001)),
        *((2000, leaf) for leaf in range(2001, 2500)),
        *pairwise([-1, -2, -3, -1]),
    ]
    result = nearest_sources(
        create_dataframe(spark, edge_rows, "a int, b int"),
        create_dataframe(spark, [(0, "s")], "node int, source string"),
    )
    assert collect_sorted_rows(result) == [
        (node, min(node, 2001), "s") for node in range(2500)
    ]
    assert len(calls) <= 14


@pytest.mark.parametrize("groups_per_tile", [512, 4])
def test_group_overlaps(spark, groups_per_tile):
    rng = random.Random(2)
    groups = [f"g{number}" for number in range(15)]
    rows = [(rng.choice(groups), rng.randrange(60)) for _ in range(200)]
    rows += [(group, -1) for group in groups[:12]] + [("apart", 999)]
    members = {
        group: {member for other, member in rows if other == group} for group, _ in rows
    }
    expected = [
        (a, b, len(members[a]), len(members[b]), len(members[a] & members[b]))
        for a, b in combinations(sorted(members), 2)
        if members[a] & members[b]
    ]
    result = group_overlaps(
        create_dataframe(spark, rows, "name string, who int"),
        "name",
        "who",
        groups_per_tile,
    )
    assert_same_rows(collect_sorted_rows(result), expected)


def reference_conversion_probability(transitions, removed_state):
    outgoing_counts = Counter(source for source, _ in transitions)
    probabilities = {}
    for _ in range(400):
        previous = probabilities | {"goal": 1.0, removed_state: 0.0}
        probabilities = defaultdict(float)
        for (source, target), count in Counter(transitions).items():
            probabilities[source] += (
                count / outgoing_counts[source] * previous.get(target, 0.0)
            )
    return probabilities["start"]


def test_removal_probabilities_match_reference(spark):
    rng = random.Random(4)
    absorbing_states = ["goal", "lost"]
    paths = [
        [
            "start",
            *rng.choices("abcd", k=rng.randint(1, 3)),
            rng.choice(absorbing_states),
        ]
        for _ in range(40)
    ]
    transitions = [
        transition
        for path in [*paths, ["start", "e", "e", "lost"]]
        for transition in pairwise(path)
    ]
    transitions_df = create_dataframe(
        spark, transitions, "source string, target string"
    )
    result = compute_removal_probabilities(transitions_df, "start", "goal")
    expected = [
        (
            state,
            reference_conversion_probability(transitions, None),
            reference_conversion_probability(transitions, state),
        )
        for state in "abcde"
    ]
    assert_same_rows(collect_sorted_rows(result), expected)


def test_removal_probabilities_handle_large_state_space_with_nearly_closed_cycle(spark):
    rng = random.Random(9)
    paths = [
        ["start", *map(str, rng.sample(range(3000), 3)), rng.choice(["goal", "lost"])]
        for _ in range(9000)
    ]
    transitions = [
        transition
        for path in [*paths, ["start", *["x", "y"] * 2000, "7", "goal"]]
        for transition in pairwise(path)
    ]
    state_index = {
        state: i
        for i, state in enumerate(
            {state for transition in transitions for state in transition}
        )
    }
    counts = np.zeros((len(state_index), len(state_index)))
    np.add.at(
        counts,
        tuple(
            zip(
                *(
                    (state_index[source], state_index[target])
                    for source, target in transitions
                )
            )
        ),
        1,
    )
    visits = np.linalg.inv(
        np.eye(len(state_index))
        - counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )
    baseline = visits[state_index["start"], state_index["goal"]]
    removal_probabilities = (
        baseline
        - visits[state_index["start"]]
        / visits.diagonal()
        * visits[:, state_index["goal"]]
    )
    expected = [
        (state, baseline, removal_probabilities[state_index[state]])
        for state in state_index.keys() - {"start", "goal", "lost"}
    ]
    result = compute_removal_probabilities(
        create_dataframe(spark, transitions, "source string, target string"),
        "start",
        "goal",
    )
    assert_same_rows(collect_sorted_rows(result), expected)


@pytest.mark.parametrize("hot", [False, True])
def test_throttle_timestamps(spark, request, hot):
    if hot:
        request.getfixturevalue("tiny_tasks")
    rng = random.Random(6)
    rows = [
        (rng.choice([0, 0, 1, rng.randrange(50)]), rng.randrange(400))
        for _ in range(2000)
    ]
    rows += [(0, MIN_EPOCH_MS), (0, MAX_EPOCH_MS - 1), (0, MAX_EPOCH_MS)]
    expected = []
    for key, ts in sorted(rows):
        if not expected or expected[-1][0] != key or ts - expected[-1][1] >= 10:
            expected.append((key, ts))
    assert (
        collect_sorted_rows(
            throttle_timestamps(
                create_dataframe(spark, rows, "key int, at bigint"), "key", "at", 10
            )
        )
        == expected
    )


def test_centroids_equal_weighted_cluster_means(spark):
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(mean, 1, (40, 2)) for mean in (0, 10, 20)])
    weights = rng.integers(1, 50, len(points))
    points_df = create_dataframe(
        spark,
        list(zip(points.tolist(), weights.tolist())),
        "point array<double>, weight bigint",
    )
    centroids = sorted(fit_centroids(points_df, 3))
    expected = [
        np.average(cluster, 0, weight)
        for cluster, weight in zip(np.split(points, 3), np.split(weights, 3))
    ]
    assert np.allclose(centroids, expected)
    assert collect_sorted_rows(
        points_df.groupBy(nearest_centroid(col("point"), centroids)).count()
    ) == [(0, 40), (1, 40), (2, 40)]
    with pytest.raises(RuntimeError, match="not converged"):
        fit_centroids(points_df, 3, max_passes=1)


def test_low_weight_outliers_get_their_own_centroid(spark):
    rows = [([number / 6000], 2) for number in range(6000)] + [
        ([1000.0], 1),
        ([1002.0], 1),
    ]
    assert max(
        fit_centroids(
            create_dataframe(spark, rows, "point array<double>, weight bigint"), 2
        )
    ) == [1001.0]
