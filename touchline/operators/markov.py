"""Markov chain absorption probabilities, with and without each intermediate state."""

import math
from collections import deque
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from touchline.storage.scratch import materialize

_STATES_PER_TASK = 128
_STATES_PER_SOLVE = 32

_TOLERANCE = 1e-14
_MAX_SEARCH_DIRECTIONS = 12
_MAX_ITERATIONS = 100_000

LinearOperator = Callable[[np.ndarray], np.ndarray]


def compute_removal_probabilities(
    transitions: DataFrame, start: str, goal: str
) -> DataFrame:
    """Compute the probability of reaching ``goal`` from ``start`` with each intermediate state removed.

    Returns one row per ``state``, with the baseline probability (``chance``) and the probability of reaching the goal
    without visiting that state (``chance_without``). ``transitions`` has one (``source``, ``target``) row per observed
    transition. A state that is never a source is absorbing.

    Let ``N`` be the fundamental matrix, where ``N[a, b]`` is the expected number of visits to ``b`` from ``a``. A walk
    visits ``b`` with probability ``N[start, b] / N[b, b]``, and from there reaches the goal with probability
    ``N[b, goal]``. States are partitioned across tasks. Each task receives all transition counts and computes its own
    columns of ``N`` with a sparse iterative solver.
    """
    counts = materialize(transitions.groupBy("source", "target").count())
    num_tasks = max(
        1, math.ceil(counts.select("source").distinct().count() / _STATES_PER_TASK)
    )
    replicated = counts.withColumn(
        "task", explode(sequence(lit(0), lit(num_tasks - 1)))
    ).repartition(num_tasks, "task")
    solve = partial(
        _solve_removal_probabilities, start=start, goal=goal, tasks=num_tasks
    )
    schema = "state string, chance double, chance_without double"
    return replicated.groupBy("task").applyInPandas(
        lambda key, cells: solve(cells, *key), schema
    )


def _solve_removal_probabilities(
    cells: pd.DataFrame, task: int, start: str, goal: str, tasks: int
) -> pd.DataFrame:
    # Self-loops do not affect the probability of reaching another state.
    transitions = cells[cells["source"] != cells["target"]].sort_values(
        ["source", "target"]
    )
    sources, states = pd.factorize(transitions["source"])
    targets, counts = states.get_indexer(transitions["target"]), transitions[
        "count"
    ].to_numpy(float)
    start_idx = states.get_loc(start)

    # Each state's outflow equals its inflow, so scaling by the square roots of these counts makes the system positive
    # definite (though not symmetric), which ensures that the solver converges.
    scale = np.sqrt(np.bincount(sources, counts))
    goal_counts = np.bincount(sources, counts * (transitions["target"] == goal))
    sources, targets, counts = (
        array[targets >= 0] for array in (sources, targets, counts)
    )
    weights = counts / scale[sources] / scale[targets]
    matmul = _identity_minus_operator(len(states), sources, targets, weights)

    goal_probs = (
        _solve_orthomin(matmul, (goal_counts / scale)[:, None])[:, 0] / scale
    ).clip(0, 1)
    task_states = np.setdiff1d(np.arange(task, len(states), tasks), [start_idx])
    hitting_probs = []
    for block in np.array_split(task_states, len(task_states) // _STATES_PER_SOLVE + 1):
        visits = (
            _solve_orthomin(
                matmul, (np.arange(len(states))[:, None] == block).astype(float)
            )
            / scale[:, None]
        )
        hitting_probs.extend(visits[start_idx] / visits[block].diagonal())
    removal_probs = (
        goal_probs[start_idx] - np.array(hitting_probs) * goal_probs[task_states]
    ).clip(0, goal_probs[start_idx])
    return pd.DataFrame(
        {
            "state": states[task_states],
            "chance": goal_probs[start_idx],
            "chance_without": removal_probs,
        }
    )


def _identity_minus_operator(
    size: int, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> LinearOperator:
    """Build the linear operator ``I - M`` from the sparse entries of ``M``, which must be sorted by row.

    Rows with the same number of entries are multiplied as one batch.
    """
    row_offsets = np.searchsorted(rows, np.arange(size))
    row_lengths = np.bincount(rows, minlength=size)
    groups = []
    for length in np.unique(row_lengths):
        group_rows = np.flatnonzero(row_lengths == length)
        entry_indices = row_offsets[group_rows, None] + np.arange(length)
        groups.append(
            (group_rows, values[entry_indices][:, None], columns[entry_indices])
        )

    def matmul(block: np.ndarray) -> np.ndarray:
        product = block.copy()
        for group_rows, group_values, group_columns in groups:
            product[group_rows] -= (group_values @ block[group_columns])[:, 0]
        return product

    return matmul


def _solve_orthomin(matmul: LinearOperator, rhs: np.ndarray) -> np.ndarray:
    """Solve ``matmul(x) = rhs`` for each column of ``rhs`` using Orthomin (Vinsome, 1976)."""

    def dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", x, y)

    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    history = deque(maxlen=_MAX_SEARCH_DIRECTIONS)
    for _ in range(_MAX_ITERATIONS):
        unconverged = dot(residual, residual) > _TOLERANCE**2 * dot(rhs, rhs)
        if not unconverged.any():
            return solution
        direction = residual * unconverged
        image = matmul(direction)
        for prev_direction, prev_image in history:
            projection = dot(image, prev_image)
            direction -= projection * prev_direction
            image -= projection * prev_image
        norm = np.sqrt(dot(image, image)) + ~unconverged
        direction, image = direction / norm, image / norm
        history.append((direction, image))
        step_size = dot(residual, image)
        solution += step_size * direction
        residual -= step_size * image
    raise RuntimeError(
        f"the chances have not converged after {_MAX_ITERATIONS} iterations"
    )
