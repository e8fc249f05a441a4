"""Empirical Bayes shrinkage of conversion rates, so that noise does not drive the rank of low-volume creatives.

The true rates are modelled with a beta prior, fitted to the per-creative counts by maximum likelihood.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from touchline.plans.models.first_clicks import first_clicks
from touchline.sources.events import read_events
from touchline.storage.scratch import cached, materialize

# Search bounds for both parameters of the beta distribution.
LOWEST, HIGHEST = 0.01, 10_000.0

# Grid points per axis in each pass. The next pass narrows to 1/16 of the range, centred on the best point.
_GRID_SIZE = 33
_SUM_PASSES, _RATIO_PASSES = 3, 5

Objective = Callable[[np.ndarray], np.ndarray]


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Return the maximum-likelihood alpha and beta for rows of ``trials`` and ``successes``.

    For a fixed alpha + beta, the likelihood is unimodal in alpha / beta, so an outer grid search over the sum wraps
    an inner search over the ratio. Each Spark job evaluates a full grid of candidates.
    """
    with cached(counts.groupBy("trials", "successes").count()) as histogram:
        loglik = partial(_summed_log_likelihood, histogram)
        best_log_ratios = {}

        def profile_log_likelihood(log_sums: np.ndarray) -> np.ndarray:
            total = np.exp(log_sums)
            min_param = np.clip(total - HIGHEST, LOWEST, total / 2)
            bound = np.log((total - min_param) / min_param)
            optima, scores = _maximise(
                lambda x: loglik(*_to_alpha_beta(log_sums, x)),
                -bound,
                bound,
                _RATIO_PASSES,
            )
            best_log_ratios.update(zip(log_sums, optima))
            return scores

        log_sum, _ = _maximise(
            profile_log_likelihood, *np.log([2 * LOWEST, 2 * HIGHEST]), _SUM_PASSES
        )
    alpha, beta = _to_alpha_beta(log_sum, best_log_ratios[log_sum])
    return float(alpha), float(beta)


def _to_alpha_beta(
    log_sum: np.ndarray, log_ratio: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    alpha, beta = (np.exp(log_sum) / (1 + np.exp(sign * log_ratio)) for sign in (-1, 1))
    return alpha.clip(LOWEST, HIGHEST), beta.clip(LOWEST, HIGHEST)


def _maximise(
    objective: Objective, low: np.ndarray, high: np.ndarray, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argmax and maximum of ``objective`` in each interval, using a coarse-to-fine grid search."""
    for _ in range(passes):
        grid, step = np.linspace(low, high, _GRID_SIZE, retstep=True)
        scores = objective(grid)
        best_point = np.take_along_axis(
            grid, scores.argmax(axis=0, keepdims=True), axis=0
        )[0]
        low = np.maximum(low, best_point - step)
        high = np.minimum(high, best_point + step)
    return best_point, scores.max(axis=0)


def _lgamma(values: np.ndarray) -> np.ndarray:
    return np.vectorize(math.lgamma, otypes=[float])(values)


def _log_likelihood(
    histogram: pd.DataFrame, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    """Return the beta-binomial log-likelihood of each candidate, up to a constant."""

    def sum_log_rising_factorials(base: np.ndarray, lengths: pd.Series) -> np.ndarray:
        freqs = histogram["count"].groupby(lengths).sum()
        return (
            _lgamma(base[..., None] + freqs.index.to_numpy()) - _lgamma(base)[..., None]
        ) @ freqs.to_numpy(float)

    trials = histogram["trials"]
    successes = histogram["successes"]
    return (
        sum_log_rising_factorials(alpha, successes)
        + sum_log_rising_factorials(beta, trials - successes)
        - sum_log_rising_factorials(alpha + beta, trials)
    )


def _summed_log_likelihood(
    histogram: DataFrame, alpha: np.ndarray, beta: np.ndarray
) -> np.ndarray:
    def score_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {
                    "candidate": range(alpha.size),
                    "part": _log_likelihood(batch, alpha, beta).ravel(),
                }
            )

    sums = (
        histogram.mapInPandas(score_batches, "candidate long, part double")
        .groupBy("candidate")
        .sum("part")
    )
    totals = dict(sums.collect())
    return np.reshape(
        [totals.get(candidate, 0.0) for candidate in range(alpha.size)], alpha.shape
    )


def creative_rate_shrinkage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return first-click and conversion counts per creative, with the fitted prior and smoothed conversion rate."""
    counts = materialize(
        first_clicks(read_events(spark, sf_dir))
        .groupBy("creative_id")
        .agg(count("*").alias("devices"), count_if("converted").alias("converted"))
    )
    alpha, beta = fit_beta_prior(
        counts.selectExpr("devices AS trials", "converted AS successes")
    )
    smoothed_rate = (col("converted") + alpha) / (col("devices") + alpha + beta)
    return counts.withColumns(
        {
            "prior_alpha": lit(alpha),
            "prior_beta": lit(beta),
            "smoothed_rate": smoothed_rate,
        }
    )
