"""Device fraud scores for click spam, click injection and emulation.

The baseline for each signal is a log-normal distribution, fitted from quantiles so that it is robust to fraud in the
data. Scores are one-sided z-scores: standard deviations from the baseline in the suspicious direction.
"""

from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from touchline.credit import OWN_EXPIRY
from touchline.functions.clock import HOUR_MS, elapsed_ms, floor_div
from touchline.functions.frames import first_matching_label, holds, union_by_name
from touchline.operators.pairing import pair_events
from touchline.operators.sides import union_sides
from touchline.operators.skew import lookup_join
from touchline.plans.fraud.identity import account_clusters
from touchline.sources.events import (
    device_links,
    in_countries,
    is_click,
    is_placeholder_device,
    is_registration,
    has_valid_creative_id,
    pairable_touches,
    read_registrations,
)
from touchline.sources.tables import read_table
from touchline.storage.files import Folder
from touchline.storage.scratch import materialize, create_scratch_folder

HOLD_THRESHOLD = 3.5

# Most devices have the same small counts. Floor the standard deviation so that one extra click is not an outlier.
_MIN_SPREAD = 0.7


class Signal(NamedTuple):
    """A device metric, the fraud type it indicates, and the quantile that bounds normal values on the suspicious side."""

    column: str
    fraud: str
    normal_edge: float


SIGNALS = (
    Signal("peak_hourly_clicks", "spam", 0.95),
    Signal("typical_lag_ms", "injection", 0.2),
    Signal("active_hours", "emulation", 0.95),
    Signal("creatives", "emulation", 0.95),
    Signal("users", "emulation", 0.95),
    Signal("linked_accounts", "emulation", 0.95),
)


def device_signals(events: DataFrame) -> DataFrame:
    """Compute ``clicks``, ``attributions`` and each of the ``SIGNALS`` per device.

    All clicks are counted regardless of creative and country, but only those eligible for attribution are paired. The
    typical click-to-registration lag is a geometric mean, because the minimum would flag every high-volume device.
    """
    is_eligible = is_registration() | holds(has_valid_creative_id() & in_countries())
    lag = greatest(elapsed_ms("previous_ts", "ts"), lit(1))
    log_lag = when(col("closes") & is_registration(), log(lag))
    timing_stats = (
        union_by_name(
            [
                pair_events(events.where(is_eligible), OWN_EXPIRY),
                events.where(~is_eligible),
            ]
        )
        .groupBy("device_id", floor_div("ts", HOUR_MS))
        .agg(
            count_if(is_click()).alias("clicks"),
            count_if("closes").alias("attributions"),
            F.sum(log_lag).alias("log_lags"),
            count(log_lag).alias("lags"),
        )
        .groupBy("device_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("attributions").alias("attributions"),
            F.max("clicks").alias("peak_hourly_clicks"),
            F.round(exp(try_divide(F.sum("log_lags"), F.sum("lags"))))
            .cast("long")
            .alias("typical_lag_ms"),
            count("*").alias("active_hours"),
        )
    )
    distinct_counts = (
        events.select("device_id", "creative_id", "user_id")
        .distinct()
        .groupBy("device_id")
        .agg(count("creative_id").alias("creatives"), count("user_id").alias("users"))
    )
    # Device farms rotate accounts across devices, so each device looks normal in isolation.
    registrations = events.where(is_registration())
    device_clusters = lookup_join(
        device_links(registrations), account_clusters(registrations), ["user_id"]
    )
    cluster_sizes = device_clusters.groupBy("device_id").agg(
        F.max("cluster_users").alias("linked_accounts")
    )
    return timing_stats.join(distinct_counts, "device_id").join(
        cluster_sizes, "device_id", "left"
    )


def _log_scale(column: str) -> Column:
    return when(col(column).isNotNull(), log(greatest(column, lit(1))))


def fit_baseline(devices: DataFrame) -> dict[str, dict[str, float]]:
    """Fit each observed signal's log-scale ``centre`` and ``spread``. The spread is negative if low values are suspicious."""
    quantile_exprs = (
        percentile_approx(_log_scale(signal.column), [0.5, signal.normal_edge])
        for signal in SIGNALS
    )
    quantiles = devices.agg(*quantile_exprs)
    baseline = {}
    for signal, observed in zip(SIGNALS, quantiles.first()):
        if observed:
            median, tail_quantile = observed
            stddev = max(
                _MIN_SPREAD,
                (tail_quantile - median) / NormalDist().inv_cdf(signal.normal_edge),
            )
            baseline[signal.column] = {
                "centre": median,
                "spread": stddev if signal.normal_edge > 0.5 else -stddev,
            }
    return baseline


def score_devices(
    devices: DataFrame,
    baseline: dict[str, dict[str, float]],
    threshold: float = HOLD_THRESHOLD,
) -> DataFrame:
    """Add a score per fraud type, the maximum score, and ``held_for``: the fraud type that triggers a hold, if any.

    A ``placeholder`` id is shared by all users who withheld their device id, so it is scored but never put on hold.
    """
    scores: dict[str, Column] = {signal.fraud: lit(0.0) for signal in SIGNALS}
    for column, fraud_type, _ in SIGNALS:
        if column in baseline:
            z_score = (_log_scale(column) - baseline[column]["centre"]) / baseline[
                column
            ]["spread"]
            scores[fraud_type] = greatest(scores[fraud_type], z_score)
    score_columns = {fraud_type: f"{fraud_type}_score" for fraud_type in scores}
    scored = devices.withColumns(
        {score_columns[fraud_type]: score for fraud_type, score in scores.items()}
    )
    max_score = greatest(*score_columns.values())
    reason = first_matching_label(
        {
            fraud_type: col(name) == max_score
            for fraud_type, name in score_columns.items()
        }
    )
    held_for = when((max_score >= threshold) & ~is_placeholder_device(), reason)
    return scored.withColumns(
        {
            "fraud_score": max_score,
            "placeholder": is_placeholder_device(),
            "held_for": held_for,
        }
    )


def fraud_scores(events: DataFrame, folder: Folder) -> DataFrame:
    """Fit a baseline to ``events``, save it to ``normal.json``, and score every device against it."""
    devices = materialize(device_signals(events))
    folder.write_json(
        "normal.json", fit_baseline(devices.where(~is_placeholder_device()))
    )
    return score_devices(devices, folder.read_json("normal.json"))


def click_fraud_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each device's signals, attribution count, fraud scores and attribution hold reason."""
    touches = pairable_touches(read_table(spark, sf_dir, "ad_touches"))
    return fraud_scores(
        union_sides(touches, read_registrations(spark, sf_dir)),
        create_scratch_folder(spark, "fraud"),
    )
