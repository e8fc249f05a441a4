"""Tests comparing fitted models with baselines, brute-force references and held-out ground truth."""

import math
import random
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, crc32, length, unix_millis, when

from touchline.credit import OWN_EXPIRY, attribute, join_catalogue
from touchline.definitions import load_sql_definition
from touchline.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, WEEK_MS, epoch_ms
from touchline.plans.fraud.scores import click_fraud_scores
from touchline.plans.journeys.paths import creative_removal_effect
from touchline.plans.models.delay import fit_delayed_conversions
from touchline.plans.models.forecast import forecast_backtest
from touchline.plans.models.propensity import propensity_backtest
from touchline.plans.models.segments import FEATURE_COLUMNS, segment_devices
from touchline.plans.models.shrinkage import creative_rate_shrinkage, fit_beta_prior
from touchline.plans.models.withheld import modelled_credit, withheld_id_modelled_credit
from touchline.rules import WITHHELD_DEVICE
from touchline.sources.events import (
    EVENT_SCHEMA,
    device_events,
    is_click,
    read_clicks,
    read_events,
)
from touchline.sources.tables import read_table
from tests.support.awkward import write_tables
from tests.support.compare import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    collect_sql_rows,
)
from tests.support.frames import create_dataframe

SPLIT_MS = epoch_ms("2025-03-31")
FIRST_CLICKS_SQL = f"""
    WITH given AS ({load_sql_definition("events")})
    SELECT * EXCLUDE delay_ms, coalesce(delay_ms <= 1200000, false) AS converted FROM ({load_sql_definition("first_clicks")})"""


@pytest.fixture(params=["tables", "awkward_tables"])
def data(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.mark.parametrize("size", ["tables", "larger_tables"])
def test_propensity_is_comparable_to_per_creative_rate_baseline(
    spark, folder, request, size
):
    data = request.getfixturevalue(size)
    result = propensity_backtest(
        read_events(spark, data), read_table(spark, data, "creatives"), SPLIT_MS, folder
    )
    clicks = run_sql(data, FIRST_CLICKS_SQL).to_pandas()
    training = clicks[clicks.ts < SPLIT_MS]
    holdout = clicks[clicks.ts >= SPLIT_MS]
    scored = holdout.merge(result.toPandas(), on=["device_id", "touch_id", "converted"])
    assert len(scored) == len(holdout) == result.count()

    creative_rates = training.groupby("creative_id").converted.mean()
    baseline = scored.creative_id.map(creative_rates).fillna(training.converted.mean())
    auc = area_under_roc(scored.probability, scored.converted)
    assert auc >= area_under_roc(baseline, scored.converted) - 0.03
    assert abs(scored.probability.mean() - baseline.mean()) <= 0.05
    assert folder.read_json("quality.json")["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_holdout_labels_do_not_leak_into_propensity_scores(
    spark, folder, awkward_tables
):
    split_ms = epoch_ms("2025-03-10")
    events = read_events(spark, awkward_tables)
    creatives = read_table(spark, awkward_tables, "creatives")
    with_labels, without_labels = (
        collect_sorted_rows(
            propensity_backtest(input_events, creatives, split_ms, folder / name).drop(
                "converted"
            )
        )
        for name, input_events in {
            "all": events,
            "hidden": events.where(is_click() | (col("ts") < split_ms)),
        }.items()
    )
    assert with_labels
    assert_same_rows(with_labels, without_labels)


def log_likelihood(counts, alpha, beta):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    return sum(
        log_beta(alpha + k, beta + n - k) - log_beta(alpha, beta) for n, k in counts
    )


def assert_best_prior(counts, alpha, beta):
    assert 0.01 <= min(alpha, beta) and max(alpha, beta) <= 10_000
    local_grid = np.clip(
        np.outer(np.geomspace(0.5, 2, 15), (alpha, beta)), 0.01, 10_000
    )
    candidates = [
        *product(np.geomspace(0.01, 10_000, 40), repeat=2),
        *product(*local_grid.T),
    ]
    max_log_likelihood = max(
        log_likelihood(counts, *candidate) for candidate in candidates
    )
    assert log_likelihood(counts, alpha, beta) >= max_log_likelihood - 0.01


def test_rate_shrinkage(spark, data):
    rows = collect_sorted_rows(creative_rate_shrinkage(spark, data))
    sql = f"SELECT creative_id, count(*), count(*) FILTER (converted) FROM ({FIRST_CLICKS_SQL}) GROUP BY 1"
    counts = collect_sql_rows(data, sql)
    ((alpha, beta),) = {row[3:5] for row in rows}
    assert_same_rows(
        rows,
        [
            (name, n, k, alpha, beta, (k + alpha) / (n + alpha + beta))
            for name, n, k in counts
        ],
    )
    assert_best_prior([row[1:] for row in counts], alpha, beta)


@pytest.mark.parametrize(
    "counts", [[(50, 0), (3, 0)], [(9, 9)], [(10**6, 10**5)] * 30, [(40, 0), (40, 40)]]
)
def test_fit_beta_prior_handles_optimum_at_parameter_bounds(spark, counts):
    assert_best_prior(
        counts,
        *fit_beta_prior(
            create_dataframe(spark, counts, "trials bigint, successes bigint")
        ),
    )


def test_fit_beta_prior_handles_overdispersed_rates(spark):
    counts = [(30 + number, number**2 % 17) for number in range(25)]
    assert_best_prior(
        counts,
        *fit_beta_prior(
            create_dataframe(spark, counts, "trials bigint, successes bigint")
        ),
    )


def test_delay_model_handles_high_channel_cardinality(spark):
    columns = (
        "string(id % 12000) AS channel",
        "1e4 AS age",
        "if(id < 12000, 2D, NULL) AS delay",
    )
    devices = spark.range(24_000).selectExpr(*columns)
    fitted = fit_delayed_conversions(devices).groupBy(
        "devices", "converted", "eventual_rate", "mean_delay_hours"
    )
    assert_same_rows(collect_sorted_rows(fitted.count()), [(2, 1, 0.5, 2.0, 12_000)])


def test_segments_are_compact_and_converged(spark, folder, data):
    result = segment_devices(read_events(spark, data), folder)
    counts_sql = f"""
        SELECT device_id, count(creative_id), count(DISTINCT creative_id), count(user_id), count(DISTINCT user_id)
        FROM ({load_sql_definition("events")}) GROUP BY 1"""
    assert_same_rows(
        collect_sorted_rows(result.drop("segment")), collect_sql_rows(data, counts_sql)
    )

    devices = result.toPandas()
    points = np.log1p(devices[list(FEATURE_COLUMNS)])
    means = points.groupby(devices.segment).mean()
    assert list(means.index) == list(range(6)) and np.allclose(
        means, folder.read_json("centres.json")["centres"]
    )
    distances = ((points.to_numpy()[:, None] - means.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == devices.segment).all()
    assert (
        distances.min(axis=1).sum()
        <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_distinct_points_than_clusters_yields_one_segment_each(spark, folder):
    events = [(0, 1, "a", 0, 0, "42", "US", None), (0, 2, "b", 0, 0, "43", "US", None)]
    events += [(1, row_id, "c", 0, 0, None, None, 7) for row_id in (1, 2)]
    segments = segment_devices(
        create_dataframe(spark, events, EVENT_SCHEMA), folder
    ).select("device_id", "segment")
    assert collect_sorted_rows(segments) == [("a", 0), ("b", 0), ("c", 1)]


def clicks_with_channel(spark, data):
    return join_catalogue(
        read_clicks(spark, data), read_table(spark, data, "creatives"), "channel"
    )


@pytest.mark.parametrize("size", ["tables", "larger_tables"])
def test_forecast_outperforms_hour_of_week_mean(spark, folder, request, size):
    clicks = clicks_with_channel(spark, request.getfixturevalue(size))
    forecast = forecast_backtest(clicks, SPLIT_MS, folder)
    result = forecast.withColumn("hour_start", unix_millis("hour_start")).toPandas()
    weekly_mean = defaultdict(float)
    actual = defaultdict(int)
    for country, channel, ts in collect_sorted_rows(
        clicks.select("country", "channel", "ts")
    ):
        week, offset = divmod(ts - ts % HOUR_MS - SPLIT_MS, WEEK_MS)
        weekly_mean[country, channel, SPLIT_MS + offset] += (-4 <= week < 0) / 4
        actual[country, channel, SPLIT_MS + offset] += week == 0

    keys = list(zip(result.country, result.channel, result.hour_start))
    assert (
        len(set(keys))
        == len(keys)
        == 168 * len({key[:2] for key, mean in weekly_mean.items() if mean})
    )
    assert (
        list(result.actual) == [actual[key] for key in keys]
        and (result.forecast >= 0).all()
    )
    baseline = np.array([weekly_mean[key] for key in keys])
    mse = ((result.forecast - result.actual) ** 2).mean()
    assert mse < ((baseline - result.actual) ** 2).mean()
    assert result.forecast.sum() == pytest.approx(baseline.sum(), rel=0.3)
    assert folder.read_json("error.json")["mean_squared_error"] == pytest.approx(mse)


def test_holdout_week_does_not_leak_into_forecast(spark, folder, awkward_tables):
    clicks = clicks_with_channel(spark, awkward_tables)
    with_holdout = forecast_backtest(clicks, SPLIT_MS, folder / "all")
    without_holdout = forecast_backtest(
        clicks.where(col("ts") < SPLIT_MS), SPLIT_MS, folder / "hidden"
    )
    assert_same_rows(
        collect_sorted_rows(with_holdout.drop("actual")),
        collect_sorted_rows(without_holdout.drop("actual")),
    )


def test_removal_effects_match_per_creative_linear_solve(spark, data):
    sql = f"SELECT list(creative_id ORDER BY ts, row_id), registered FROM ({load_sql_definition('clicks_until_registration')})"
    paths = collect_sql_rows(data, f"{sql} GROUP BY device_id, registered")
    creatives = sorted({creative for path, _ in paths for creative in path})
    state_index = {state: i for i, state in enumerate([None, *creatives, False, True])}
    transition_counts = np.zeros((len(creatives) + 1, len(state_index)))
    for path, registered in paths:
        for source, target in pairwise([None, *path, registered]):
            transition_counts[state_index[source], state_index[target]] += 1

    def conversion_probability(removed):
        transition_matrix = transition_counts / transition_counts.sum(
            axis=1, keepdims=True
        )
        transition_matrix[[state_index[creative] for creative in removed]] = 0
        return float(
            np.linalg.solve(
                np.eye(len(transition_matrix)) - transition_matrix[:, :-2],
                transition_matrix[:, -1],
            )[0]
        )

    baseline = conversion_probability([])
    expected = [(name, baseline, conversion_probability([name])) for name in creatives]
    assert_same_rows(
        collect_sorted_rows(creative_removal_effect(spark, data)), expected
    )


def test_synthetic_fraud_is_flagged_without_false_positives(spark, tmp_path):
    rng = random.Random(8)
    clicks, registrations = [(None, "ad 1", 0), ("untimed", "ad 1", None)], [
        ("organic", 5, -1)
    ]
    for number in range(1, 500):
        ts = rng.randrange(30 * DAY_MS)
        for hours_before in range(rng.randint(1, 3)):
            clicks.append(
                (
                    f"person {number}",
                    f"ad {rng.randrange(50)}",
                    ts - hours_before * HOUR_MS,
                )
            )
        registrations += [
            (f"person {number}", number, ts + rng.randrange(MINUTE_MS, 9 * MINUTE_MS))
        ] * (number % 2)
    clicks += [("spammer", "ad 1", 1000 * number) for number in range(150)]
    clicks += [
        ("emulator", f"ad {number}", 7 * HOUR_MS * number) for number in range(60)
    ]
    clicks += [("injected", "ad 2", 5000)]
    clicks += [
        (device, "?", 1000 * n)
        for n in range(150)
        for device in ("abroad", WITHHELD_DEVICE, " Unknown")
    ]
    registrations += [
        ("injected", 9000, 6500),
        *(("farm", 9001 + number, number) for number in range(40)),
    ]
    data = write_tables(
        tmp_path,
        ad_touches=[
            (n, creative, device, "DE" if device == "abroad" else "US", ts, 0)
            for n, (device, creative, ts) in enumerate(clicks)
        ],
        signups=[
            (n, user, device, ts, 0)
            for n, (device, user, ts) in enumerate(registrations)
        ],
    )
    hold_reasons = dict(
        collect_sorted_rows(
            click_fraud_scores(spark, data).select("device_id", "held_for")
        )
    )
    assert len(hold_reasons) == 507
    assert {device: reason for device, reason in hold_reasons.items() if reason} == {
        "spammer": "spam",
        "abroad": "spam",
        "injected": "injection",
        "emulator": "emulation",
        "farm": "emulation",
    }


def test_fraud_scores_agree_with_analyst_labels(spark, larger_tables):
    reviews = spark.read.parquet(f"{larger_tables}/device_reviews.parquet").dropna(
        subset="verdict"
    )
    scored = (
        click_fraud_scores(spark, larger_tables)
        .where("NOT placeholder")
        .join(reviews, "device_id")
        .toPandas()
    )
    is_fraud = scored.verdict != "clean"
    assert area_under_roc(scored.fraud_score, is_fraud) > 0.75
    assert is_fraud[scored.held_for.notna()].mean() > 0.6


def test_modelled_credit_recovers_attributions_for_masked_device_ids(
    spark, larger_tables
):
    has_valid_id = (length("device_id") > 30) & (col("device_id") != WITHHELD_DEVICE)
    touches, signups = (
        read_table(spark, larger_tables, name).where(has_valid_id)
        for name in ("ad_touches", "signups")
    )
    is_masked = crc32(col("device_id").cast("binary")) % 3 == 0
    masked = (
        df.withColumn("device_id", when(~is_masked, col("device_id")))
        for df in (touches, signups)
    )
    ground_truth = (
        attribute(device_events(touches, signups).where(is_masked), OWN_EXPIRY)
        .groupBy("creative_id")
        .count()
    )
    modelled = modelled_credit(*masked, read_table(spark, larger_tables, "creatives"))
    joined = modelled.join(ground_truth, "creative_id", "left").fillna(0).toPandas()

    assert joined.modelled_attributions.sum() == pytest.approx(
        joined["count"].sum(), rel=0.2
    )
    click_share_baseline = (
        joined.anonymous_clicks / joined.anonymous_clicks.sum() * joined["count"].sum()
    )
    estimates = (joined.modelled_attributions, click_share_baseline)
    model_error, baseline_error = (
        (estimate - joined["count"]).abs().sum() for estimate in estimates
    )
    assert model_error < 0.75 * baseline_error


def test_modelled_credit_never_exceeds_anonymous_registrations(spark, data):
    anonymous_filter = (
        f"coalesce(trim(device_id), '') IN ('', 'unknown', '{WITHHELD_DEVICE}')"
    )
    ((registration_count,),) = collect_sql_rows(
        data, f"SELECT count(ts) FROM signups WHERE user_id > 0 AND {anonymous_filter}"
    )
    credit = withheld_id_modelled_credit(spark, data).toPandas().modelled_attributions
    assert (credit >= 0).all() and 0 < credit.sum() <= registration_count
