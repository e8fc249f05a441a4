"""Estimate eventual conversion rates, correcting for recent clicks that have not converted yet (right censoring).

A device converts with some probability, after an exponential delay (Chapelle, "Modeling delayed feedback in display
advertising", 2014). Both are estimated per channel by expectation maximisation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from touchline.credit import join_catalogue
from touchline.functions.clock import HOUR_MS, WEEK_MS, elapsed_ms
from touchline.operators.skew import estimate_hot_key_splits, lookup_join
from touchline.plans.models.first_clicks import first_clicks
from touchline.sources.events import read_events
from touchline.sources.tables import read_table
from touchline.storage.scratch import IterationTable, materialize

ITERATIONS = 20
INITIAL_ESTIMATE = {"eventual_rate": 0.5, "mean_delay_hours": 24.0}
MIN_DELAY_HOURS = 0.001


def fit_delayed_conversions(devices: DataFrame) -> DataFrame:
    """Fit the model per ``channel`` from ``age`` and ``delay`` in hours. The delay is null until a device converts."""
    rate = col("eventual_rate")
    mean_delay = col("mean_delay_hours")
    conversions = count("delay")
    delayed_probability = rate * exp(-col("age") / mean_delay)
    pending_posterior = zeroifnull(
        when(
            col("delay").isNull(),
            try_divide(delayed_probability, 1 - rate + delayed_probability),
        )
    )
    exposure_hours = F.sum("delay") + F.sum(pending_posterior * col("age"))
    em_updates = (
        count("*").alias("devices"),
        conversions.alias("converted"),
        when(conversions > 0, (conversions + F.sum(pending_posterior)) / count("*"))
        .otherwise(0.0)
        .alias("eventual_rate"),
        when(
            conversions > 0,
            greatest(exposure_hours / conversions, lit(MIN_DELAY_HOURS)),
        ).alias("mean_delay_hours"),
    )
    initial_params = {name: lit(value) for name, value in INITIAL_ESTIMATE.items()}
    estimates = IterationTable(
        devices.withColumns(initial_params).groupBy("channel").agg(*em_updates)
    )
    hot_key_splits = estimate_hot_key_splits(devices, ["channel"])
    for _ in range(ITERATIONS - 1):
        with_estimates = lookup_join(
            devices, estimates.rows, ["channel"], shares=hot_key_splits
        )
        estimates.replace(with_estimates.groupBy("channel").agg(*em_updates))
    return estimates.rows


def conversion_delay_correction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each channel's eventual conversion rate and mean delay from events with plausible timestamps."""
    events = read_events(spark, sf_dir).where(
        elapsed_ms("ts", "arrived_ms").between(0, WEEK_MS)
    )
    max_ts = lit(events.agg(F.max("ts")).first()[0]).cast("long")
    clicks = join_catalogue(
        first_clicks(events), read_table(spark, sf_dir, "creatives"), "channel"
    )
    age = elapsed_ms("ts", max_ts) / HOUR_MS
    delay = col("delay_ms") / HOUR_MS
    devices = clicks.select("channel", age.alias("age"), delay.alias("delay"))
    return fit_delayed_conversions(materialize(devices))
