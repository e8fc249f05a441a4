"""Modelled attribution for registrations that cannot be paired because their device id is missing or withheld.

Identified devices are used to estimate each creative's attribution rate, the click-to-registration lag distribution
and the organic share. Each anonymous registration is then split between nearby anonymous clicks and the organic
baseline, in proportion to the probability that each caused it. The allocation runs on per-minute aggregates, which
avoids a row-level join between clicks and registrations.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, inline, try_divide, zeroifnull

from touchline.credit import OWN_EXPIRY, attribute, join_catalogue
from touchline.functions.clock import DAY_MS, MINUTE_MS, floor_div
from touchline.functions.frames import nested_literal, union_by_name, sum_if
from touchline.sources.events import (
    device_events,
    in_countries,
    is_placeholder_device,
    has_timestamp,
    has_valid_creative_id,
    has_valid_user_id,
)
from touchline.sources.tables import read_table
from touchline.storage.scratch import materialize

# Prior strength in pseudo-clicks. Creative rates shrink towards their channel's, and channel rates to the overall rate.
PRIOR_CLICKS = 50

_MINUTES_PER_DAY = DAY_MS // MINUTE_MS


def _minute(ts_col: str = "ts") -> Column:
    return floor_div(ts_col, MINUTE_MS)


def _creative_rates(
    clicks: DataFrame, pair_counts: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Return each creative's clicks, observed attributions and smoothed ``attribution_rate`` per identified click."""
    is_anonymous = col("anonymous")
    clicks_and_pairs = union_by_name(
        [clicks.withColumn("anonymous", is_placeholder_device()), pair_counts]
    )
    creative_counts = clicks_and_pairs.groupBy("creative_id").agg(
        count_if(~is_anonymous).alias("identified_clicks"),
        sum_if(is_anonymous.isNull(), "count").alias("observed_attributions"),
        count_if(is_anonymous).alias("anonymous_clicks"),
    )
    totals = materialize(join_catalogue(creative_counts, creatives, "channel"))
    attributions = col("observed_attributions")
    identified_clicks = col("identified_clicks")
    overall_rate = totals.agg(
        zeroifnull(try_divide(F.sum(attributions), F.sum(identified_clicks)))
    ).first()[0]
    channel_rate = (F.sum(attributions) + PRIOR_CLICKS * overall_rate) / (
        F.sum(identified_clicks) + PRIOR_CLICKS
    )
    smoothed_rate = (attributions + PRIOR_CLICKS * col("prior")) / (
        identified_clicks + PRIOR_CLICKS
    )
    with_prior = totals.join(
        totals.groupBy("channel").agg(channel_rate.alias("prior")), "channel"
    )
    return with_prior.select(*totals.columns, smoothed_rate.alias("attribution_rate"))


def modelled_credit(
    touches: DataFrame, signups: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Return observed attributions and ``modelled_attributions`` of anonymous registrations per clicked creative."""
    clicks = touches.where(has_valid_creative_id() & in_countries() & has_timestamp())
    registrations = signups.where(has_valid_user_id() & has_timestamp())
    is_anonymous = is_placeholder_device()

    identified_events = device_events(
        touches.where(~is_anonymous), signups.where(~is_anonymous)
    )
    lag = (_minute("right_ts") - _minute("left_ts")).alias("lag")
    pair_counts = materialize(
        attribute(identified_events, OWN_EXPIRY, lag)
        .groupBy("creative_id", "lag")
        .count()
    )
    rates = _creative_rates(clicks, pair_counts, creatives)
    # Safe to collect: the pairing window limits the result to a few dozen distinct lags.
    pairs_by_lag = dict(pair_counts.groupBy("lag").sum("count").collect())
    total_pairs = sum(pairs_by_lag.values())
    organic_share = 1 - total_pairs / max(1, registrations.where(~is_anonymous).count())
    lag_distribution = [
        {"lag": minutes, "chance": count / total_pairs}
        for minutes, count in pairs_by_lag.items()
    ]
    lags = inline(
        nested_literal(lag_distribution, "array<struct<lag: bigint, chance: double>>")
    )

    expected_by_creative = materialize(
        clicks.where(is_anonymous)
        .groupBy("creative_id", _minute().alias("clicked"))
        .count()
        .join(rates, "creative_id")
        .selectExpr("creative_id", "clicked", "count * attribution_rate AS expected")
    )
    with_lags = (
        expected_by_creative.groupBy("clicked")
        .agg(F.sum("expected").alias("expected"))
        .select("*", lags)
    )
    expected_paid = with_lags.groupBy(expr("clicked + lag AS minute")).agg(
        expr("sum(expected * chance) AS paid")
    )
    registrations_per_minute = (
        registrations.where(is_anonymous).groupBy(_minute().alias("minute")).count()
    )
    daily_total = F.sum("count").over(
        Window.partitionBy(floor_div("minute", _MINUTES_PER_DAY))
    )
    credit_weights = (
        registrations_per_minute.withColumn(
            "organic", organic_share * daily_total / _MINUTES_PER_DAY
        )
        .join(expected_paid, "minute")
        .select(
            "minute", expr("try_divide(count, paid + organic) AS per_expected"), lags
        )
        .groupBy(expr("minute - lag AS clicked"))
        .agg(expr("sum(per_expected * chance) AS payout"))
    )
    total_credit = expr("sum(expected * payout) AS modelled_attributions")
    modelled = (
        expected_by_creative.join(credit_weights, "clicked")
        .groupBy("creative_id")
        .agg(total_credit)
    )
    return rates.join(modelled, "creative_id", "left").fillna(
        0.0, ["modelled_attributions"]
    )


def withheld_id_modelled_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many registrations without a usable device id are attributable to each creative."""
    return modelled_credit(
        *(
            read_table(spark, sf_dir, name)
            for name in ("ad_touches", "signups", "creatives")
        )
    )
