"""What-if analysis of attributions under alternative pairing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
)

from touchline.credit import (
    BY_ARRIVAL,
    ATTRIBUTION_COLUMNS,
    NO_EXPIRY,
    OWN_EXPIRY,
    attribute,
)
from touchline.functions.clock import MINUTE_MS
from touchline.functions.frames import explode_rows, first_matching_label, union_by_name
from touchline.operators.pairing import first_side_of_run
from touchline.operators.sides import SIDE, union_sides
from touchline.operators.timeline import Lag, Timeline
from touchline.sources.events import (
    is_registration,
    pairable_touches,
    read_events,
    read_registrations,
)
from touchline.sources.tables import read_table


def expiry_window_sweep(
    spark: SparkSession,
    sf_dir: str,
    waits_minutes: Sequence[int] = (1, 5, 20, 60, 1440, 10080),
) -> DataFrame:
    """Count pairs, distinct users and click-first pairs for each candidate expiry window.

    Pairing is recomputed for each window, but the event order is the same, so all share one shuffle and sort.
    """
    first_sides = {
        f"first_{wait}": first_side_of_run("ts", wait * MINUTE_MS)
        for wait in waits_minutes
    }
    timeline = Timeline.of(read_events(spark, sf_dir), [NO_EXPIRY.key], NO_EXPIRY.order)
    runs = timeline.scan(user_before=Lag("user_id"), **first_sides).rows
    closes_by_wait = (
        (wait, col(SIDE) != col(f"first_{wait}")) for wait in waits_minutes
    )
    totals = (
        runs.select("*", explode_rows(("wait_minutes", "closes"), *closes_by_wait))
        .where("closes")
        .groupBy("wait_minutes")
        .agg(
            count("*").alias("pairs"),
            count_distinct(coalesce("user_id", "user_before")).alias("users"),
            count_if(is_registration()).alias("click_first"),
        )
    )
    all_waits = spark.range(1).select(
        explode(lit(list(waits_minutes))).alias("wait_minutes")
    )
    return all_waits.join(totals, "wait_minutes", "left").fillna(0)


def shipped_versus_intended_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return registrations attributed differently by arrival order without expiry and event-time order with expiry."""
    events = read_events(spark, sf_dir)
    shipped, intended = (
        attribute(events, rule).select(
            "signup_id", struct("user_id", "touch_id", "creative_id").alias(name)
        )
        for name, rule in (("shipped", BY_ARRIVAL), ("intended", OWN_EXPIRY))
    )
    mismatch_conditions = {
        "shipped_only": col("intended").isNull(),
        "intended_only": col("shipped").isNull(),
        "same_creative": col("shipped.creative_id") == col("intended.creative_id"),
    }
    return (
        shipped.join(intended, "signup_id", "full")
        .where(~col("shipped.touch_id").eqNullSafe(col("intended.touch_id")))
        .select(
            "signup_id",
            coalesce("shipped.user_id", "intended.user_id").alias("user_id"),
            col("shipped.touch_id").alias("shipped_touch_id"),
            col("intended.touch_id").alias("intended_touch_id"),
            first_matching_label(mismatch_conditions, "other_creative").alias(
                "verdict"
            ),
        )
    )


def unfiltered_attributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair events without the click filters. Pairs with no creative are dropped but still consume a registration."""
    events = union_sides(
        pairable_touches(read_table(spark, sf_dir, "ad_touches")),
        read_registrations(spark, sf_dir),
    )
    return (
        attribute(events, OWN_EXPIRY)
        .where(col("creative_id").isNotNull())
        .select(*ATTRIBUTION_COLUMNS)
    )


def click_filter_what_if(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each country's clicks, and its pairs with and without the creative and country filters."""
    dfs_by_measure = {
        "clicks": pairable_touches(read_table(spark, sf_dir, "ad_touches")),
        "current_pairs": attribute(read_events(spark, sf_dir), OWN_EXPIRY),
        "open_pairs": unfiltered_attributions(spark, sf_dir),
    }
    labelled = union_by_name(
        df.select("country", lit(name).alias("measure"))
        for name, df in dfs_by_measure.items()
    )
    counts = (count_if(col("measure") == name).alias(name) for name in dfs_by_measure)
    return labelled.fillna("", ["country"]).groupBy("country").agg(*counts)
