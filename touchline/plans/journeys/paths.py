"""Click paths that lead to registrations, and multi-touch attribution over those paths."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.credit import NO_EXPIRY, join_catalogue
from touchline.functions.clock import DAY_MS, elapsed_ms
from touchline.functions.frames import explode_rows
from touchline.operators.markov import compute_removal_probabilities
from touchline.operators.timeline import (
    SLICE,
    Lead,
    Lag,
    RunningMax,
    Timeline,
    BackwardFill,
)
from touchline.rules import LOOKBACK_MS
from touchline.sources.events import is_click, is_registration, read_events
from touchline.sources.tables import read_table

HALF_LIFE_MS = DAY_MS

# Start and absorbing Markov states. Creative ids are longer than one character, so they cannot collide with these.
_START, _REGISTERED, _LOST = "^", "+", "-"


def journey_clicks(events: DataFrame, lookback_ms: int = LOOKBACK_MS) -> Timeline:
    """Return clicks followed by a registration within the lookback window, with the next registration as ``goal``."""
    next_registration = BackwardFill(
        when(is_registration(), struct("row_id", "user_id", "ts"))
    )
    timeline = Timeline.of(events, ["device_id"], NO_EXPIRY.order).scan(
        goal=next_registration
    )
    return timeline.where(is_click() & (elapsed_ms("ts", "goal.ts") <= lookback_ms))


def multi_touch_credit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute first-touch, last-touch, linear and time-decay attribution credit for each creative."""
    sort_key = struct("ts", "row_id")
    # Pre-aggregate so the window sees one row per journey and creative, regardless of the number of clicks.
    journey_creatives = (
        journey_clicks(read_events(spark, sf_dir))
        .rows.groupBy(col("goal.row_id").alias("signup_id"), "creative_id")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("clicks"),
            F.sum(F.pow(0.5, elapsed_ms("ts", "goal.ts") / HALF_LIFE_MS)).alias(
                "weight"
            ),
        )
    )
    journey_window = Window.partitionBy("signup_id")
    credit_cols = {
        "first_credit": (col("first") == F.min("first").over(journey_window)).cast(
            "long"
        ),
        "last_credit": (col("last") == F.max("last").over(journey_window)).cast("long"),
        "linear_credit": col("clicks") / F.sum("clicks").over(journey_window),
        "decay_credit": col("weight") / F.sum("weight").over(journey_window),
    }
    totals = (F.sum(name).alias(name) for name in credit_cols)
    return (
        journey_creatives.withColumns(credit_cols)
        .groupBy("creative_id")
        .agg(count("*").alias("journeys"), *totals)
    )


def _concat_in_order(text: Column, *order_by: str) -> Column:
    """Build an aggregate that joins non-null ``text`` values in order with ``>``, or is null if there are none."""
    sorted_values = sort_array(
        collect_list(when(text.isNotNull(), struct(*order_by, text.alias("text"))))
    )
    return when(count(text) > 0, array_join(sorted_values["text"], ">"))


def channel_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate converting journeys by channel path, collapsing consecutive repeats of a channel.

    Each slice of a journey is concatenated separately, so no collected list is larger than the path itself.
    """
    events = join_catalogue(
        read_events(spark, sf_dir), read_table(spark, sf_dir, "creatives"), "channel"
    )
    journey_channel = struct("goal.row_id", "channel")
    clicks = journey_clicks(events).scan(stay_before=Lag(journey_channel)).sliced
    channel_if_changed = when(
        ~journey_channel.eqNullSafe(col("stay_before")), col("channel")
    )
    path_segments = clicks.groupBy("goal", SLICE).agg(
        _concat_in_order(channel_if_changed, "ts", "row_id").alias("piece"),
        count("*").alias("clicks"),
        F.min("ts").alias("began"),
    )
    journeys = path_segments.groupBy("goal").agg(
        _concat_in_order(col("piece"), SLICE).alias("channel_path"),
        F.sum("clicks").alias("clicks"),
        F.min("began").alias("began"),
    )
    return journeys.groupBy("channel_path").agg(
        count("*").alias("journeys"),
        count_distinct("goal.user_id").alias("users"),
        F.sum("clicks").alias("clicks"),
        avg(elapsed_ms("began", "goal.ts")).alias("mean_span_ms"),
    )


def creative_removal_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the conversion probability of a Markov chain over click paths, with and without each creative.

    A device's path contains its clicks up to its first registration, or all of its clicks if it never registers.
    """
    state = when(is_click(), col("creative_id")).otherwise(_REGISTERED)
    timeline = Timeline.of(read_events(spark, sf_dir), ["device_id"], NO_EXPIRY.order)
    events = timeline.scan(
        before=Lag(state), after=Lead(state), registered=RunningMax(is_registration())
    ).rows
    creative = col("creative_id")
    transition_rows = explode_rows(
        ("source", "target"),
        (when(col("before").isNull(), _START), creative),
        (creative, coalesce("after", lit(_LOST))),
    )
    transitions = events.where(~col("registered")).select(transition_rows).dropna()
    probabilities = compute_removal_probabilities(transitions, _START, _REGISTERED)
    return probabilities.toDF("creative_id", "base_chance", "chance_without")
