"""User acquisition and retention reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    min_by,
    row_number,
    struct,
    when,
)

from touchline.credit import NO_EXPIRY, OWN_EXPIRY, join_catalogue
from touchline.functions.clock import elapsed_ms, utc_day, utc_week
from touchline.functions.frames import explode_rows, sum_if
from touchline.operators.pairing import partner_value, pair_events
from touchline.operators.timeline import RunningMax, Timeline, BackwardFill
from touchline.rules import VERIFY_CODE_PATH, SEND_CODE_PATH, WAIT_MS
from touchline.sources.events import is_registration, read_events
from touchline.sources.messages import GatewayMessages, is_accepted
from touchline.sources.tables import read_table
from touchline.storage.scratch import materialize


def _registrations_with_creative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all registrations with their attributed ``creative_id``, which is null for organic registrations."""
    registrations = pair_events(
        read_events(spark, sf_dir), OWN_EXPIRY, look_ahead=["creative_id"]
    ).where(is_registration())
    return registrations.select(
        "user_id",
        "ts",
        "row_id",
        partner_value("creative_id", OWN_EXPIRY).alias("creative_id"),
    )


def paid_organic_daily(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily registrations, split by paid vs. organic and by new (a user's first) vs. returning."""
    is_paid = col("paid")
    # Pre-aggregate to at most two rows per user and day, so frequent sign-ins do not skew the window.
    user_days = (
        _registrations_with_creative(spark, sf_dir)
        .groupBy(
            "user_id",
            utc_day("ts").alias("signup_day"),
            col("creative_id").isNotNull().alias("paid"),
        )
        .agg(
            count("*").alias("registrations"),
            F.min(struct("ts", "row_id")).alias("earliest"),
        )
    )
    is_first = row_number().over(Window.partitionBy("user_id").orderBy("earliest")) == 1
    counts = user_days.withColumn("new", is_first.cast("long")).withColumn(
        "returning", expr("registrations - new")
    )
    return counts.groupBy("signup_day").agg(
        sum_if(is_paid, "new").alias("paid_new"),
        sum_if(is_paid, "returning").alias("paid_returning"),
        sum_if(~is_paid, "new").alias("organic_new"),
        sum_if(~is_paid, "returning").alias("organic_returning"),
        (sum_if(is_paid, "registrations") / F.sum("registrations")).alias("paid_share"),
    )


def cohort_return_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by first registration week and acquisition channel."""
    # Pre-aggregate to one row per user and week, so frequent sign-ins do not skew the window.
    user_weeks = (
        _registrations_with_creative(spark, sf_dir)
        .groupBy("user_id", utc_week("ts").alias("week"))
        .agg(min_by("creative_id", struct("ts", "row_id")).alias("creative_id"))
    )
    user_window = Window.partitionBy("user_id").orderBy("week")
    with_cohort = user_weeks.select(
        "week",
        first("week").over(user_window).alias("cohort_week"),
        first("creative_id").over(user_window).alias("creative_id"),
    )
    channel = when(col("creative_id").isNull(), "organic").otherwise(col("channel"))
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_activity = (
        join_catalogue(with_cohort, read_table(spark, sf_dir, "creatives"), "channel")
        .groupBy("cohort_week", channel.alias("channel"), week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week", "channel")),
        )
    )
    return_rate = (col("active_users") / col("cohort_users")).alias("return_rate")
    return cohort_activity.select(
        "cohort_week", "channel", "week_no", "cohort_users", "active_users", return_rate
    )


def sms_verification_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily SMS codes sent and those verified by the same user and device within ``WAIT_MS``, with mean delay."""
    messages = GatewayMessages((SEND_CODE_PATH, VERIFY_CODE_PATH)).judge(
        read_table(spark, sf_dir, "gateway_lines")
    )
    path = col("request_path")
    is_verification = col("is_check")
    step_types = explode_rows(
        ("is_check", "applies"),
        (False, path.contains(SEND_CODE_PATH)),
        (True, path.contains(VERIFY_CODE_PATH)),
    )
    api_calls = messages.where(is_accepted()).select(
        "user_id", "device_id", "ts", step_types
    )
    funnel_steps = materialize(api_calls.where("applies").distinct())

    timeline = Timeline.of(funnel_steps, ["user_id", "device_id"], ["ts", "is_check"])
    sends = timeline.scan(
        checked=BackwardFill(when(is_verification, col("ts")))
    ).rows.where(~is_verification)
    delay_ms = when(elapsed_ms("ts", "checked") <= WAIT_MS, elapsed_ms("ts", "checked"))
    return sends.groupBy(utc_day("ts").alias("send_day")).agg(
        count("*").alias("sends"),
        count(delay_ms).alias("verified"),
        (count(delay_ms) / count("*")).alias("verified_share"),
        avg(delay_ms).alias("mean_wait_ms"),
    )


def click_frequency_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute device conversion rate by number of clicks before any registration, in power-of-two buckets."""
    timeline = Timeline.of(read_events(spark, sf_dir), ["device_id"], NO_EXPIRY.order)
    devices = (
        timeline.scan(registered=RunningMax(is_registration()))
        .rows.groupBy("device_id")
        .agg(
            count_if(~col("registered")).alias("frequency"),
            bool_or("registered").alias("registered"),
        )
    )
    frequency_bucket = expr("shiftleft(1L, length(bin(frequency)) - 1)")
    return (
        devices.where(col("frequency") > 0)
        .groupBy(frequency_bucket.alias("frequency_band"))
        .agg(
            count("*").alias("devices"),
            F.sum("frequency").alias("clicks"),
            count_if("registered").alias("converted"),
        )
        .withColumn("conversion_rate", col("converted") / col("devices"))
    )
