"""Validation rules and readers for clicks and registrations, and the common event schema used to pair them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    row_number,
    trim,
    when,
)

from touchline.functions.frames import first_matching_label, union_by_name
from touchline.operators.sides import LEFT, RIGHT, union_sides, on_side
from touchline.rules import (
    COUNTRIES,
    MAX_USERS_PER_DEVICE,
    PLACEHOLDER_DEVICES,
    TIME_ZONES,
)
from touchline.sources.tables import AD, GATEWAY, read_table

EVENT_SCHEMA = (
    "side int, row_id bigint, device_id string, ts bigint, arrived_ms bigint, "
    "creative_id string, country string, user_id bigint"
)


def has_valid_creative_id() -> Column:
    """Check that ``creative_id`` is longer than one character. Single-character ids are placeholders."""
    return length("creative_id") > 1


def in_countries(countries: Sequence[str] = COUNTRIES) -> Column:
    """Check that ``country`` is in ``countries``. Matching is exact: ``us`` is not ``US`` and ``UK`` is not ``GB``."""
    return col("country").isin(list(countries))


def has_valid_user_id() -> Column:
    """Check that ``user_id`` is positive. Other values do not identify an account."""
    return col("user_id") > 0


def has_device_id() -> Column:
    """Check that ``device_id`` is neither null nor empty. An empty join key would match unrelated users."""
    return col("device_id").isNotNull() & (col("device_id") != "")


def is_placeholder_device() -> Column:
    """Check whether ``device_id`` is missing or is a known placeholder shared by many devices."""
    return lower(trim(coalesce("device_id", lit("")))).isin(*PLACEHOLDER_DEVICES)


def has_timestamp() -> Column:
    return col("ts").isNotNull()


def is_click() -> Column:
    return on_side(LEFT)


def is_registration() -> Column:
    return on_side(RIGHT)


def kind() -> Column:
    """Label an event as ``click`` or ``registration`` based on its side."""
    return when(is_click(), "click").otherwise("registration").alias("kind")


def time_zone() -> Column:
    """Map ``country`` to its time zone."""
    return first_matching_label(
        {zone: col("country") == country for country, zone in TIME_ZONES.items()}
    )


def pairable_touches(touches: DataFrame) -> DataFrame:
    """Return ad touches that have a device id and a timestamp, regardless of creative and country."""
    return touches.where(has_device_id() & has_timestamp()).withColumnRenamed(
        "touch_id", "row_id"
    )


def clicks(touches: DataFrame, countries: Sequence[str] = COUNTRIES) -> DataFrame:
    """Return the ad touches that are eligible for attribution."""
    return pairable_touches(touches).where(
        has_valid_creative_id() & in_countries(countries)
    )


def registrations(signups: DataFrame) -> DataFrame:
    """Return the gateway responses that are eligible for attribution. A user has one row per sign-in."""
    return signups.where(
        has_valid_user_id() & has_device_id() & has_timestamp()
    ).withColumnRenamed("signup_id", "row_id")


def device_events(touches: DataFrame, signups: DataFrame) -> DataFrame:
    """Union clicks (left side) and registrations (right side), using each row's source id as ``row_id``."""
    return union_sides(clicks(touches), registrations(signups))


def device_links(
    registrations_df: DataFrame, max_users: int = MAX_USERS_PER_DEVICE
) -> DataFrame:
    """Return distinct ``(device_id, user_id)`` pairs, excluding placeholder ids with more than ``max_users`` users.

    Keeping ``max_users + 1`` rows per device is enough to detect a placeholder. Spark also applies this rank limit
    before the shuffle, so a hot key never sends all of its users to a single task.
    """
    device_window = Window.partitionBy("device_id")
    device_users = registrations_df.select("device_id", "user_id").distinct()
    ranked = device_users.withColumn(
        "rank", row_number().over(device_window.orderBy("user_id"))
    )
    with_user_count = ranked.where(col("rank") <= max_users + 1).withColumn(
        "users", count("*").over(device_window)
    )
    return with_user_count.where(col("users") <= max_users).select(
        "device_id", "user_id"
    )


def read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return clicks(read_table(spark, data_dir, "ad_touches"))


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return registrations(read_table(spark, data_dir, "signups"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read clicks and registrations from the stored typed tables in the :func:`device_events` schema."""
    return union_sides(
        read_clicks(spark, data_dir), read_registrations(spark, data_dir)
    )


def read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``feed``, ``row_id``, ``device_id``, ``ts`` and ``arrived_ms`` for both feeds, including invalid rows."""
    tables = [(AD, "ad_touches", "touch_id"), (GATEWAY, "signups", "signup_id")]
    return union_by_name(
        read_table(spark, data_dir, table).select(
            lit(feed).alias("feed"),
            col(id_column).alias("row_id"),
            "device_id",
            "ts",
            "arrived_ms",
        )
        for feed, table, id_column in tables
    )
