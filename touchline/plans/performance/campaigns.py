"""Rollups and rankings of the attributions stored in the index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    lit,
)

from touchline.credit import stored_attributions, join_catalogue
from touchline.functions.clock import utc_week
from touchline.operators.timeline import RunningSum, Timeline
from touchline.sources.tables import read_table
from touchline.storage.scratch import materialize


def channel_campaign_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up attribution, user and creative counts by channel, campaign and country, marking subtotals with ``*``."""
    attributions = stored_attributions(read_table(spark, sf_dir, "index_docs"))
    dimensions = ("channel", "campaign", "country")
    totals = (
        join_catalogue(
            attributions, read_table(spark, sf_dir, "creatives"), "channel", "campaign"
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("attributions"),
            count_distinct("user_id").alias("users"),
            count_distinct("creative_id").alias("creatives"),
        )
    )
    return totals.fillna("*", list(dimensions)).select(
        "depth", *dimensions, "attributions", "users", "creatives"
    )


def top_creatives_weekly(
    spark: SparkSession, sf_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top creatives by distinct users per country and week, with their rank in the previous week."""
    weekly_users = materialize(
        stored_attributions(read_table(spark, sf_dir, "index_docs"))
        .groupBy("country", utc_week("ts").alias("week_start"), "creative_id")
        .agg(count_distinct("user_id").alias("users"))
    )
    with_sort_key = weekly_users.withColumn("behind", -col("users"))
    ranking = Timeline.of(
        with_sort_key, ["country", "week_start"], ["behind", "creative_id"]
    )
    ranked = ranking.scan(place=RunningSum(lit(1))).rows.withColumn(
        "place", col("place").cast("int")
    )
    previous_week = ranked.selectExpr(
        "country",
        "date_add(week_start, 7) AS week_start",
        "creative_id",
        "place AS previous_place",
    )
    return (
        ranked.where(col("place") <= top_n)
        .join(previous_week, ["country", "week_start", "creative_id"], "left")
        .select(
            "country", "week_start", "place", "creative_id", "users", "previous_place"
        )
    )
