"""Identity graph of accounts linked by shared registration devices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit

from touchline.functions.clock import HOUR_MS, floor_div
from touchline.functions.frames import union_by_name
from touchline.operators.graph import connected_components, nearest_sources
from touchline.operators.skew import lookup_join
from touchline.rules import FLOOD_CLICK_THRESHOLD
from touchline.sources.events import device_links, pairable_touches, read_registrations
from touchline.sources.tables import read_table
from touchline.storage.scratch import materialize

_DEVICE_NODE_PREFIX = "device "


def identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to a cluster of accounts linked by shared devices, identified by its minimum user id."""
    return account_clusters(read_registrations(spark, sf_dir))


def account_clusters(registrations: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its ``cluster_id`` and the cluster's user and device counts."""
    # Represent each device by its minimum user id, which preserves connectivity with one edge per user.
    min_user_id = F.min("user_id").over(Window.partitionBy("device_id"))
    links = materialize(device_links(registrations).withColumn("owner", min_user_id))
    is_representative = col("user_id") == col("owner")
    components = connected_components(
        links.where(~is_representative)
        .selectExpr("owner AS a", "user_id AS b")
        .distinct()
    )

    user_rows = union_by_name(
        [
            registrations.select("user_id"),
            links.where(is_representative).select("user_id", "owner"),
        ]
    )
    users = user_rows.groupBy("user_id").agg(count("owner").alias("devices"))
    labelled = users.join(components.toDF("user_id", "component"), "user_id", "left")
    members = materialize(
        labelled.withColumn("component", coalesce("component", "user_id"))
    )
    clusters = members.groupBy("component").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("devices").alias("cluster_devices"),
    )
    return lookup_join(members.drop("devices"), clusters, ["component"]).drop(
        "component"
    )


def suspect_link_distance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return users connected to a device that reached the click flood threshold in any hour, with the nearest such device.

    ``hops`` counts the devices on the path, so 1 means that the user registered on the suspect device itself.
    """
    touches = pairable_touches(read_table(spark, sf_dir, "ad_touches"))
    hourly_counts = touches.groupBy("device_id", floor_div("ts", HOUR_MS)).count()
    suspect_devices = hourly_counts.where(col("count") >= FLOOD_CLICK_THRESHOLD).select(
        "device_id"
    )
    users_per_device = count("*").over(Window.partitionBy("device_id"))
    links = materialize(
        device_links(read_registrations(spark, sf_dir)).withColumn(
            "sharers", users_per_device
        )
    )

    user_node = col("user_id").cast("string")
    device_node = concat(lit(_DEVICE_NODE_PREFIX), "device_id")
    suspect_links = links.join(suspect_devices, "device_id", "semi")
    seeds = suspect_links.groupBy(user_node.alias("node")).agg(
        F.min("device_id").alias("source")
    )
    edges = links.where(col("sharers") > 1).select(
        user_node.alias("a"), device_node.alias("b")
    )
    users = nearest_sources(edges, seeds).where(
        ~col("node").startswith(_DEVICE_NODE_PREFIX)
    )
    return users.select(
        col("node").cast("long").alias("user_id"),
        (col("distance") / 2 + 1).cast("int").alias("hops"),
        col("source").alias("suspect_device_id"),
    )
