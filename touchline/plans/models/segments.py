"""Behavioural device segmentation with k-means, e.g. one-time visitors, repeat clickers and heavy users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, log1p

from touchline.operators.kmeans import fit_centroids, nearest_centroid
from touchline.sources.events import is_click, is_registration, read_events
from touchline.storage.files import Folder
from touchline.storage.scratch import cached, materialize, create_scratch_folder

NUM_SEGMENTS = 6
FEATURE_COLUMNS = ("clicks", "creatives", "registrations", "users")


def segment_devices(
    events: DataFrame, folder: Folder, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Each device's counts and its ``segment``, numbered from the least active. Centres are saved in ``centres.json``.

    Devices are compared by the logarithm of one plus each count, so that a few floods do not claim all the segments.
    """
    device_features = materialize(
        events.groupBy("device_id", "creative_id", "user_id")
        .agg(
            count_if(is_click()).alias("clicks"),
            count_if(is_registration()).alias("registrations"),
        )
        .groupBy("device_id")
        .agg(
            F.sum("clicks").alias("clicks"),
            count("creative_id").alias("creatives"),
            F.sum("registrations").alias("registrations"),
            count("user_id").alias("users"),
        )
    )
    feature_vector = array(*map(log1p, FEATURE_COLUMNS))
    weighted_features = device_features.groupBy(*FEATURE_COLUMNS).agg(
        count("*").alias("weight")
    )
    with cached(
        weighted_features.select(feature_vector.alias("point"), "weight")
    ) as points:
        centroids = sorted(fit_centroids(points, num_segments), key=sum)
    folder.write_json(
        "centres.json",
        {"axes": [f"log1p({name})" for name in FEATURE_COLUMNS], "centres": centroids},
    )
    return device_features.withColumn(
        "segment", nearest_centroid(feature_vector, centroids)
    )


def device_behaviour_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster devices into six segments by their click, creative, registration and user counts."""
    return segment_devices(
        read_events(spark, sf_dir), create_scratch_folder(spark, "segments")
    )
