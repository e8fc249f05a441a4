"""Training examples for the conversion models: each device's first click and its outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from touchline.credit import NO_EXPIRY
from touchline.functions.clock import elapsed_ms
from touchline.functions.frames import holds
from touchline.operators.timeline import RunningSum, Timeline, BackwardFill
from touchline.rules import WAIT_MS
from touchline.sources.events import is_click, is_registration


def first_clicks(events: DataFrame) -> DataFrame:
    """Return each device's first click with its conversion outcome.

    ``delay_ms`` is the time to the next registration, and ``converted`` is true if that is at most ``WAIT_MS``.
    """
    timeline = Timeline.of(events, ["device_id"], NO_EXPIRY.order).scan(
        click_no=RunningSum(is_click().cast("int")),
        registered_at=BackwardFill(when(is_registration(), col("ts"))),
    )
    delay = elapsed_ms("ts", "registered_at")
    return timeline.rows.where(is_click() & (col("click_no") == 1)).select(
        "device_id",
        col("row_id").alias("touch_id"),
        "creative_id",
        "country",
        "ts",
        delay.alias("delay_ms"),
        holds(delay <= WAIT_MS).alias("converted"),
    )
