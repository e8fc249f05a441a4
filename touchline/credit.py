"""Pairing rules for clicks and registrations, and transformations from their pairs to attribution outputs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, sha1, to_json

from touchline.functions.clock import elapsed_ms
from touchline.operators.pairing import PairingRule, pairs, pair_events
from touchline.rules import UNKNOWN, WAIT_MS
from touchline.sinks.index import DOCUMENT_FIELDS
from touchline.sources.events import in_countries

BY_ARRIVAL = PairingRule("device_id", "arrived_ms", ("row_id",))
NO_EXPIRY = PairingRule("device_id", "ts", ("row_id",))
OWN_EXPIRY = replace(NO_EXPIRY, wait=WAIT_MS)
SHARED_TIMERS = replace(OWN_EXPIRY, shared_timers=True)

ATTRIBUTION_COLUMNS = ("signup_id", "touch_id", *DOCUMENT_FIELDS)
ATTRIBUTION_SCHEMA = "signup_id bigint, touch_id bigint, user_id bigint, creative_id string, country string, ts bigint"


def _attribution_columns() -> list[Column]:
    """Return the click's creative and country and the registration's user and timestamp, regardless of event order."""
    side_by_column = {
        "user_id": "right",
        "creative_id": "left",
        "country": "left",
        "ts": "right",
    }
    return [col(f"{side}_{name}").alias(name) for name, side in side_by_column.items()]


def credits(pairs_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project typed event pairs to ``ATTRIBUTION_COLUMNS``, ``device_id`` and the click-to-registration ``lag_ms``."""
    return pairs_df.select(
        col("right_row_id").alias("signup_id"),
        col("left_row_id").alias("touch_id"),
        *_attribution_columns(),
        "device_id",
        elapsed_ms("left_ts", "right_ts").alias("lag_ms"),
        *extra_columns,
    )


def attribute(
    events_df: DataFrame, rule: PairingRule, *extra_columns: Column | str
) -> DataFrame:
    """Pair typed events under ``rule`` and return the attributions (see :func:`credits`)."""
    return credits(pairs(pair_events(events_df, rule), rule), *extra_columns)


def documents(
    pairs_df: DataFrame, *id_columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert pairs with a non-null creative to index documents, hashing ``id_columns`` into a stable ``doc_id``."""
    doc_id = sha1(to_json(array(*(col(name).cast("string") for name in id_columns))))
    return pairs_df.select(
        doc_id.alias("doc_id"), *_attribution_columns(), *keep
    ).where(col("creative_id").isNotNull())


def stored_attributions(documents_df: DataFrame) -> DataFrame:
    """Return deduplicated attributions from index documents, dropping rows with nulls or out-of-scope countries."""
    return (
        documents_df.select(*DOCUMENT_FIELDS).dropna().where(in_countries()).distinct()
    )


def join_catalogue(df: DataFrame, creatives_df: DataFrame, *columns: str) -> DataFrame:
    """Left-join ``columns`` from the creative catalogue, using ``unknown`` for nulls and unmatched creatives.

    There is no broadcast hint: Spark broadcasts the catalogue if it is small enough, and shuffles it otherwise.
    """
    return df.join(
        creatives_df.select("creative_id", *columns), "creative_id", "left"
    ).fillna(UNKNOWN, list(columns))


def filter_for_follow_up(df: DataFrame, creatives_df: DataFrame) -> DataFrame:
    """Keep rows whose creative is flagged for follow-up messages, and add its ``channel``."""
    return df.join(
        creatives_df.where("follow_up").select("creative_id", "channel"), "creative_id"
    )
