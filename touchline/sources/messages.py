"""Parsing, validation rules and classification for the JSON messages of both feeds.

All logic is built from column expressions over ``line_text``, so the batch and streaming jobs share it.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, when

from touchline.functions.frames import first_matching_label, holds
from touchline.functions.json import as_integer, has_fields, with_json_object
from touchline.operators.sides import union_sides
from touchline.operators.skew import spread
from touchline.rules import COUNTRIES, REGISTRATION_PATHS
from touchline.sources.events import (
    in_countries,
    has_timestamp,
    has_valid_creative_id,
    has_device_id,
    has_valid_user_id,
)
from touchline.sources.tables import AD, GATEWAY

KEPT, FILTERED = "kept", "filtered"
REJECTION_REASONS = ("malformed_json", "missing_key", "bad_field")

# Path to the nested user object in a gateway message, outermost field first.
ENVELOPE_PATH = ("responseData", "data", "dataObject")


class MessageFormat(ABC):
    """Base class for parsing and validating one feed's messages.

    Attributes:
        event_schema: The schema of the typed fields of an accepted message.
        time_field: The top-level field that holds the event time.
        business_tests: The names of the checks that filter out well-formed but irrelevant messages.
    """

    event_schema: str
    time_field: str
    business_tests: Sequence[str]

    @abstractmethod
    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse ``line_text``, adding ``is_object`` and the typed fields. Unparseable fields are null."""

    @abstractmethod
    def tests(self) -> dict[str, Column]:
        """Return the validation checks by name, in order. A check is null if its field could not be parsed."""

    def first_failed_test(self) -> Column:
        """Return the name of the first check that a parsed message does not pass, or ``kept``."""
        return first_matching_label(
            {name: ~holds(check) for name, check in self.tests().items()}, KEPT
        )

    def verdict(self) -> Column:
        """Classify a parsed message as ``kept``, ``filtered`` (excluded by a business rule) or a rejection reason."""
        checks = self.tests()
        return first_matching_label(
            {
                "malformed_json": ~checks["json"],
                FILTERED: ~least(*(checks[name] for name in self.business_tests)),
                "missing_key": ~checks["device"],
                "bad_field": self.first_failed_test() != KEPT,
            },
            KEPT,
        )

    def judge(self, lines: DataFrame) -> DataFrame:
        """Parse and validate the messages, adding a ``verdict`` column."""
        return self.parse(lines).withColumn("verdict", self.verdict())


@dataclass(frozen=True)
class AdMessages(MessageFormat):
    """Message format for clicks reported by the ad network."""

    countries: Sequence[str] = COUNTRIES

    event_schema = "creative_id string, device_id string, country string, ts bigint"
    time_field = "event_timestamp"
    business_tests = ("creative", "country")

    def parse(self, lines):
        fields = ["creative_id", "ef_idfdt", "country", self.time_field]
        message = col("message")
        return with_json_object(
            spread(lines), "message", col("line_text"), fields
        ).select(
            *lines.columns,
            message.isNotNull().alias("is_object"),
            message["creative_id"].alias("creative_id"),
            message["ef_idfdt"].alias("device_id"),
            message["country"].alias("country"),
            as_integer(message[self.time_field]).alias("ts"),
        )

    def tests(self):
        return {
            "json": col("is_object"),
            "creative": has_valid_creative_id(),
            "country": in_countries(self.countries),
            "device": has_device_id(),
            "time": has_timestamp(),
        }


@dataclass(frozen=True)
class GatewayMessages(MessageFormat):
    """Message format for API gateway response logs. A request path matches if it contains one of ``paths``."""

    paths: Sequence[str] = REGISTRATION_PATHS

    event_schema = "endpoint string, user_id bigint, device_id string, ts bigint"
    time_field = "responseTime"
    business_tests = ("envelope", "endpoint", "user")

    def unwrap(self, lines: DataFrame, any_endpoint: bool = True) -> DataFrame:
        """Add a struct column for the ``message`` and for each envelope level, which may be a JSON-encoded string."""
        df = with_json_object(
            spread(lines),
            "message",
            col("line_text"),
            ["requestPath", self.time_field, ENVELOPE_PATH[0]],
        )
        level_fields = [*([inner] for inner in ENVELOPE_PATH[1:]), ["id", "idfdt"]]
        outer_text, *inner_texts = self.level_texts()
        if not any_endpoint:
            outer_text = when(self._endpoint().isNotNull(), outer_text)
        for level, text, fields in zip(
            ENVELOPE_PATH, [outer_text, *inner_texts], level_fields
        ):
            df = with_json_object(df, level, text, fields)
        return df

    def _endpoint(self) -> Column:
        """Return the last segment of the first entry in ``paths`` that the request path contains."""
        request_path = col("message")["requestPath"]
        endpoints = (
            when(request_path.contains(path), path.rsplit("/", 1)[-1])
            for path in self.paths
        )
        return coalesce(*endpoints, lit(None).cast("string"))

    @staticmethod
    def level_texts() -> list[Column]:
        """Return the JSON text of each envelope level of an unwrapped message."""
        return [
            col(parent)[level]
            for parent, level in zip(("message", *ENVELOPE_PATH), ENVELOPE_PATH)
        ]

    def typed_fields(self) -> list[Column]:
        """Return an unwrapped message's fields. ``broken_level`` is the first level that is not a non-empty object."""
        message = col("message")
        user = col(ENVELOPE_PATH[-1])
        levels = zip(ENVELOPE_PATH, self.level_texts())
        invalid_by_level = {
            level: col(level).isNull() | ~has_fields(text) for level, text in levels
        }
        return [
            message.isNotNull().alias("is_object"),
            message["requestPath"].alias("request_path"),
            self._endpoint().alias("endpoint"),
            first_matching_label(invalid_by_level).alias("broken_level"),
            as_integer(user["id"]).alias("user_id"),
            user["idfdt"].alias("device_id"),
            as_integer(message[self.time_field]).alias("ts"),
        ]

    def parse(self, lines):
        return self.unwrap(lines).select(*lines.columns, *self.typed_fields())

    def judge(self, lines):
        """Validate the messages, skipping envelope parsing for other endpoints, which are filtered out regardless."""
        parsed = self.unwrap(lines, any_endpoint=False).select(
            *lines.columns, *self.typed_fields()
        )
        return parsed.withColumn("verdict", self.verdict())

    def tests(self):
        return {
            "json": col("is_object"),
            "envelope": col("broken_level").isNull(),
            "endpoint": col("endpoint").isNotNull(),
            "user": has_valid_user_id(),
            "device": has_device_id(),
            "time": has_timestamp(),
        }


Formats = Mapping[str, MessageFormat]
FORMATS: Formats = {AD: AdMessages(), GATEWAY: GatewayMessages()}


def validate_feeds(
    lines_by_feed: Mapping[str, DataFrame], formats: Formats = FORMATS
) -> DataFrame:
    """Validate and union both feeds, adding ``feed``, ``side``, typed fields and ``verdict``. Ads are the left side."""
    ads, responses = (
        formats[feed].judge(lines_by_feed[feed]).withColumn("feed", lit(feed))
        for feed in (AD, GATEWAY)
    )
    return union_sides(ads, responses)


def is_accepted() -> Column:
    return col("verdict") == KEPT


def is_rejected() -> Column:
    """Return whether a message was rejected as invalid, rather than accepted or filtered out."""
    return col("verdict").isin(*REJECTION_REASONS)
