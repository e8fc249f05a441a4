"""Data quality reports on feed contents, invalid messages and inconsistent ids."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    substring_index,
    translate,
    trim,
    when,
)

from touchline.functions.frames import first_matching_label, union_by_name, sum_if
from touchline.functions.json import field_types, with_schema_signature
from touchline.operators.skew import spread
from touchline.sources.events import (
    has_valid_creative_id,
    has_device_id,
    has_valid_user_id,
    read_feed_rows,
)
from touchline.sources.messages import ENVELOPE_PATH, FORMATS, GatewayMessages
from touchline.sources.tables import AD, GATEWAY, LINE_TABLES, read_feeds, read_table
from touchline.sources.topics import arrival_day, decode_records, read_stored_records
from touchline.storage.scratch import materialize


def feed_filter_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each input file's lines by outcome: accepted, or the first validation check they failed."""
    lines = read_feeds(spark, sf_dir, LINE_TABLES)
    outcomes = union_by_name(
        parser.parse(lines[feed]).withColumns(
            {"feed": lit(feed), "outcome": parser.first_failed_test()}
        )
        for feed, parser in FORMATS.items()
    )
    counts = outcomes.groupBy("feed", "file_name", "outcome").agg(
        count("*").alias("line_count")
    )
    file_window = Window.partitionBy("feed", "file_name")
    return counts.withColumn(
        "share", col("line_count") / F.sum("line_count").over(file_window)
    )


def feed_field_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the message share and first and last day seen for each topic, top-level field and JSON type.

    Messages are reduced to schema signatures before deduplication to avoid shuffling payloads. Only the few
    distinct signatures are exploded into fields.
    """
    records = with_schema_signature(
        decode_records(spread(read_stored_records(spark, sf_dir))),
        "outline",
        col("line_text"),
    )
    messages = records.select(
        "topic", "partition_no", "offset_no", arrival_day(), "outline"
    ).dropna(subset="outline")
    signatures = materialize(
        messages.distinct().groupBy("topic", "arrival_day", "outline").count()
    )
    totals = signatures.groupBy("topic").agg(F.sum("count").alias("total"))
    fields = (
        signatures.select(
            "*", explode(field_types(col("outline"))).alias("field_name", "json_type")
        )
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.sum("count").alias("messages"),
            F.min("arrival_day").alias("first_day"),
            F.max("arrival_day").alias("last_day"),
        )
    )
    return fields.join(totals, "topic").selectExpr(
        "topic",
        "field_name",
        "json_type",
        "messages",
        "messages / total AS share",
        "first_day",
        "last_day",
    )


def gateway_envelope_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count malformed response envelopes by nesting level, and complete ones with user and device ids, per endpoint."""
    parser = GatewayMessages()
    calls = parser.unwrap(read_table(spark, sf_dir, "gateway_lines")).select(
        "*", *parser.typed_fields()
    )
    broken_level = col("broken_level")
    is_complete = broken_level.isNull()

    # A level's JSON type is only visible in its parent. A string-encoded, non-empty object always contains a backslash.
    may_be_string_encoded = is_complete & col("line_text").contains("\\")
    for level, parent_json in zip(
        ENVELOPE_PATH, [col("line_text"), *parser.level_texts()]
    ):
        calls = with_schema_signature(
            calls, f"around_{level}", when(may_be_string_encoded, parent_json)
        )
    is_string_encoded = lit("string").isin(
        *(field_types(col(f"around_{level}"))[level] for level in ENVELOPE_PATH)
    )

    endpoint = coalesce(substring_index("request_path", "?", 1), lit(""))
    failure_levels = zip(("no_response", "no_data", "no_object"), ENVELOPE_PATH)
    return (
        calls.where("is_object")
        .groupBy(endpoint.alias("endpoint"))
        .agg(
            count("*").alias("calls"),
            *(
                count_if(broken_level == level).alias(name)
                for name, level in failure_levels
            ),
            count_if(is_complete).alias("complete"),
            count_if(is_string_encoded).alias("wrapped"),
            count_if(has_valid_user_id() & has_device_id()).alias("identified"),
        )
    )


def device_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find device ids that differ only in case or padding, and count registrations that match no click as a result."""
    variants = (
        read_feed_rows(spark, sf_dir)
        .groupBy("device_id")
        .agg(
            count_if(col("feed") == AD).alias("touches"),
            count_if(col("feed") == GATEWAY).alias("signups"),
        )
    )
    canonical_id = translate(
        trim("device_id"), string.ascii_lowercase, string.ascii_uppercase
    )
    unmatched_signups = when(
        F.sum("touches") > 0, sum_if(col("touches") == 0, "signups")
    ).otherwise(0)
    return (
        variants.groupBy(canonical_id.alias("canonical_id"))
        .agg(
            count("*").alias("spellings"),
            F.sum("touches").alias("touch_rows"),
            F.sum("signups").alias("signup_rows"),
            unmatched_signups.alias("stranded_signups"),
        )
        .where((col("canonical_id") != "") & (col("spellings") > 1))
    )


def creative_catalog_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find creatives that are referenced but ``unlisted``, or are in the catalog but ``unused`` or with ``no_channel``."""
    references = union_by_name(
        read_table(spark, sf_dir, table).withColumn("source", lit(table))
        for table in ("ad_touches", "index_docs", "creatives")
    )
    source = col("source")
    usage = (
        references.where(has_valid_creative_id())
        .groupBy("creative_id")
        .agg(
            count_if(source == "ad_touches").alias("touches"),
            count_if(source == "index_docs").alias("documents"),
            bool_or(source == "creatives").alias("listed"),
            bool_or(col("channel").isNotNull()).alias("has_channel"),
        )
    )
    problems = {
        "unlisted": ~col("listed"),
        "unused": col("touches") + col("documents") == 0,
        "no_channel": ~col("has_channel"),
    }
    classified = usage.select(
        "creative_id",
        first_matching_label(problems).alias("problem"),
        "touches",
        "documents",
    )
    return classified.dropna(subset="problem")
