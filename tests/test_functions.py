from datetime import date, datetime

from pyspark.sql.functions import col, lit

from touchline.functions import clock
from touchline.functions.clock import MAX_EPOCH_MS, HOUR_MS, MIN_EPOCH_MS, epoch_ms
from touchline.functions.json import (
    as_integer,
    field_types,
    with_json_object,
    with_schema_signature,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe

# Synthetic JSON strings, most of them deliberately malformed.
VALID_JSON_OBJECTS = {
    '{"a":"x"}': "x",
    ' \t{"a": 12}\r\n': "12",
    '{"a":1,"a":"last"}': "last",
    '{"a":"1","a":null}': None,
    '{"A":1,"b":{"a":2}}': None,
    '{"a":{"b": [1]}}': '{"b":[1]}',
    '{"a":"\\/\\u00e9"}': "/é",
    "{}": None,
    '{"a":12.50}': "12.50",
    '{"b":":1.0\\":2.0", "c":[1.0], "\\u0061" : -1e3 }': "-1e3",
    '{"a":1e999}': "1e999",
    '{"a":"1.50"}': "1.50",
    '{"a":{"b":0.10}}': '{"b":"0.10"}',
}
INVALID_JSON_OBJECTS = [
    *("", " ", "null", "42", '"{}"', '[{"a":1}]', "WARN buffer full"),
    *(
        '{"a":1',
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"b":"\\x"}',
        '{"b":"\t"}',
    ),
    *(
        '{"a":1} junk',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1},{"a":2}]}',
        '{"a":1}],"b":[1',
    ),
    *(
        '{"a":1},{"__marker__":0}]} junk',
        '{}],"__items__":[{"a":1}',
        '{"a":1.}',
        '{"a":1.5.5}',
        "{1.5:2}",
    ),
    *('{"a":01.5}', '{"a":1e}', '{"a":1.5"b"}', '{"a"::1.5}'),
]


def texts(spark, values):
    return create_dataframe(spark, [(value,) for value in values], "text string")


def test_parses_only_a_single_strict_json_object(spark):
    parsed_df = with_json_object(
        texts(spark, [*VALID_JSON_OBJECTS, *INVALID_JSON_OBJECTS, None]),
        "object",
        col("text"),
        ["a"],
    )
    assert (
        dict(
            collect_sorted_rows(
                parsed_df.where("object IS NOT NULL").select("text", "object.a")
            )
        )
        == VALID_JSON_OBJECTS
    )


def test_as_integer_accepts_only_exact_64_bit_integers(spark):
    expected = {str(MAX_EPOCH_MS): MAX_EPOCH_MS, "-5": -5, str(2**53 + 1): 2**53 + 1}
    expected |= dict.fromkeys([str(2**63), "1.0", "1e3", " 5", "5\n", "+5", "", "soon"])
    assert (
        dict(
            collect_sorted_rows(
                texts(spark, expected).select("text", as_integer(col("text")))
            )
        )
        == expected
    )


def test_field_types_reports_quoted_json_values_as_strings(spark):
    text = '{"n":"x","n":-1.5,"q \\"x\\"":"{}","":"true","t":false,"z":null,"o":{"k":1},"l":[],"s":""}'
    signature_df = with_schema_signature(texts(spark, [text]), "outline", col("text"))
    assert signature_df.select(field_types(col("outline"))).first()[0] == {
        **dict.fromkeys(['q "x"', "", "s"], "string"),
        **{"n": "number", "t": "boolean", "z": "null", "o": "object", "l": "array"},
    }


def test_schema_signature_is_set_only_for_valid_json_objects(spark):
    long_text = '{"a":"' + '\\"x' * 100_000 + '"}'
    signature_df = with_schema_signature(
        texts(spark, [*VALID_JSON_OBJECTS, long_text, *INVALID_JSON_OBJECTS]),
        "outline",
        col("text"),
    )
    assert {
        text for text, signature in collect_sorted_rows(signature_df) if signature
    } == {*VALID_JSON_OBJECTS, long_text}


def test_time_arithmetic_saturates_on_overflow(spark):
    bounds_df = create_dataframe(
        spark, [(MIN_EPOCH_MS, MAX_EPOCH_MS)], "first bigint, last bigint"
    )
    result_df = bounds_df.select(
        clock.saturating_add("last", 5),
        clock.elapsed_ms("first", "last"),
        clock.saturating_add("first", -5),
        clock.elapsed_ms("last", "first"),
    )
    assert collect_sorted_rows(result_df) == [
        (MAX_EPOCH_MS, MAX_EPOCH_MS, MIN_EPOCH_MS, MIN_EPOCH_MS)
    ]


def test_day_and_week_boundaries_use_utc(spark):
    timestamps_df = create_dataframe(
        spark,
        [(-1,), (epoch_ms("2025-03-09 23:59:59"),), (epoch_ms("2025-03-10"),)],
        "ms bigint",
    )
    assert collect_sorted_rows(
        timestamps_df.select(clock.utc_day("ms"), clock.utc_week("ms"))
    ) == [
        (date(1969, 12, 31), date(1969, 12, 29)),
        (date(2025, 3, 9), date(2025, 3, 3)),
        (date(2025, 3, 10), date(2025, 3, 10)),
    ]


def test_next_local_hour_is_strictly_later_and_handles_dst(spark):
    pre_dst_10am_ms = epoch_ms("2025-03-08 10:00-05:00")
    timestamps_df = create_dataframe(
        spark,
        [(pre_dst_10am_ms - 1,), (pre_dst_10am_ms,), (MAX_EPOCH_MS,)],
        "ms bigint",
    )
    assert collect_sorted_rows(
        timestamps_df.select(clock.next_local_hour("ms", lit("America/New_York"), 10))
    ) == [
        (None,),
        (datetime(2025, 3, 8, 15),),
        (datetime(2025, 3, 9, 14),),
    ]


def test_timeliness_bounds_are_inclusive(spark):
    timestamps_df = create_dataframe(
        spark,
        [(None,), (-HOUR_MS - 1,), (-HOUR_MS,), (HOUR_MS,), (HOUR_MS + 1,)],
        "ts bigint",
    )
    classified_rows = collect_sorted_rows(
        timestamps_df.select("ts", clock.classify_timeliness("ts", lit(0), HOUR_MS))
    )
    assert [label for _, label in classified_rows] == [
        "untimed",
        "late",
        "timely",
        "timely",
        "ahead",
    ]
