"""Tests for message parsing and validation. All messages are synthetic, and some are deliberately malformed."""

import json

from touchline.rules import VERIFY_CODE_PATH, SEND_CODE_PATH
from touchline.sources.messages import AdMessages, GatewayMessages, is_accepted
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe, physical_plan


def ad(**overrides) -> str:
    return json.dumps(
        {
            "creative_id": "42",
            "ef_idfdt": "d",
            "country": "US",
            "event_timestamp": 1000,
            **overrides,
        }
    )


def make_gateway_response(account=None, **overrides) -> str:
    envelope = {
        "data": {"dataObject": {"id": 7, "idfdt": "d"} if account is None else account}
    }
    return json.dumps(
        {
            "requestPath": VERIFY_CODE_PATH,
            "responseTime": 2000,
            "responseData": envelope,
            **overrides,
        }
    )


AD_VERDICTS = {
    "kept": [
        ad(country="GB", extra=[1]),
        ad(creative_id=42, event_timestamp="1000"),
        ad(ef_idfdt=" "),
    ],
    "filtered": [
        *(ad(country="DE"), ad(country="us"), ad(country="DE", ef_idfdt="")),
        *(ad(creative_id="7"), ad(creative_id="😀")),
    ],
    "missing_key": [
        ad(ef_idfdt=""),
        ad(ef_idfdt=None),
        ad(ef_idfdt=None, country=None),
    ],
    "bad_field": [
        ad(creative_id=None),
        ad(country=None),
        ad(event_timestamp=None),
        ad(event_timestamp=1.5),
    ],
    "malformed_json": [
        ad()[:-1],
        ad().replace('"', "'"),
        f"[{ad()}]",
        "42",
        "null",
        "",
    ],
}
GATEWAY_VERDICTS = {
    "kept": [
        make_gateway_response(requestPath=f"/x{SEND_CODE_PATH}?a=1"),
        make_gateway_response('{"id":"7","idfdt":"d"}'),
        make_gateway_response(
            responseData=json.dumps(
                {"data": json.dumps({"dataObject": {"id": 7, "idfdt": "d"}})}
            )
        ),
    ],
    "filtered": [
        *(
            make_gateway_response(requestPath=path)
            for path in ("/v1/api/order/pay", VERIFY_CODE_PATH.lower(), None)
        ),
        *(
            make_gateway_response(responseData=envelope)
            for envelope in (None, {"data": {}}, "<html>")
        ),
        *(
            make_gateway_response(account)
            for account in ({}, "{ }", [1], {"id": 0, "idfdt": ""})
        ),
    ],
    "missing_key": [
        make_gateway_response({"id": 7, "idfdt": ""}),
        make_gateway_response({"id": "guest"}),
    ],
    "bad_field": [
        make_gateway_response({"idfdt": "d"}),
        make_gateway_response({"id": 2**63, "idfdt": "d"}),
        make_gateway_response(responseTime="soon"),
    ],
    "malformed_json": [
        make_gateway_response()[:-1],
        make_gateway_response() + make_gateway_response(),
    ],
}


def lines(spark, texts):
    return create_dataframe(spark, [(text,) for text in texts], "line_text string")


def assert_verdicts(spark, parser, texts_by_verdict):
    expected = {
        text: verdict for verdict, texts in texts_by_verdict.items() for text in texts
    }
    assert (
        dict(
            collect_sorted_rows(
                parser.judge(lines(spark, expected)).select("line_text", "verdict")
            )
        )
        == expected
    )


def test_ad_verdicts(spark):
    assert_verdicts(spark, AdMessages(), AD_VERDICTS)


def test_gateway_verdicts(spark):
    assert_verdicts(spark, GatewayMessages(), GATEWAY_VERDICTS)


def test_countries_and_paths_are_configurable(spark):
    assert_verdicts(
        spark, AdMessages(["DE"]), {"kept": [ad(country="DE")], "filtered": [ad()]}
    )
    custom_path_response = make_gateway_response(requestPath="/a/join")
    assert_verdicts(
        spark,
        GatewayMessages(["/join"]),
        {"kept": [custom_path_response], "filtered": [make_gateway_response()]},
    )


def test_registration_preserves_user_id_precision_and_uses_first_matching_endpoint(
    spark,
):
    text = make_gateway_response(
        {"id": 2**53 + 1, "idfdt": " d"},
        requestPath=f"{SEND_CODE_PATH}?then={VERIFY_CODE_PATH}",
    )
    parsed = (
        GatewayMessages()
        .parse(lines(spark, [text]))
        .select("endpoint", "user_id", "device_id", "ts")
    )
    assert collect_sorted_rows(parsed) == [("validSmsCode", 2**53 + 1, " d", 2000)]


def test_filtering_parses_each_line_once(spark):
    assert (
        physical_plan(
            AdMessages().judge(lines(spark, [ad()])).where(is_accepted())
        ).count("from_json")
        == 1
    )
