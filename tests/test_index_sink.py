import base64
import io
import json
import urllib.error
import urllib.request
from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from touchline.sinks.index import (
    DOCUMENT_SCHEMA,
    DeliveryError,
    IndexTarget,
    index_documents,
    folder_index,
    index_writer,
    read_attributions,
    read_index,
    delete_documents,
    send_request,
    split_requests,
)
from touchline.sources.topics import read_folder_stream
from touchline.streaming.job import StreamJob
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe

SCHEMA = f"doc_id string, {DOCUMENT_SCHEMA}"
DOCUMENTS = [(f"id {number}", number, "42", "US", 1000) for number in range(5)]
INDEX_TARGET = IndexTarget(
    ["https://one.example", "https://two.example/"], "credits", backoff_s=0, attempts=3
)

# Dummy credentials for testing.
AUTHENTICATED_TARGET = replace(
    INDEX_TARGET, username="writer", password="not-a-real-password"
)


@pytest.fixture
def http(monkeypatch):
    """Mock ``urlopen`` to record ``requests`` and raise any errors queued in ``outcomes``."""

    def urlopen(request, timeout):
        urlopen.requests.append(request)
        if urlopen.outcomes:
            raise urlopen.outcomes.pop(0)
        return type("Response", (io.BytesIO,), {"status": 200})(b'{"errors": false}')

    urlopen.requests, urlopen.outcomes = [], []
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return urlopen


def test_bulk_bodies_are_bounded_newline_terminated_and_non_empty(
    spark, folder, tmp_path
):
    target = replace(folder_index(folder), max_documents=2)
    index_documents(
        create_dataframe(spark, DOCUMENTS, SCHEMA).repartition(4, "country"), target
    )
    bodies = [path.read_text() for path in tmp_path.rglob("*.ndjson")]
    assert sorted(body.count("\n") for body in bodies) == [2, 4, 4]
    assert all(body.endswith("}\n") for body in bodies)
    assert all(
        json.loads(body.split("\n")[0])["index"]["_index"] == target.index
        for body in bodies
    )


@given(
    st.lists(st.binary(min_size=1, max_size=30)), st.integers(1, 5), st.integers(1, 50)
)
def test_split_requests_preserves_items_and_respects_limits(
    items, max_documents, max_bytes
):
    requests = list(
        split_requests(
            items,
            replace(INDEX_TARGET, max_documents=max_documents, max_bytes=max_bytes),
        )
    )
    assert [item for request in requests for item in request] == items
    assert all(1 <= len(request) <= max_documents for request in requests)
    assert all(
        len(request) == 1 or len(b"".join(request)) <= max_bytes for request in requests
    )


def test_redelivery_upserts_documents_with_ids_and_duplicates_those_without(
    spark, folder
):
    with_ids = folder_index(folder, "with")
    without_ids = folder_index(folder, "without")
    for country in ("US", "GB"):
        documents = create_dataframe(spark, DOCUMENTS, SCHEMA).replace("US", country)
        index_documents(documents, with_ids)
        index_documents(documents.drop("doc_id"), without_ids)
    assert collect_sorted_rows(read_attributions(spark, with_ids)) == [
        (number, "42", "GB", 1000) for number in range(5)
    ]
    assert read_index(spark, without_ids).count() == 10


def test_document_json_is_compact_lossless_and_minimally_escaped(spark, folder):
    target = folder_index(folder)
    documents = [
        ('a"\n', 2**63 - 1, 'é😀/"\\\n\x1f ', None, -1),
        ("b", None, None, None, None),
    ]
    index_documents(create_dataframe(spark, documents, SCHEMA), target)
    assert collect_sorted_rows(read_index(spark, target).drop("index_name")) == [
        (
            'a"\n',
            '{"user_id":9223372036854775807,"creative_id":"é😀/\\"\\\\\\n\\u001F ","ts":-1}',
        ),
        ("b", "{}"),
    ]


def test_index_writer_indexes_streaming_input(spark, folder):
    create_dataframe(spark, DOCUMENTS, SCHEMA).write.parquet((folder / "input").path)
    target = folder_index(folder)
    stream = read_folder_stream(spark, (folder / "input").path, SCHEMA)
    StreamJob(folder / "job").start(index_writer(stream, target)).awaitTermination()
    assert collect_sorted_rows(read_attributions(spark, target)) == [
        document[1:] for document in DOCUMENTS
    ]


def test_basic_auth_is_sent_only_with_credentials(http):
    for target in (INDEX_TARGET, AUTHENTICATED_TARGET):
        send_request([b"item\n"], target, target.transport())
    token = base64.b64encode(b"writer:not-a-real-password").decode()
    assert [request.get_header("Authorization") for request in http.requests] == [
        None,
        f"Basic {token}",
    ]
    assert {request.data for request in http.requests} == {b"item\n"}
    assert {request.get_header("Content-type") for request in http.requests} == {
        INDEX_TARGET.content_type
    }


def test_connection_error_fails_over_to_next_host(http):
    http.outcomes.append(urllib.error.URLError("connection refused"))
    send_request([b"item\n"], INDEX_TARGET, INDEX_TARGET.transport())
    assert {request.full_url for request in http.requests} == {
        "https://one.example/_bulk",
        "https://two.example/_bulk",
    }


def test_password_is_not_leaked_in_reprs_or_errors(http):
    http.outcomes.append(
        urllib.error.HTTPError("", 403, "Forbidden", None, io.BytesIO(b"no access"))
    )
    with pytest.raises(DeliveryError, match="no access") as exc_info:
        send_request(
            [b"item\n"], AUTHENTICATED_TARGET, AUTHENTICATED_TARGET.transport()
        )
    assert (
        AUTHENTICATED_TARGET.password
        not in f"{AUTHENTICATED_TARGET} {AUTHENTICATED_TARGET!r} {AUTHENTICATED_TARGET.transport()!r} {exc_info.value}"
    )


@pytest.mark.parametrize(
    "change",
    [{"hosts": []}, {"index": ""}, {"username": "alone"}, {"content_type": "text/csv"}],
)
def test_invalid_target_config_is_rejected(change):
    with pytest.raises(ValueError):
        replace(INDEX_TARGET, **change)


def test_deleted_documents_are_absent_until_reindexed(spark, folder):
    index = folder_index(folder)
    documents = create_dataframe(spark, DOCUMENTS, SCHEMA)
    index_documents(documents.where("user_id < 4"), index)
    delete_documents(documents.where("user_id > 1"), index)
    index_documents(documents.where("user_id = 3"), index)
    assert collect_sorted_rows(read_attributions(spark, index).select("user_id")) == [
        (0,),
        (1,),
        (3,),
    ]


def test_implicit_local_path_is_rejected_on_cluster(spark, monkeypatch, tmp_path):
    documents = create_dataframe(spark, DOCUMENTS, SCHEMA)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="own disk"):
        index_documents(documents, IndexTarget([str(tmp_path)], "credits"))
