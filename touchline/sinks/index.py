"""Search index sink. Documents are serialized in the JVM, and each task sends its partition in bounded bulk requests.

Spark may rerun a task or micro-batch, so delivery is at-least-once. Documents with an id are upserted, which makes
their writes idempotent and the result effectively exactly-once.
"""

import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from touchline.sinks.transports import FolderTransport, HttpTransport, Reply, Transport
from touchline.storage.files import Folder, empty_dataframe
from touchline.storage.scratch import is_single_node

DOCUMENT_FIELDS = ("user_id", "creative_id", "country", "ts")
DOCUMENT_SCHEMA = "user_id bigint, creative_id string, country string, ts bigint"

_CONTENT_TYPES = ("application/x-ndjson", "application/json")
_HTTP_TOO_MANY_REQUESTS = 429


class DeliveryError(RuntimeError):
    """Raised when the index rejects a document or is still unavailable after all retries."""


@dataclass(frozen=True)
class IndexTarget:
    """Connection, batching and retry settings for a target index.

    Attributes:
        hosts: The service's ``http(s)://`` URLs, or a single path for a folder-backed index.
        index: The name of the index.
        username, password: Optional basic authentication credentials, sent to every host.
        max_documents, max_bytes: Limits per bulk request. An oversized document is sent in its own request.
        attempts, backoff_s: Maximum attempts on throttling or server errors, and the initial backoff, which doubles.
    """

    hosts: Sequence[str]
    index: str
    content_type: str = _CONTENT_TYPES[0]
    username: str | None = None
    password: str | None = field(default=None, repr=False)
    max_documents: int = 10_000
    max_bytes: int = 5 << 20
    attempts: int = 8
    backoff_s: float = 0.5
    timeout_s: float = 60.0

    def __post_init__(self):
        if isinstance(self.hosts, str) or not self.hosts or not self.index:
            raise ValueError("an index needs a list of hosts and a name")
        if self.is_folder and len(self.hosts) > 1:
            raise ValueError("give either http(s) hosts or a single folder")
        if (self.username is None) != (self.password is None):
            raise ValueError(
                "basic authentication needs both a user name and a password"
            )
        if self.content_type.split(";")[0] not in _CONTENT_TYPES:
            raise ValueError(
                f"documents are JSON, so the content type must be one of {_CONTENT_TYPES}"
            )
        if min(self.max_documents, self.max_bytes, self.attempts) < 1:
            raise ValueError("request limits and attempts must be positive")

    @property
    def is_folder(self) -> bool:
        return not all(host.startswith(("http://", "https://")) for host in self.hosts)

    @property
    def folder(self) -> str:
        """The storage path of a folder-backed index."""
        if not self.is_folder:
            raise ValueError("this index is not kept in a folder")
        return f"{self.hosts[0].rstrip('/')}/{self.index}"

    def transport(self) -> Transport:
        if self.is_folder:
            return FolderTransport(self.folder)
        credentials = None if self.username is None else (self.username, self.password)
        return HttpTransport(self.hosts, self.content_type, credentials, self.timeout_s)


def folder_index(folder: Folder, index_name: str = "attributions") -> IndexTarget:
    """Return a target for an index stored under ``folder`` instead of in a search service."""
    return IndexTarget([(folder / "indices").uri], index_name)


def document_json() -> Column:
    """Serialize an attribution's ``DOCUMENT_FIELDS`` as compact JSON, omitting nulls."""
    return to_json(struct(*DOCUMENT_FIELDS), {"ignoreNullFields": "true"})


def bulk_actions(documents: DataFrame, index_name: str) -> DataFrame:
    """Build the bulk ``action`` and ``document`` lines for each row. Without a ``doc_id``, the index generates one."""
    metadata = [lit(index_name).alias("_index")]
    if "doc_id" in documents.columns:
        metadata.append(col("doc_id").alias("_id"))
    action = to_json(
        struct(struct(*metadata).alias("index")), {"ignoreNullFields": "true"}
    )
    return documents.select(action.alias("action"), document_json().alias("document"))


def index_documents(
    documents: DataFrame, target: IndexTarget, transport: Transport | None = None
) -> None:
    """Write ``documents`` to the index, blocking until all are acknowledged."""
    item = concat_ws("\n", "action", "document")
    _send(bulk_actions(documents, target.index), item, target, transport)


def delete_documents(
    documents: DataFrame, target: IndexTarget, transport: Transport | None = None
) -> None:
    """Delete documents from the index by ``doc_id``, ignoring ids that do not exist."""
    metadata = struct(lit(target.index).alias("_index"), col("doc_id").alias("_id"))
    _send(documents, to_json(struct(metadata.alias("delete"))), target, transport)


def _send(
    df: DataFrame, item: Column, target: IndexTarget, transport: Transport | None
) -> None:
    if target.is_folder and not urlsplit(target.folder).scheme:
        target = resolve_folder(df.sparkSession, target)
    items = df.select(concat(item, lit("\n")).cast("binary").alias("item"))
    send = partial(
        _send_partition, target=target, transport=transport or target.transport()
    )
    items.mapInArrow(send, "nothing int").write.format("noop").mode("append").save()


def resolve_folder(spark: SparkSession, target: IndexTarget) -> IndexTarget:
    """Resolve a folder-backed target's path to a full URI. On a cluster, a local path needs an explicit ``file:``."""
    (path,) = target.hosts
    uri = Folder(spark, path).uri
    if (
        uri.startswith("file:")
        and not path.startswith("file:")
        and not is_single_node(spark)
    ):
        raise ValueError(
            f"{path} would be on each executor's own disk; name a shared folder"
        )
    return replace(target, hosts=[uri])


def index_writer(
    documents: DataFrame, target: IndexTarget, transport: Transport | None = None
) -> DataStreamWriter:
    """Return a stream writer that indexes each micro-batch of ``documents`` before the batch is committed."""
    return documents.writeStream.foreachBatch(
        lambda batch, _: index_documents(batch, target, transport)
    )


def _send_partition(
    batches: Iterable[pa.RecordBatch], target: IndexTarget, transport: Transport
) -> Iterator[pa.RecordBatch]:
    items = (
        item
        for batch in batches
        for item in batch["item"].to_numpy(zero_copy_only=False)
    )
    for request in split_requests(items, target):
        send_request(request, target, transport)
    return iter(())


def split_requests(
    items: Iterable[bytes], target: IndexTarget
) -> Iterator[list[bytes]]:
    """Batch items into non-empty bulk requests within the target's document and byte limits."""
    request, size_bytes = [], 0
    for item in items:
        if request and (
            len(request) == target.max_documents
            or size_bytes + len(item) > target.max_bytes
        ):
            yield request
            request, size_bytes = [], 0
        request.append(item)
        size_bytes += len(item)
    if request:
        yield request


def send_request(items: list[bytes], target: IndexTarget, transport: Transport) -> None:
    """Send one bulk request, retrying items that hit throttling or a server error with exponential backoff."""
    for attempt in range(target.attempts):
        if attempt:
            time.sleep(target.backoff_s * 2 ** (attempt - 1))
        failures = _parse_failed_items(items, transport(b"".join(items)))
        if not failures:
            return
        for _, status, error in failures:
            if status != _HTTP_TOO_MANY_REQUESTS and status < 500:
                raise DeliveryError(
                    f"index {target.index} rejected a document with status {status}: {error}"
                )
        items = [item for item, _, _ in failures]
    _, status, error = failures[0]
    raise DeliveryError(
        f"{len(items)} documents undelivered after {target.attempts} attempts ({status}): {error}"
    )


def _parse_failed_items(
    items: list[bytes], response: Reply
) -> list[tuple[bytes, int, object]]:
    """Return each failed item with its status and error. Items can fail even when the bulk request succeeds."""
    if response.status >= 300:
        return [(item, response.status, response.body.get("error")) for item in items]
    if response.body.get("errors") is False:
        return []
    results = [
        result for entry in response.body.get("items", []) for result in entry.values()
    ]
    if len(results) != len(items):
        raise DeliveryError(
            f"the reply accounts for {len(results)} of {len(items)} documents"
        )
    return [
        (item, result["status"], result.get("error"))
        for item, result in zip(items, results)
        if result["status"] >= 300 and result.get("result") != "not_found"
    ]


def read_index(spark: SparkSession, target: IndexTarget) -> DataFrame:
    """Read the latest ``document`` for each ``doc_id`` from a folder-backed index, excluding deleted documents."""
    if not Folder(spark, target.folder).exists():
        return empty_dataframe(
            spark, "doc_id string, index_name string, document string"
        )
    request_bodies = spark.read.text(target.folder, wholetext=True)
    item_array = regexp_extract_all(
        "value", lit(r'\{"delete"[^\n]++|[^\n]++\n[^\n]++'), 0
    )
    items = request_bodies.select("_metadata.file_name", posexplode(item_array))
    action = from_json(
        substring_index("col", "\n", 1),
        "index struct<_id:string>, delete struct<_id:string>",
    )
    operations = items.withColumn("action", action).select(
        coalesce(
            "action.index._id", "action.delete._id", concat_ws("#", "file_name", "pos")
        ).alias("doc_id"),
        struct("file_name", "pos").alias("delivery"),
        when(col("action.delete").isNull(), substring_index("col", "\n", -1)).alias(
            "document"
        ),
    )
    latest_documents = operations.groupBy("doc_id").agg(
        max_by("document", "delivery").alias("document")
    )
    return latest_documents.dropna().select(
        "doc_id", lit(target.index).alias("index_name"), "document"
    )


def read_attributions(spark: SparkSession, target: IndexTarget) -> DataFrame:
    """Read a folder-backed index and parse its documents into ``DOCUMENT_SCHEMA`` columns."""
    return read_index(spark, target).select(
        inline(array(from_json("document", DOCUMENT_SCHEMA)))
    )
