"""Small synthetic tables with a high density of edge cases.

Timestamps are coarse-grained, so ties and gaps exactly equal to the expiry window are common. One hot device and one
hot user account for a third of the rows, and every nullable column contains nulls. All messages, including the
corrupted ones, are synthetic.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from touchline.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, epoch_ms
from touchline.rules import (
    VERIFY_CODE_PATH,
    REGISTRATION_PATHS,
    SEND_CODE_PATH,
    WITHHELD_DEVICE,
)
from touchline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_PEAK_TIMES_MS = list(
    map(
        epoch_ms,
        (
            "2025-03-07 15:00",
            "2025-03-14 15:00",
            "2025-03-24",
            "2025-03-28",
            "2025-03-31",
        ),
    )
)
_CATALOGUE_CREATIVES = [
    "42",
    "0042",
    "Vid_A",
    "vid_a",
    'half "off" a\\b',
    "春季_07",
    "tab\there",
    "😀😀",
]
_CREATIVES = [*_CATALOGUE_CREATIVES * 4, "unlisted", "ＡＢ", "7", "😀", "", None]
_COUNTRIES = [*["US", "GB"] * 8, "us", "GB ", "DE", "", None]
_EDGE_CASE_DEVICES = ["DEV-1", " dev-2 ", "dév-3", " ", "unknown", "x" * 1200, "", None]
_DEVICES = [*(f"dev-{i}" for i in range(60)), *_EDGE_CASE_DEVICES]
_USERS = [*range(2, 150), 2**53 + 1, 2**63 - 1, 0, -1, None]
_DELAYS = [
    *[0] * 8,
    *[5 * MINUTE_MS] * 4,
    HOUR_MS,
    HOUR_MS + 1,
    -HOUR_MS,
    -HOUR_MS - 1,
    55 * MINUTE_MS,
    4 * DAY_MS,
]
_EDGE_CASE_PATHS = [
    f"/edge{SEND_CODE_PATH}?next={VERIFY_CODE_PATH}",
    SEND_CODE_PATH.lower(),
    "/health",
    None,
]
_PATHS = [*REGISTRATION_PATHS * 6, *_EDGE_CASE_PATHS]


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every source table to ``folder`` as Parquet. Tables not in ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(","))
        )
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
        )
    return str(folder)


def instant(ms: int, microseconds: int = 0) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=ms, microseconds=microseconds
    )


class EdgeCaseData:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def write(self, folder: Path) -> str:
        return write_tables(
            folder,
            ad_touches=self._typed(
                lambda: (
                    self._pick(_CREATIVES),
                    self._device(),
                    self._pick(_COUNTRIES),
                ),
                1500,
            ),
            signups=self._typed(self._account, 700),
            ad_lines=self._lines("ad", self._ad_message),
            gateway_lines=self._lines("gateway", self._gateway_message),
            ad_topic=self._records(self._ad_message),
            gateway_topic=self._records(self._gateway_message),
            offset_commits=self._commits(),
            index_docs=self._documents(),
            creatives=self._catalogue(),
        )

    def _pick(self, values):
        return self._random.choice(values)

    def _one_in(self, n: int) -> bool:
        return self._random.randrange(n) == 0

    def _device(self):
        return (
            WITHHELD_DEVICE
            if self._one_in(3)
            else "dev-0" if self._one_in(4) else self._pick(_DEVICES)
        )

    def _user(self):
        return 1001 if self._one_in(3) else self._pick(_USERS)

    def _account(self):
        """Return a (user, device) pair. Most users are shared by consecutive devices, forming long chains of links."""
        device = self._device()
        if device and device.startswith("dev-"):
            return 200 + int(device.removeprefix("dev-")) + self._pick([0, 1]), device
        return self._user(), device

    def _times(self) -> tuple[int | None, int]:
        ts = (
            self._pick(_PEAK_TIMES_MS)
            + self._random.randrange(-24, 24) * 5 * MINUTE_MS
            + self._pick([0, 0, 0, 1])
        )
        reported_ts = (
            self._pick([None, 0, -1, ts // 1000, ts + 900 * DAY_MS])
            if self._one_in(15)
            else ts
        )
        return reported_ts, ts + self._pick(_DELAYS)

    def _typed(self, make_fields, count: int) -> list[tuple]:
        rows = [(*make_fields(), *self._times()) for _ in range(count)]
        duplicates = self._random.choices(rows, k=count // 10)
        rows += [
            (*fields, arrived_ms + self._pick([0, 30 * MINUTE_MS]))
            for *fields, arrived_ms in duplicates
        ]
        self._random.shuffle(rows)
        return [(row_id, *row) for row_id, row in enumerate(rows)]

    def _integer(self, value):
        return (
            self._pick([str(value), str(value), f" {value}", "soon", 1.5, 2**63])
            if self._one_in(8)
            else value
        )

    def _level(self, nested: dict):
        serialized = json.dumps(nested)
        return (
            self._pick(
                [*[serialized] * 3, {}, " { } ", [nested], None, 7, serialized + "x"]
            )
            if self._one_in(6)
            else nested
        )

    def _ad_message(self, ts) -> str:
        creative = self._pick([*_CREATIVES, 42, 7])
        fields = {
            "creative_id": creative,
            "ef_idfdt": self._device(),
            "country": self._pick(_COUNTRIES),
        }
        return self._text({**fields, "event_timestamp": self._integer(ts)})

    def _gateway_message(self, ts) -> str:
        account = self._level(
            {"id": self._integer(self._user()), "idfdt": self._device()}
        )
        envelope = self._level(
            {"code": 0, "data": self._level({"dataObject": account})}
        )
        path = self._pick(_PATHS)
        return self._text(
            {
                "requestPath": path,
                "responseTime": self._integer(ts),
                "responseData": envelope,
            }
        )

    def _text(self, fields: dict) -> str:
        """Serialize a message to JSON, occasionally with unusual formatting or deliberate corruption."""
        extra_name = self._pick(["note", 'say "x"', "", "s"])
        extra_field = {
            extra_name: self._pick(
                [None, True, 2.5, "12", "{}", [1], {"country": "GB"}]
            )
        }
        retained_fields = {
            name: value for name, value in fields.items() if not self._one_in(40)
        }
        text = json.dumps(
            {**retained_fields, **extra_field}, ensure_ascii=self._one_in(2)
        )
        variants = [
            f"  {text}\t",
            text.replace("/v1/", "\\/v1\\/"),
            '{"country":"DE","note":1,"responseData":{"data":1},' + text[1:],
            text[:-1] + ',"country":"GB","responseTime":null}',
            *(
                text[:-1],
                text[:-1] + ",}",
                text + " junk",
                text + text,
                f"{text},{text}",
                text + "]}",
                f"[{text}]",
            ),
            *(
                text.replace('"', "'"),
                text[:-1] + ',"x":NaN}',
                json.dumps(text),
                "",
                "null",
                "42",
                "{}",
            ),
        ]
        return self._pick(variants) if self._one_in(5) else text

    def _lines(self, feed: str, make_message) -> list[tuple]:
        messages = [make_message(self._times()[0]) for _ in range(800)]
        messages += self._random.choices(messages, k=80)
        return [
            (f"{feed}/day {i % 3}.txt", i // 3 + 1, message)
            for i, message in enumerate(messages)
        ]

    def _records(self, make_message) -> list[tuple]:
        records, offset_no = [], 0
        for ts, arrived_ms in sorted(
            (self._times() for _ in range(800)), key=lambda timestamps: timestamps[1]
        ):
            payload = make_message(ts).encode()
            if self._one_in(12):
                corrupt_payloads = [
                    None,
                    payload + b"\r\n",
                    payload.replace(b"dev", b"d\xe9\xf0\x9fv"),
                    b"\xff" + payload,
                ]
                payload = self._pick(corrupt_payloads)
            offset_no += self._pick([1, 1, 1, 5])
            partition_no = self._pick([0, 0, 0, 1, 2])
            records.append(
                (
                    partition_no,
                    offset_no,
                    instant(arrived_ms, self._pick([0, 0, 0, 1])),
                    payload,
                )
            )
        return records + self._random.choices(records, k=60)

    def _commits(self) -> list[tuple]:
        consumer_groups = ["attribution_live", "attribution_old"]
        topics = ["ad_topic", "gateway_topic", "other_topic"]

        def make_commit() -> tuple:
            commit_key = (
                self._pick(consumer_groups),
                self._pick(topics),
                self._pick([0, 0, 0, 0, 1, 7]),
            )
            return (
                *commit_key,
                self._random.randrange(0, 900, 30),
                instant(self._pick(_PEAK_TIMES_MS)),
            )

        return [
            ("idle", "other_topic", 0, 1, instant(_PEAK_TIMES_MS[0])),
            *(make_commit() for _ in range(900)),
        ]

    def _documents(self) -> list[tuple]:
        def make_document() -> tuple:
            day_start_ms = epoch_ms("2024-10-20") + self._random.randrange(170) * DAY_MS
            historical_ts = day_start_ms + self._pick([0, 9, 10, 14, 15]) * HOUR_MS
            attribution = self._user(), self._pick(_CREATIVES), self._pick(_COUNTRIES)
            return *attribution, self._times()[0] if self._one_in(2) else historical_ts

        documents = [make_document() for _ in range(700)]
        documents += self._random.choices(documents, k=150)
        write_times = [
            instant(epoch_ms(day))
            for day in ("2024-12-31 23:59:59", "2025-01-01", "2025-03-01", "2025-04-01")
        ]
        doc_ids = (f'{letter}"{i}' for i in range(len(documents)) for letter in "aA")
        return [
            (doc_id, *fields, self._pick(write_times))
            for doc_id, fields in zip(doc_ids, documents)
        ]

    def _catalogue(self) -> list[tuple]:
        channels = ["search", "banner", None, "video"]
        campaigns = ["spring", None, "*"]
        selected_flags = [True, True, False, True, None]
        return [
            (creative, channels[i % 4], campaigns[i % 3], selected_flags[i % 5])
            for i, creative in enumerate([*_CATALOGUE_CREATIVES, "never shown", "7"])
        ]
