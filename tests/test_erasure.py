"""Tests for dormant user erasure: row selection, idempotency, failure recovery and cleanup of old table versions."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from touchline.cli import main
from touchline.plans.index.erasure import RETENTION_CUTOFF_MS as CUTOFF
from touchline.plans.index.erasure import (
    ROW_ID_COLUMNS,
    RetainedTables,
    dormant_user_erasure,
)
from touchline.storage.files import Folder
from touchline.storage.tables import BatchTable
from tests.support.awkward import write_tables
from tests.support.compare import collect_sorted_rows

BEFORE_CUTOFF = CUTOFF - 1
ERASED_IDS = [
    *(("ad_touches", row_id) for row_id in ("1", "2")),
    *(("index_docs", row_id) for row_id in ("a", "d")),
    *(("signups", row_id) for row_id in ("1", "2", "3", "4")),
]
RETAINED_IDS = {
    "index_docs": ["A", "c"],
    "signups": [5, 6, 7, 8, 9],
    "ad_touches": [3, 4, 5, 6, 7, 8, 9],
}


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> str:
    """Write tables where users 1 and 4 are dormant. User 2 registers and user 3 is indexed exactly at the cutoff."""
    signups = [
        (1, "own", BEFORE_CUTOFF),
        (1, "shared", BEFORE_CUTOFF),
        (1, "", BEFORE_CUTOFF),
        (1, None, BEFORE_CUTOFF),
        (2, "shared", CUTOFF),
    ]
    signups += [
        (3, "indexed", BEFORE_CUTOFF),
        (0, "own", CUTOFF),
        (None, "own", BEFORE_CUTOFF),
        (-1, "nobody's", BEFORE_CUTOFF),
    ]
    clicks = [("own", BEFORE_CUTOFF), ("own", BEFORE_CUTOFF), ("own", CUTOFF)]
    clicks += [
        (device, BEFORE_CUTOFF)
        for device in ("OWN", "shared", "", None, "indexed", "nobody's")
    ]
    documents = [("a", 1, -1), ("A", 3, 0), ("c", None, -1), ("d", 4, -1)]
    cutoff_time = datetime(2025, 3, 10, tzinfo=UTC)
    return write_tables(
        tmp_path_factory.mktemp("personal"),
        signups=[
            (n, user, device, CUTOFF, arrived_ms)
            for n, (user, device, arrived_ms) in enumerate(signups, 1)
        ],
        ad_touches=[
            (n, None, device, "FR", None, arrived_ms)
            for n, (device, arrived_ms) in enumerate(clicks, 1)
        ],
        index_docs=[
            (
                doc_id,
                user,
                "ad",
                "US",
                0,
                cutoff_time + timedelta(microseconds=offset_us),
            )
            for doc_id, user, offset_us in documents
        ],
    )


def read_ids_from_all_files(folder: Folder) -> dict[str, list]:
    def read_ids(name: str) -> list:
        files = Path(folder.path, name).rglob("*.parquet")
        return sorted(
            row_id
            for file in files
            for row_id in pq.read_table(file)[ROW_ID_COLUMNS[name]].to_pylist()
        )

    return {name: read_ids(name) for name in ROW_ID_COLUMNS}


def test_erases_only_dormant_users_and_is_idempotent(inputs, folder):
    for _ in range(2):
        tables = RetainedTables.of_stored(inputs, folder)
        assert collect_sorted_rows(tables.erase(CUTOFF)) == ERASED_IDS
        assert (
            read_ids_from_all_files(folder) == RETAINED_IDS
            and tables.left_behind() == []
        )


def test_rerun_recovers_from_failure_between_table_writes(inputs, folder, monkeypatch):
    original_write = BatchTable.write

    def fail_on_ad_touches(table: BatchTable, *args):
        if table.folder == folder / "ad_touches":
            raise InterruptedError
        return original_write(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_on_ad_touches)
        RetainedTables.of_stored(inputs, folder).erase(CUTOFF)
    assert (
        collect_sorted_rows(RetainedTables.of_stored(inputs, folder).erase(CUTOFF))
        == ERASED_IDS
    )
    assert read_ids_from_all_files(folder) == RETAINED_IDS


def test_run_deletes_its_own_superseded_versions(inputs, folder):
    tables = RetainedTables.of_stored(inputs, folder)
    assert (
        tables.erase(BEFORE_CUTOFF).isEmpty()
        and collect_sorted_rows(tables.erase(CUTOFF)) == ERASED_IDS
    )
    assert (
        read_ids_from_all_files(folder) == RETAINED_IDS and tables.left_behind() == []
    )


def test_cli_reports_versions_from_earlier_run_without_deleting_them(inputs, folder):
    command = ["erase", "--tables", inputs, "--folder", folder.path, "--cutoff"]
    main([*command, "2025-03-01"])
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "2025-03-10"])
    tables = RetainedTables.of_stored(inputs, folder)
    assert len(tables.left_behind()) == 3 and all(
        version.path in str(exc_info.value) for version in tables.left_behind()
    )
    assert {
        name: [row[0] for row in collect_sorted_rows(tables.read(name))]
        for name in ROW_ID_COLUMNS
    } == RETAINED_IDS


def test_empty_tables_produce_empty_erasure_log(spark, empty_tables):
    assert dormant_user_erasure(spark, empty_tables).isEmpty()
