from pathlib import Path

import pytest
from pyspark.sql import functions as F

from touchline.session import settings
from touchline.storage.scratch import (
    IterationTable,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from touchline.storage.tables import (
    BatchTable,
    KeyedTable,
    list_batch_numbers,
    keep_latest_by_key,
)
from tests.support.compare import collect_sorted_rows
from tests.support.frames import create_dataframe

SCHEMA = "key string, value bigint"


def test_unwritten_table_reads_as_empty(folder):
    assert collect_sorted_rows(BatchTable(folder / "log", SCHEMA).read()) == []
    assert (
        collect_sorted_rows(
            KeyedTable(folder / "keyed", SCHEMA, keep_latest_by_key("key")).read()
        )
        == []
    )


def test_write_with_duplicate_batch_number_is_ignored(spark, folder):
    table = BatchTable(folder, SCHEMA, partition_by=["key"])
    for batch_number, value in [(0, 1), (1, 2), (1, 3)]:
        table.write(create_dataframe(spark, [("007", value)], SCHEMA), batch_number)
    assert collect_sorted_rows(table.read()) == [("007", 1), ("007", 2)]
    assert collect_sorted_rows(table.read_last()) == [("007", 2)]


def test_failed_write_leaves_table_unchanged(spark, folder):
    table = BatchTable(folder, SCHEMA)
    table.write(create_dataframe(spark, [("a", 1)], SCHEMA))
    with pytest.raises(ZeroDivisionError):
        table.write(
            create_dataframe(spark, [("a", 2)], SCHEMA), check=lambda df: df.count() / 0
        )
    assert collect_sorted_rows(table.read_last()) == [("a", 1)]
    assert collect_sorted_rows(spark.read.parquet(folder.path)) == [("a", 1, 0)]


def test_small_upserts_merge_on_read_and_large_upserts_trigger_compaction(
    spark, folder
):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    large_df = spark.range(20_000).selectExpr("string(id) AS key", "id AS value")
    table = KeyedTable(folder, SCHEMA, sum_by_key)
    table.upsert(large_df, 0)
    for batch_number in (1, 2, 2):
        table.upsert(create_dataframe(spark, [("5", 100)], SCHEMA), batch_number)
    assert list_batch_numbers(folder / "merged") == [0]
    assert collect_sorted_rows(table.read().where("key = '5'")) == [("5", 205)]

    table.upsert(large_df, 3)
    assert list_batch_numbers(folder / "merged") == [0, 3]
    assert collect_sorted_rows(table.read().where("key = '5'")) == [("5", 210)]


def test_keyed_table_deletes_only_superseded_batches_written_by_same_instance(
    spark, folder
):
    df = create_dataframe(spark, [("a", 1)], SCHEMA)
    KeyedTable(folder, SCHEMA, keep_latest_by_key("key")).upsert(df)
    table = KeyedTable(folder, SCHEMA, keep_latest_by_key("key"))
    for _ in range(4):
        table.upsert(df)
    assert list_batch_numbers(folder / "merged") == [0, 3, 4] and list_batch_numbers(
        folder / "upserts"
    ) == [3, 4]


def test_iteration_table_deletes_previous_version_on_replace(spark):
    table = IterationTable(spark.range(1, numPartitions=1))
    (original_file,) = table.rows.inputFiles()
    assert collect_sorted_rows(
        table.replace(table.rows.selectExpr("id + 1 AS id"))
    ) == [(1,)]
    assert not Path(original_file.removeprefix("file:")).exists()


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(path.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outside = create_scratch_folder(spark, "outside")
    with scratch_scope():
        inside = create_scratch_folder(spark, "inside")
        assert inside.exists()
    assert outside.exists() and not inside.exists()


def test_settings_are_restored(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.touchline.example": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.touchline.example", None) is None
