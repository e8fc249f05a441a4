"""Helpers for comparing Spark results with their reference SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.definitions import load_sql_definition
from touchline.sources.tables import SCHEMAS


def run_sql(tables_folder: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the source tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(tables_folder) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(tables_folder: str, sql: str) -> list[tuple]:
    return _to_tuples(run_sql(tables_folder, sql))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect ``df`` as a sorted list of tuples, nulls first."""
    return _sort_rows(_to_tuples(df.toArrow()))


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = (
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    )
    return list(zip(*(col.to_pylist() for col in normalized_columns)))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(
    result_df: DataFrame, name: str, tables_folder: str
) -> int:
    """Assert that ``result_df`` has the columns and rows of the SQL definition ``name``, and return the row count."""
    expected = run_sql(tables_folder, load_sql_definition(name))
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(result_df), _to_tuples(expected))
    return expected.num_rows
