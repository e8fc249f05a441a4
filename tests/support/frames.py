"""Helpers for building small test DataFrames."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.storage.files import as_struct
from touchline.storage.scratch import materialize


def create_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(as_struct(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from ``rows``, materialized across multiple files."""
    return materialize(
        spark.createDataFrame(create_arrow_table(rows, schema)).repartition(3)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
