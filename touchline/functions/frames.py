"""Helpers for building DataFrames and column expressions."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    struct,
    when,
)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts, which is much cheaper than one literal per element."""
    return from_json(lit(json.dumps(value)), data_type)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def holds(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return coalesce(condition, lit(False))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum ``value_col`` over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col(value_col))), lit(0))


def explode_rows(names: Iterable[str], *rows: tuple) -> Column:
    """Return a generator expression that expands each input row into ``rows``, given as columns or literals."""
    names = list(names)
    structs = (
        struct(
            *(lit(value).alias(name) for name, value in zip(names, row, strict=True))
        )
        for row in rows
    )
    return inline(array(*structs))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark does not treat dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"
