"""Row-level text and array expressions that run entirely in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def make_struct(**fields: Column | object) -> Column:
    """Build a struct from named columns or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def positions(values: Column) -> Column:
    """Return the zero-based indices of an array."""
    return transform(values, lambda _, position: position)


def power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride takes O(n log n), whereas appending would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(
                i >= stride, combine(get(acc, i - stride), value)
            ).otherwise(value),
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(initial), lit(1))).cast("int"))
        return aggregate(transform(steps, power_of_two), initial, scan_step)

    return bind(values, scan)
