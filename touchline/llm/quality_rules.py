"""Rejecting poor documents by readable rules on their statistics, with built-in functions only.

Two fixed base rules come first. The others are a decision list learned from labelled documents, which is applied as one
``CASE`` expression. Every text is measured whole and alone, so judging needs no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from touchline.llm.corpus import select_ids_and_texts, sample_labelled_documents
from touchline.llm.decision_list import Rule, first_matching_rule, learn_rules
from touchline.llm.expressions import WORD_PATTERN, sanitize_text, make_struct, words
from touchline.operators.skew import spread

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000

# What rules may test: the quotient of two counts, which is 0 where the second is. Odd marks are all characters other
# than letters, digits, white space, full stops and commas.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "odd_mark_share": ("n_odd_marks", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Rules that fire on documents whose ``quality`` label is 0, from at most ``max_examples`` labelled ones.

    Only the examples' statistics are collected. Texts too short to pass the base rule are no examples, since their
    shares are mostly chance. Without poor examples, or without good ones, there are no rules.
    """
    measured = _compute_features(
        sample_labelled_documents(docs, labels, max_examples)
    ).where(col("n_words") >= MIN_WORDS)
    rows = sorted(
        measured.select(xxhash64("row.doc_id"), "row.good", *FEATURES).collect()
    )
    examples = np.array([row[2:] for row in rows], [(name, float) for name in FEATURES])
    return learn_rules(examples, np.array([not row["good"] for row in rows], bool))


def judge(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per row: ``doc_id``, the counts and features, ``base_failed``, the first ``rule`` that fired, and ``kept``.

    A null or empty text has no words and fails the base rules. Null ids and repeated rows are judged like any other.
    Other columns are ignored.
    """
    judged = _with_verdict(_compute_features(select_ids_and_texts(docs)), rules)
    return judged.select("row.doc_id", *judged.drop("row").columns)


def filter_passing_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that :func:`judge` keeps, with all their columns, whatever these are called."""
    return (
        _with_verdict(_compute_features(spread(docs)), rules)
        .where("kept")
        .select("row.*")
    )


def _with_verdict(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    rule = first_matching_rule(rules)
    return measured.withColumns(
        {"base_failed": base_failed, "rule": rule, "kept": ~base_failed & rule.isNull()}
    )


def _computed_once(**columns: Column) -> Column:
    """Columns that the optimizer can copy neither into a later lambda nor into a filter."""
    return inline(array(make_struct(**columns)))


def _compute_features(docs: DataFrame) -> DataFrame:
    """Each input ``row`` as a struct, with the counts and features of its text."""
    text = col("text")
    each_word = col("words")
    lines = col("lines")
    texts = docs.select(struct("*").alias("row"), sanitize_text("text").alias("text"))
    split = texts.select("*", words(text).alias("words"))
    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    prepared = split.select(
        "*", _sorted_trigrams(each_word).alias("windows"), worded_lines.alias("lines")
    )
    counts = {
        "n_words": size(each_word),
        "word_chars": length(concat_ws("", each_word)),
        "n_symbols": _count_characters(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("windows")),
        "n_lines": size(lines),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
        "n_digits": _count_characters(text, "[0-9]"),
        "n_odd_marks": _count_characters(text, r"[^\p{L}\s.,0-9\p{M}]"),
    }
    counted = prepared.select(
        "row",
        _computed_once(**{name: count.cast("long") for name, count in counts.items()}),
    )
    return counted.withColumns(
        {name: coalesce(try_divide(*of), lit(0.0)) for name, of in FEATURES.items()}
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return regexp_count(text, lit(character_class))


def _sorted_trigrams(each_word: Column) -> Column:
    """Every three ``words`` in a row with their ``start``, sorted so that equal windows are neighbours."""
    count = greatest(size(each_word) - 2, lit(0))
    triples = arrays_zip(*(F.slice(each_word, first, count) for first in (1, 2, 3)))
    starts = F.slice(sequence(lit(0), count), 1, count)
    return sort_array(arrays_zip(triples.alias("words"), starts.alias("start")))


def _count_words_in_repeated_trigrams(windows: Column) -> Column:
    def covered_with_next(window: Column, at: Column) -> Column:
        following = get(windows, at + 1)
        covered = (
            each["start"] + offset
            for each in (window, following)
            for offset in range(3)
        )
        return when(window["words"] == following["words"], array(*covered)).otherwise(
            array()
        )

    return size(array_distinct(flatten(transform(windows, covered_with_next))))
