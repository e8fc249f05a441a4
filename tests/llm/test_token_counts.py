import numpy as np

from touchline.llm.queries import token_length_histogram
from touchline.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import edge_case_rows
from tests.support.compare import assert_same_rows, collect_sorted_rows


def reference_histogram(lengths: list[int]) -> list[tuple]:
    def build_row(limit: int) -> tuple:
        over_limit = [length for length in lengths if length > limit]
        fraction_within = 1 - len(over_limit) / len(lengths)
        truncated_total = sum(min(length, limit) for length in lengths)
        return (
            limit,
            lengths.count(limit),
            len(over_limit),
            sum(over_limit),
            len(lengths),
            sum(lengths),
            fraction_within,
            truncated_total,
        )

    return [build_row(limit) for limit in set(lengths)]


def test_histogram_truncated_totals_and_quantiles_match_reference(
    spark, tables, stored_texts, library_encode
):
    lengths = [len(library_encode(text)) for text in stored_texts.values()]
    histogram_df = token_length_histogram(spark, tables)
    assert_same_rows(collect_sorted_rows(histogram_df), reference_histogram(lengths))

    limits = sorted(
        {0, 1, min(lengths), 512, 1024, max(lengths) - 1, max(lengths), 10**9}
    )
    assert collect_sorted_rows(truncated_totals(histogram_df, limits)) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(length_quantiles(histogram_df, probabilities)) == list(
        zip(probabilities, expected)
    )


def test_histogram_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, vocabulary, library_encode
):
    expected = reference_histogram(
        [len(library_encode(text)) for _, text, _ in edge_case_rows()]
    )
    assert_same_rows(
        collect_sorted_rows(length_histogram(odd_docs, vocabulary)), expected
    )
    empty_df = length_histogram(no_docs, vocabulary)
    assert (
        empty_df.isEmpty()
        and truncated_totals(empty_df, [8]).isEmpty()
        and length_quantiles(empty_df, [0.5]).isEmpty()
    )
