import random

import pytest
import xxhash
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when

from touchline.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_texts,
    compare_versions,
    fingerprint,
    select_paragraphs_by_digest,
    with_fingerprints,
)
from tests.llm.support import (
    edge_case_rows,
    split_paragraphs,
    prose,
    uses_python_workers,
)
from tests.support.frames import create_dataframe, physical_plan

SINGLE_LINE_TEXT = prose("unbroken", 3_000).replace("\n", " ")


def digests(text: str | None) -> set[int]:
    return {
        int.from_bytes(xxhash.xxh64_digest(paragraph.encode(), seed=42), signed=True)
        for paragraph in split_paragraphs(text)
    }


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


@pytest.fixture(scope="module")
def compared(spark):
    rng = random.Random(6)
    versions = [
        tuple(lines(rng.choices(range(size), k=size)) for _ in range(2))
        for size in range(1, 120)
    ]
    versions += [
        (None, None),
        ("", "a"),
        ("a\n\n b \r\n", "b\na\na"),
        ("😀", None),
        ("x" + " " * 200_000, "x"),
    ]
    versions += [
        (lines(range(20_000)), lines(range(3, 20_002))),
        (lines(range(3_000)), lines(range(2_000, 6_000))),
    ]
    versions += [
        (
            SINGLE_LINE_TEXT,
            f"{SINGLE_LINE_TEXT[:9_000]} inserted {SINGLE_LINE_TEXT[9_000:]}",
        ),
        ("", lines(range(500))),
    ]
    versions += [
        (f" {'😀' * size}{end}b", "b")
        for size in (198, 199, 200)
        for end in (". ", ".", "。", "?\n")
    ]
    old, new = col("old"), col("new")
    versions_df = create_dataframe(spark, versions, "old string, new string")
    versions_df = versions_df.withColumns(
        {"a": fingerprint(old), "b": fingerprint(new)}
    )
    diff_columns = {
        "by_texts": compare_texts(old, new),
        "by_fingerprints": compare_fingerprints(col("a"), col("b")),
    }
    result_df = versions_df.withColumns(diff_columns).withColumn(
        "news", select_paragraphs_by_digest(new, col("by_texts.added"))
    )
    assert not uses_python_workers(result_df)
    return result_df.collect()


def test_peeling_recovers_exact_paragraph_diff(compared):
    for row in compared:
        old = digests(row.old)
        new = digests(row.new)
        diff = row.by_texts
        assert diff.complete and (diff.removed, diff.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diff.likeness == pytest.approx(
            2 * len(old & new) / (len(old) + len(new)) if old | new else 1
        )
        assert (row.a == row.b) == (old == new) and len(row.a) < 2500


def test_sketch_width_scales_with_diff_size_not_text_size(compared):
    widths = {len(digests(row.old)): row.by_texts.width for row in compared}
    assert widths[20_000] == DEFAULT_WIDTH and widths[3_000] == 4096


def test_small_edit_to_single_line_text_keeps_similarity_high(compared):
    (diff,) = (row.by_fingerprints for row in compared if row.old == SINGLE_LINE_TEXT)
    assert diff.complete and 0.9 < diff.likeness < 1


def test_recovered_digests_resolve_to_paragraphs(compared):
    for row in compared:
        old_paragraphs = set(split_paragraphs(row.old))
        assert row.news == [
            paragraph
            for paragraph in dict.fromkeys(split_paragraphs(row.new))
            if paragraph not in old_paragraphs
        ]


def test_fingerprint_diff_matches_text_diff_or_is_marked_incomplete(compared):
    for row in compared:
        diff = row.by_fingerprints
        if row.by_texts.width == DEFAULT_WIDTH:
            assert diff == row.by_texts
        else:
            assert (
                not diff.complete
                and diff.likeness is None
                and set(diff.added) <= set(row.by_texts.added)
            )


def test_comparison_is_null_for_mismatched_widths_or_null_fingerprint(spark):
    fingerprints = [
        fingerprint(lit("a"), 16),
        fingerprint(lit("a"), 64),
        lit(None).cast("string"),
    ]
    pairs_df = spark.range(1).select(
        fingerprints[0].alias("old"), explode(array(*fingerprints[1:])).alias("new")
    )
    assert [
        row[0]
        for row in pairs_df.select(
            compare_fingerprints(col("old"), col("new"))
        ).collect()
    ] == [None, None]


@pytest.fixture
def odd_docs(odd_docs):
    """Add a conflicting column specific to fingerprints. In the shared fixture it would change source mix sampling."""
    return odd_docs.withColumn("sketches", lit("extra"))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = with_fingerprints(odd_docs).collect()
    assert len(rows) == len(edge_case_rows()) and with_fingerprints(no_docs).isEmpty()
    digest_sets = [frozenset(digests(row.text)) for row in rows]
    assert (
        len({row.fingerprint for row in rows})
        == len(set(digest_sets))
        == len({*zip(digest_sets, (r.fingerprint for r in rows))})
    )


def test_compare_versions_handles_edge_cases_and_parses_each_version_once(
    odd_docs, no_docs
):
    versions = {
        "with.more": concat_ws("\n", "text", lit("one more")),
        "gone": when(col("n_chars") < 0, "x"),
    }
    docs = odd_docs.withColumns(versions)
    result_df = compare_versions(docs.repartition(2), list(versions))
    assert physical_plan(result_df).count(
        "regexp_extract_all"
    ) <= 3 and not uses_python_workers(result_df)
    assert result_df.columns[:-5] == docs.drop("fingerprint").columns
    rows = result_df.collect()
    assert (
        len(rows) == len(edge_case_rows())
        and compare_versions(no_docs, ["lang"]).isEmpty()
    )
    for row in rows:
        assert (
            row["with.more_difference"].removed,
            row["with.more_difference"].added,
        ) == ([], [*digests("one more")])
        assert (row.gone_difference.removed, row.gone_difference.added) == (
            sorted(digests(row.text)),
            [],
        )
        assert (row.fingerprint == row.gone_fingerprint) == (
            not digests(row.text)
        ) and row.sketches == "extra"
