import random
from collections import Counter

import numpy as np

from touchline.llm.corpus import read_documents, read_labels
from touchline.llm.decision_list import Condition, Rule, learn_rules
from touchline.llm.quality_rules import (
    judge,
    filter_passing_documents,
    learn_quality_rules,
)
from touchline.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    documents,
    junk,
    labels,
    edge_case_rows,
    prose,
    uses_python_workers,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.frames import physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    parts = ["a ", "b ", "A ", "😀", "\n", "\r\n", "\t", " ", "#", "<|>", "a b c\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(400)]
    words = [f"w{i}" for i in range(60)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:45] + words[:15],
        words[:44] + words[:15],
    ]
    rows = list(enumerate([*map(" ".join, boundary_cases), *texts]))
    actual = collect_sorted_rows(
        judge(documents(spark, rows), []).select("doc_id", *COUNT_COLUMNS)
    )
    assert actual == [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert [row[-1] for row in actual[:4]] == [True, False, False, True]


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = np.array(
        [tuple(row) for row in rng.random((6000, 3))], [(name, float) for name in "xyz"]
    )
    true_labels = (examples["x"] > 0.8) | (
        (examples["y"] <= 0.3) & (examples["z"] > 0.6)
    )
    rules = learn_rules(examples, true_labels ^ (rng.random(6000) < 0.03))
    learned_conditions = [
        {
            (cond.feature, cond.above, round(cond.threshold, 1))
            for cond in rule.conditions
        }
        for rule in rules
    ]
    assert learned_conditions == [
        {("x", True, 0.8)},
        {("y", False, 0.3), ("z", True, 0.6)},
    ]
    assert learn_rules(examples, rng.random(6000) < 0.1) == []
    assert (
        learn_rules(examples, np.ones(6000, bool))
        == learn_rules(examples[:0], np.ones(0, bool))
        == []
    )


def test_learned_rules_generalize_to_unseen_documents(spark):
    rows = [
        (doc_id, (prose if doc_id % 4 else junk)(doc_id, 120)) for doc_id in range(400)
    ]
    docs = documents(spark, rows)
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    rules = learn_quality_rules(
        docs,
        labels(spark, [*label_rows, label_rows[0], (None, 0), (301, None), (1, 0)]),
    )
    passing_df = filter_passing_documents(docs, rules)
    assert collect_sorted_rows(passing_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(400) if doc_id % 4
    ]
    assert not uses_python_workers(passing_df) and "Exchange" not in physical_plan(
        passing_df
    )


def test_reports_first_matching_rule(spark):
    uppercase_rule = Rule((Condition("capital_share", True, 0.5),))
    symbol_rule = Rule((Condition("symbol_share", True, 0.1),))
    docs = documents(spark, enumerate([junk(0, 60), junk(0, 60).upper(), prose(0, 60)]))
    assert collect_sorted_rows(
        judge(docs, [uppercase_rule, symbol_rule]).select("doc_id", "rule", "kept")
    ) == [
        (0, "symbol_share > 0.1", False),
        (1, "capital_share > 0.5", False),
        (2, None, True),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text, _ in edge_case_rows()
    ]
    assert_same_rows(
        collect_sorted_rows(judge(odd_docs, []).select("doc_id", *COUNT_COLUMNS)),
        expected,
    )
    passing_df = filter_passing_documents(
        odd_docs, learn_quality_rules(odd_docs, labels(spark, [(1, 0), (4, 1), (6, 1)]))
    )
    assert passing_df.columns == odd_docs.columns
    assert collect_sorted_rows(passing_df.select("doc_id", "kept")) == [
        (doc_id, "extra") for doc_id in (None, 4, 4, 5, 6, 6, 7)
    ]
    assert judge(no_docs, learn_quality_rules(no_docs, labels(spark, []))).isEmpty()


def test_held_out_accuracy_on_stored_documents(spark, larger_tables):
    docs = read_documents(spark, larger_tables)
    labels_df = read_labels(spark, larger_tables)
    predictions_df = judge(
        docs, learn_quality_rules(docs, labels_df.where("doc_id % 2 = 0"))
    ).where("NOT base_failed")
    held_out_rows = (
        predictions_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .select("kept", "quality")
        .collect()
    )
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.kept == bool(quality)
                    for row in held_out_rows
                    if row.quality == quality
                ]
            )
            > 0.9
        )


def test_quality_rules_query_matches_reference_counts(spark, tables, stored_texts):
    report_df = quality_rule_verdicts(spark, tables)
    expected = [
        (doc_id, *reference_counts(text)) for doc_id, text in stored_texts.items()
    ]
    assert_same_rows(
        collect_sorted_rows(report_df.select("doc_id", *COUNT_COLUMNS)), expected
    )
    assert report_df.where("kept AND base_failed").isEmpty()
