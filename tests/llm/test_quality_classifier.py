import zlib

import numpy as np
import pytest

from touchline.llm.corpus import read_labels
from touchline.llm.quality_classifier import fit, score, score_by_neighbours
from touchline.llm.queries import neighbour_quality_scores
from tests.llm.support import (
    documents,
    junk,
    labels,
    edge_case_rows,
    prose,
    split_words,
)
from tests.support.compare import collect_sorted_rows

EDGE_CASE_LABELS = [
    (1, 0),
    (4, 1),
    (4, 1),
    (6, 0),
    (6, 1),
    (8, 0),
    (None, 1),
    (7, None),
]


def example(doc_id: int) -> str:
    if doc_id % 3:
        return prose(doc_id, 100)
    return junk(doc_id // 3, 100) if doc_id % 4 else f"{prose(doc_id, 1)} " * 100


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, example(doc_id)) for doc_id in range(600)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit(
        corpus,
        labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(500)]),
        max_examples=400,
    )


def test_classifies_unseen_documents_regardless_of_partitioning(corpus, model):
    scores = collect_sorted_rows(score(corpus, model))
    assert len(model.good) == 400
    assert all((value > 0.5) == (doc_id % 3 > 0) for doc_id, value in scores[500:])
    assert scores == collect_sorted_rows(score(corpus.repartition(5), model))


def test_knn_scores_match_brute_force_cosine_ranking(model):
    model = model._replace(good=np.random.default_rng(0).random(len(model.good)) < 0.5)
    expected = []
    for vector in model.vectors[:50].astype(float) + 200:
        dot_products = model.vectors.astype(float) @ vector
        neighbour_mask = (dot_products >= np.sort(dot_products)[-60]) & (
            dot_products > 0
        )
        expected.append(
            np.average(
                model.good[neighbour_mask], weights=dot_products[neighbour_mask] ** 4
            )
        )
    assert np.allclose(
        score_by_neighbours(model.vectors[:50] + 200, model, 60), expected
    )
    assert any(0 < value < 1 for value in expected)


@pytest.mark.parametrize("known", [[], [(4, 1)], EDGE_CASE_LABELS])
def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs, known):
    fitted_model = fit(odd_docs, labels(spark, known))
    scores = collect_sorted_rows(score(odd_docs, fitted_model))
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= value <= 1 for _, value in scores
    )
    assert all(
        (doc_id, 0.0) in scores
        for doc_id, text, _ in edge_case_rows()
        if not split_words(text)
    )
    assert dict(scores)[4] == dict(scores)[5] == (1.0 if known else 0.5)
    assert score(no_docs, fitted_model).isEmpty()


def test_held_out_accuracy_on_stored_documents(spark, larger_tables):
    rows = (
        neighbour_quality_scores(spark, larger_tables)
        .join(read_labels(spark, larger_tables), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for quality in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == quality
                    for row in rows
                    if row.held_out and row.quality == quality
                ]
            )
            > 0.9
        )
