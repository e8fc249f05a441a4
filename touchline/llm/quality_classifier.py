"""Score document quality with a weighted k-nearest neighbours (k-NN) classifier.

Each text is represented as a vector of hashed terms, weighted by TF-IDF and projected onto the top singular vectors of
the labelled examples (latent semantic analysis). The example vectors are broadcast, and documents are compared with all
of them in blocks. Scoring requires no shuffle, and each score depends only on the document's text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm.batches import (
    map_texts,
    ngram_hashes,
    segment_ids,
    raw_bytes,
    mix64,
    word_hashes,
)
from touchline.llm.corpus import select_ids_and_texts, sample_labelled_documents

MAX_EXAMPLES = 6_000
DIMENSIONS = 48
NEIGHBOURS = 9

# Terms are hashed byte trigrams, which capture spelling and symbols, and buckets of word and n-gram frequency within
# the text, which capture repetition regardless of content.
_TRIGRAM_BITS = 10
_PHRASE_WIDTHS = (1, 3)
_REPEAT_CLASSES = 6
_NUM_TERMS = (1 << _TRIGRAM_BITS) + len(_PHRASE_WIDTHS) * _REPEAT_CLASSES

# Quantize unit vectors to integers so that dot products are exact in float32, regardless of summation order.
_QUANTIZATION_SCALE = 2048

# Neighbours are weighted by cosine similarity raised to this power, so a few close ones outweigh many distant ones.
_SHARPNESS = 4

_BLOCK_ROWS = 256


class NeighbourModel(NamedTuple):
    """A fitted model: the LSA projection, example vectors and labels, and the fallback score for unmatched texts."""

    idf: np.ndarray
    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    prior: float


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Fit a model on at most ``max_examples`` labelled documents.

    The limit bounds both the data collected to the driver (4 kB of term counts per example) and the later broadcast
    (``dimensions`` values per example). With no examples, the model falls back to a score of 0.5.
    """

    def serialize_term_counts(texts: pa.Array) -> list[list[bytes]]:
        return [[row.tobytes() for row in _term_counts(texts)]]

    examples = map_texts(
        sample_labelled_documents(docs, labels, max_examples),
        serialize_term_counts,
        "counts binary",
    )
    examples = examples.toArrow().sort_by("doc_id")
    is_good = examples["good"].to_numpy().astype(bool)
    counts = (
        raw_bytes(examples["counts"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_TERMS)
    )
    blocks = np.array_split(counts, len(counts) // _BLOCK_ROWS + 1)

    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    mean = sum(_tfidf(block, idf).sum(axis=0) for block in blocks) / max(len(counts), 1)
    centred = (_tfidf(block, idf) - mean for block in blocks)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block for block in centred)
    )
    components = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:].copy()
    vectors = np.concatenate([_embed(block, idf, mean, components) for block in blocks])
    return NeighbourModel(
        idf,
        mean,
        components,
        vectors,
        is_good,
        float(is_good.mean()) if len(is_good) else 0.5,
    )


def score(
    docs: DataFrame, model: NeighbourModel, num_neighbours: int = NEIGHBOURS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the weighted fraction (0 to 1) of nearest neighbours labelled good.

    All examples tied with the k-th neighbour are included. Texts that are null or have no words score 0, and texts with
    no similar example get the class prior. Null ids and duplicate rows are preserved. Other columns are ignored.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        local_model = NeighbourModel(*broadcast_model.value)
        counts = _term_counts(texts)
        blocks = np.array_split(
            _embed(counts, local_model.idf, local_model.centre, local_model.axes),
            len(texts) // _BLOCK_ROWS + 1,
        )
        scores = np.concatenate(
            [
                score_by_neighbours(block, local_model, num_neighbours)
                for block in blocks
            ]
        )
        return [np.where(counts[:, 1 << _TRIGRAM_BITS :].any(axis=1), scores, 0.0)]

    return map_texts(select_ids_and_texts(docs), score_batch, "score double")


def score_by_neighbours(
    block: np.ndarray, model: NeighbourModel, num_neighbours: int
) -> np.ndarray:
    """Score each latent vector in ``block`` using its dot products with all example vectors."""
    scores = np.full(len(block), model.prior)
    if not len(model.good):
        return scores
    similarities = block @ model.vectors.T
    kth_index = max(len(model.good) - num_neighbours, 0)
    thresholds = np.maximum(
        np.partition(similarities, kth_index, axis=1)[:, kth_index], 1
    )
    rows, neighbours = np.nonzero(similarities >= thresholds[:, None])
    weights = (
        similarities[rows, neighbours].astype(np.float64) / _QUANTIZATION_SCALE**2
    ) ** _SHARPNESS
    weight_sums = np.bincount(rows, weights, len(block))
    return np.divide(
        np.bincount(rows, weights * model.good[neighbours], len(block)),
        weight_sums,
        scores,
        where=weight_sums > 0,
    )


def _term_counts(texts: pa.Array) -> np.ndarray:
    def count_per_row(
        rows: np.ndarray, terms: np.ndarray, num_terms: int
    ) -> np.ndarray:
        return np.bincount(
            rows * num_terms + terms, minlength=len(texts) * num_terms
        ).reshape(-1, num_terms)

    data, offsets = raw_bytes(texts)
    data_u32, rows = data.astype(np.uint32), segment_ids(np.diff(offsets))
    trigrams = (data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - _TRIGRAM_BITS)
    in_same_text = rows[:-2] == rows[2:]
    features = [
        count_per_row(
            rows[2:][in_same_text], trigrams[in_same_text], 1 << _TRIGRAM_BITS
        )
    ]

    words, word_counts = word_hashes(texts)
    for ngram_size in _PHRASE_WIDTHS:
        ngrams, ngram_counts = ngram_hashes(words, word_counts, ngram_size)
        rows = segment_ids(ngram_counts)
        _, inverse, frequencies = np.unique(
            ngrams ^ mix64(rows.astype(np.uint64)),
            return_inverse=True,
            return_counts=True,
        )
        features.append(
            count_per_row(
                rows,
                np.minimum(np.log2(frequencies).astype(int), _REPEAT_CLASSES - 1)[
                    inverse
                ],
                _REPEAT_CLASSES,
            )
        )
    return np.hstack(features).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalize(np.sqrt(counts) * idf)


def _embed(
    counts: np.ndarray, idf: np.ndarray, mean: np.ndarray, components: np.ndarray
) -> np.ndarray:
    return np.rint(
        _QUANTIZATION_SCALE * _l2_normalize((_tfidf(counts, idf) - mean) @ components)
    ).astype(np.float32)
