"""Score document quality by k-nearest-neighbour voting over labelled documents in a latent semantic space.

Deerwester et al., "Indexing by Latent Semantic Analysis" (1990). Terms are hashed into a fixed number of buckets,
so the singular vectors can be computed from a small Gram matrix summed across tasks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from coursemill.llm.arrays import counts_to_row_indices
from coursemill.llm.batches import (
    Columns,
    build_binary_column,
    flatten_binary_column,
    map_chunks,
    map_partition_chunks,
)
from coursemill.llm.corpus import select_texts
from coursemill.llm.examples import sample_labelled_texts
from coursemill.llm.words import NON_ALPHANUMERIC, WHITE_SPACE, Words
from coursemill.sources.scratch import materialize

# Low-quality text differs more in form than in topic, so besides words, the terms include punctuation runs,
# uppercase words and consecutive repeated words.
_WORD_BUCKETS, _MARK_BUCKETS = 382, 128
_CAPITALS, _STUTTER, TERMS = range(
    _WORD_BUCKETS + _MARK_BUCKETS, _WORD_BUCKETS + _MARK_BUCKETS + 3
)
_NON_PUNCTUATION_BYTES = WHITE_SPACE + bytes(
    code for code in range(256) if code not in NON_ALPHANUMERIC
)

_EXAMPLES_PER_TASK = 2_500
_DOCUMENTS_PER_BLOCK = 32
_TOLERANCE = 1e-9


class QualityModel(NamedTuple):
    """The `projection` from terms to the latent space, plus the training examples' unit `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    dimensions: int = 32,
    max_examples: int = 10_000,
) -> QualityModel:
    """Train on at most `max_examples` documents that `labels` (`doc_id`, `label`) marks as 1 (good) or 0 (poor).

    Model size scales with `max_examples` times `dimensions`. Null labels are ignored.
    """
    examples, count = sample_labelled_texts(documents, labels, max_examples)
    featurized = map_chunks(
        examples, _with_profiles, "doc_id long, label int, profile binary"
    )
    profiles = materialize(featurized, "term-profiles").coalesce(
        count // _EXAMPLES_PER_TASK + 1
    )

    gram_matrices = _column_to_matrix(
        map_partition_chunks(profiles, _compute_gram_matrix, "sums binary").toArrow()[
            "sums"
        ],
        TERMS * TERMS,
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram_matrices.sum(axis=0).reshape(TERMS, TERMS)
    )
    projection = (eigenvectors * (eigenvalues > _TOLERANCE))[:, -dimensions:]

    def embed(portion: pa.RecordBatch) -> Columns:
        return {
            "vector": _matrix_to_column(
                _normalize_rows(
                    _column_to_matrix(portion["profile"], TERMS) @ projection
                )
            )
        }

    embeddings = (
        map_chunks(profiles, embed, "doc_id long, label int, vector binary")
        .toArrow()
        .sort_by("doc_id")
    )
    return QualityModel(
        projection,
        _column_to_matrix(embeddings["vector"], projection.shape[1]),
        embeddings["label"].to_numpy(),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 5
) -> DataFrame:
    """Return each `doc_id` with its `score`: the mean label of its nearest examples, weighted by cosine similarity.

    Every document is compared with every example. Examples tied with the last of the `neighbours` are included.
    Null and empty texts score 0, as do texts similar to no example. Long texts are not truncated. Rows with a null
    `doc_id` are dropped, rows are deduplicated by `doc_id` keeping the maximum text, and other columns are
    ignored. Empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    return map_chunks(
        select_texts(documents),
        partial(_score_chunk, broadcast_model, neighbours),
        "doc_id long, score double",
    )


def compute_term_profiles(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative term frequencies. Rows have unit norm unless the text is empty."""
    words = Words(texts)
    punctuation = Words(texts, _NON_PUNCTUATION_BYTES)
    hashes = words.hashes()
    row = counts_to_row_indices(words.counts)
    last_letters = words.data[words.ends - 1]
    flat_indices = [
        row * TERMS + (hashes % _WORD_BUCKETS).astype(np.int64),
        counts_to_row_indices(punctuation.counts) * TERMS
        + _WORD_BUCKETS
        + (punctuation.hashes() % _MARK_BUCKETS).astype(np.int64),
        row[(last_letters >= ord("A")) & (last_letters <= ord("Z"))] * TERMS
        + _CAPITALS,
        row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])] * TERMS + _STUTTER,
    ]
    return _normalize_rows(
        np.sqrt(
            np.bincount(
                np.concatenate(flat_indices), minlength=len(texts) * TERMS
            ).reshape(-1, TERMS)
        )
    )


def compute_knn_scores(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Compute cosine-weighted k-NN scores for the unit vectors `queries`, one block at a time."""
    scores = np.zeros(len(queries))
    kth = max(len(labels) - neighbours, 0)
    for start in range(0, len(queries) if len(labels) else 0, _DOCUMENTS_PER_BLOCK):
        similarities = queries[start : start + _DOCUMENTS_PER_BLOCK] @ vectors.T
        cutoff = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _TOLERANCE, _TOLERANCE
        )
        row, example = np.divmod(np.flatnonzero(similarities >= cutoff), len(labels))
        weights = similarities[row, example]
        positive_weight, total_weight = (
            np.bincount(row, values, len(similarities))
            for values in (weights * labels[example], weights)
        )
        scores[start : start + len(similarities)] = positive_weight / np.maximum(
            total_weight, _TOLERANCE
        )
    return scores.round(9)


def _score_chunk(
    shared: Broadcast, neighbours: int, portion: pa.RecordBatch
) -> Columns:
    projection, vectors, labels = shared.value
    return {
        "score": compute_knn_scores(
            _normalize_rows(compute_term_profiles(portion["text"]) @ projection),
            vectors,
            labels,
            neighbours,
        )
    }


def _with_profiles(portion: pa.RecordBatch) -> Columns:
    return {"profile": _matrix_to_column(compute_term_profiles(portion["text"]))}


def _compute_gram_matrix(portions: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    gram_matrix = np.zeros((TERMS, TERMS))
    for portion in portions:
        profiles = _column_to_matrix(portion["profile"], TERMS)
        gram_matrix += profiles.T @ profiles
    yield {"sums": [gram_matrix.tobytes()]}


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > _TOLERANCE)


def _matrix_to_column(matrix: np.ndarray) -> pa.Array:
    return build_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _column_to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return flatten_binary_column(column, np.float64)[0].reshape(-1, width)
