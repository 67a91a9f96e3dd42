"""Score toxicity by logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). Spark counts features across all examples
and selects those associated with the label. A single online learner then trains sequentially on the bounded sample,
using only the selected features. There is no model averaging, so the model is independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.arrays import distinct, counts_to_row_indices, find_run_boundaries
from coursemill.llm.batches import (
    Columns,
    build_binary_column,
    flatten_binary_column,
    map_chunks,
    map_partition_chunks,
    release_memory,
)
from coursemill.llm.corpus import select_texts
from coursemill.llm.examples import sample_labelled_texts
from coursemill.llm.words import Words

# Offsets from an n-gram's first word to its others: unigrams, bigrams, trigrams, then 1-skip and 2-skip bigrams.
GRAM_STEPS = ((), (1,), (1, 2), (2,), (3,))
# Word stems are also features, so the model generalises across forms of a word.
STEM_BYTES = (4, 6)
_BIAS_FEATURE = np.uint32(0)
_PREFILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for feature selection and FTRL training.

    The per-coordinate learning rate is `alpha / (beta + gradient norm)`; `l1` and `l2` are regularisation strengths.
    At most `max_examples` labelled documents are used, which bounds the training data and the model size. A feature
    is selected if it occurs in at least two of them and its chi-square against the label exceeds `min_evidence`.
    Feature counting is partitioned into one hash range per `bytes_per_range` of text, which never affects the result.
    """

    alpha: float = 10.0
    beta: float = 0.3
    l1: float = 1.5
    l2: float = 0.01
    epochs: int = 6
    max_examples: int = 50_000
    min_evidence: float = 2.7
    bytes_per_range: int = 1 << 20


class ToxicityModel(NamedTuple):
    """A sparse model: ascending 32-bit hashes in `features` and their non-zero `weights`."""

    features: np.ndarray
    weights: np.ndarray


def train_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or non-toxic (0).

    Null labels are ignored. The result is independent of row order and partitioning.
    """
    examples, _ = sample_labelled_texts(documents, labels, config.max_examples)
    text_bytes, toxic_fraction = examples.agg(
        F.sum(F.octet_length("text")), F.avg("label")
    ).first()
    selected_features = _select_features(
        examples,
        (text_bytes or 0) // config.bytes_per_range + 1,
        toxic_fraction,
        config,
    )
    encode = partial(
        _encode_examples, _shared(documents.sparkSession, selected_features)
    )
    encoded = map_chunks(
        examples, encode, "doc_id long, label int, value double, coordinates binary"
    )
    weights = _fit_weights(encoded.toArrow(), len(selected_features), config)
    release_memory()
    return ToxicityModel(selected_features[weights != 0], weights[weights != 0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return every `doc_id` with its `score`, the probability that the whole text is toxic.

    A null or empty text is scored by the bias alone, long texts are never truncated, and an empty model scores 0.
    Identical texts get identical scores. Rows with a null `doc_id` are dropped, duplicate ids keep the greatest
    text, and other columns are ignored. Empty input returns no rows.
    """
    model_broadcast = _shared(documents.sparkSession, model.features, model.weights)
    return map_chunks(
        select_texts(documents),
        partial(_score_chunk, model_broadcast),
        "doc_id long, score double",
    )


class Ftrl:
    """FTRL-proximal online learner. Weights are computed lazily from two accumulators, and most are exactly 0."""

    def __init__(self, size: int, config: TrainingConfig) -> None:
        self._training = config
        self._adjusted_sum = np.zeros(size)
        self._gradient_norm = np.zeros(size)

    def weights(self, coordinates: np.ndarray | slice = slice(None)) -> np.ndarray:
        config = self._training
        adjusted_sum = self._adjusted_sum[coordinates]
        inverse_rate = (config.beta + self._gradient_norm[coordinates]) / config.alpha
        return (adjusted_sum.clip(-config.l1, config.l1) - adjusted_sum) / (
            inverse_rate + config.l2
        )

    def update(self, coordinates: np.ndarray, value: float, label: int) -> None:
        """Run one training step on a sparse example that has `value` at each of its distinct `coordinates`."""
        weights = self.weights(coordinates)
        previous_norm = self._gradient_norm[coordinates]
        gradient = (_sigmoid(weights.sum() * value) - label) * value
        norm = self._gradient_norm[coordinates] = np.sqrt(
            previous_norm**2 + gradient**2
        )
        self._adjusted_sum[coordinates] += (
            gradient - (norm - previous_norm) / self._training.alpha * weights
        )


def _select_features(
    examples: DataFrame, num_ranges: int, toxic_fraction: float, config: TrainingConfig
) -> np.ndarray:
    """Return the bias and the features that pass the chi-square test, in ascending order.

    The vast majority of features carry almost no signal and are dropped.
    """

    def partition_features(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            for label in pc.unique(chunk["label"]):
                words = Words(chunk["text"].filter(pc.equal(chunk["label"], label)))
                features_per_text = [
                    distinct(rows.ravel())
                    for rows in np.split(_hash_features(words), words.offsets[1:-1])
                ]
                features = np.sort(np.concatenate(features_per_text))
                by_range = build_binary_column(
                    features,
                    np.searchsorted(
                        features, np.arange(num_ranges + 1) * 2**32 // num_ranges
                    ),
                )
                yield {
                    "range": np.arange(num_ranges),
                    "label": pa.repeat(label, num_ranges),
                    "features": by_range,
                }

    def filter_by_chi_square(group: pa.Table) -> pa.Table:
        all_features = np.sort(flatten_binary_column(group["features"], np.uint32)[0])
        toxic_features = np.sort(
            flatten_binary_column(
                group["features"].filter(pc.equal(group["label"], 1)), np.uint32
            )[0]
        )
        bounds = find_run_boundaries(all_features)
        repeated_runs = np.flatnonzero(np.diff(bounds) > 1)
        features = all_features[bounds[repeated_runs]]
        expected = (bounds[repeated_runs + 1] - bounds[repeated_runs]) * toxic_fraction
        observed = np.searchsorted(toxic_features, features, "right") - np.searchsorted(
            toxic_features, features
        )
        is_significant = (observed - expected) ** 2 > config.min_evidence * expected * (
            1 - toxic_fraction
        )
        release_memory()
        return pa.table({"feature": features[is_significant].astype(np.int64)})

    partitioned = map_partition_chunks(
        examples, partition_features, "range long, label int, features binary"
    )
    selected_features = (
        partitioned.groupBy("range")
        .applyInArrow(filter_by_chi_square, "feature long")
        .toArrow()["feature"]
    )
    return distinct(
        np.append(selected_features.to_numpy().astype(np.uint32), _BIAS_FEATURE)
    )


def _encode_examples(shared: Broadcast, portion: pa.RecordBatch) -> Columns:
    words = Words(portion["text"])
    row, coordinate = _find_feature_occurrences(words, *shared.value)
    coordinates = build_binary_column(
        coordinate.astype(np.int32), np.searchsorted(row, np.arange(len(portion) + 1))
    )
    return {"value": _compute_feature_values(words), "coordinates": coordinates}


def _fit_weights(examples: pa.Table, size: int, config: TrainingConfig) -> np.ndarray:
    chunks = (
        flatten_binary_column(chunk, np.int32)
        for chunk in examples["coordinates"].chunks
        if len(chunk)
    )
    coordinates = [
        row_coordinates
        for flat_coordinates, offsets in chunks
        for row_coordinates in np.split(flat_coordinates, offsets[1:-1])
    ]
    values = examples["value"].to_pylist()
    labels = examples["label"].to_pylist()
    id_order = np.argsort(examples["doc_id"])
    learner = Ftrl(size, config)
    rng = np.random.default_rng(0)
    for _ in range(config.epochs):
        for row in id_order[rng.permutation(len(id_order))]:
            learner.update(coordinates[row].astype(np.intp), values[row], labels[row])
    return learner.weights()


def _score_chunk(shared: Broadcast, portion: pa.RecordBatch) -> Columns:
    known_features, prefilter, weights = shared.value
    if not len(known_features):
        return {"score": np.zeros(len(portion))}
    words = Words(portion["text"])
    row, coordinate = _find_feature_occurrences(words, known_features, prefilter)
    return {
        "score": _sigmoid(
            np.bincount(row, weights[coordinate], len(portion))
            * _compute_feature_values(words)
        )
    }


def _shared(
    spark: SparkSession, known_features: np.ndarray, *extra_arrays: np.ndarray
) -> Broadcast:
    """Broadcast the sorted features with a prefilter that rejects most unknown features without a binary search."""
    prefilter = np.zeros(_PREFILTER_SLOTS, bool)
    prefilter[known_features % _PREFILTER_SLOTS] = True
    return spark.sparkContext.broadcast((known_features, prefilter, *extra_arrays))


def _find_feature_occurrences(
    words: Words, known_features: np.ndarray, prefilter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the index into `known_features` for each distinct known feature in each text."""
    features = _hash_features(words)
    text_indices = np.arange(len(words.counts))
    candidates = np.flatnonzero(prefilter[features.ravel() & (_PREFILTER_SLOTS - 1)])
    rows = np.append(
        counts_to_row_indices(words.counts)[candidates // features.shape[1]],
        text_indices,
    )
    packed_pairs = distinct(
        rows << 32
        | np.append(
            features.ravel()[candidates], np.full(len(text_indices), _BIAS_FEATURE)
        )
    )

    row = packed_pairs >> 32
    feature = packed_pairs.astype(np.uint32)
    coordinate = np.searchsorted(known_features, feature, "right") - 1
    is_known = known_features[coordinate] == feature
    return row[is_known], coordinate[is_known]


def _hash_features(words: Words) -> np.ndarray:
    """Return one row per word with the 32-bit hashes of the features that start at that word."""
    hashes = words.hashes()
    feature_columns = [words.grams(hashes, steps) for steps in GRAM_STEPS] + [
        words.stem_hashes(size) for size in STEM_BYTES
    ]
    return np.stack(feature_columns, axis=1, dtype=np.uint32, casting="unsafe")


def _compute_feature_values(words: Words) -> np.ndarray:
    """Return the length-normalised value shared by all features of each text. A feature counts once per text.

    Normalisation is mild so that a single insult still affects the score of a long text.
    """
    return (words.counts + 16.0) ** -0.25


def _sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return np.exp(-np.logaddexp(0, -logits))
