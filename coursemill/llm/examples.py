"""Select labelled training examples for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.corpus import select_texts
from coursemill.sources.scratch import materialize_and_measure

_SAMPLING_HASH_RANGE = 1 << 40


def is_held_out(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a row's `doc_id` hashes to the fold held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == holdout_fold


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int]:
    """Sample up to `max_examples` documents by id hash. Return their `doc_id`, `text` and `label`, and the row count.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and a document with both is labelled 1.
    """
    valid_labels = labels.filter(F.col("label").isin(0, 1)).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_HASH_RANGE))
    # Downsample first so that only about `max_examples` rows are sorted, however many labels there are.
    candidates = doc_labels.filter(
        id_hash
        < min(
            _SAMPLING_HASH_RANGE * max_examples // max(doc_labels.count(), 1),
            _SAMPLING_HASH_RANGE,
        )
    )
    sample, metrics = materialize_and_measure(
        candidates.orderBy(id_hash, "doc_id").limit(max_examples),
        "examples",
        count=F.count("*"),
    )
    return select_texts(documents).join(F.broadcast(sample), "doc_id"), metrics["count"]
