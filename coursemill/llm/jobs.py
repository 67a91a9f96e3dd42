"""Jobs that run each operator on a whole data folder and return a compact result for comparison between runs.

The folder contains `documents.parquet` (`doc_id`, `text`) and, for the jobs that need them, `labels.parquet`
(`doc_id`, `quality`, `toxic`) and `benchmark.parquet` (`item_id`, `text`). See each operator's docstring for how
nulls and duplicate rows are handled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm import packing, passages, sharding, token_store
from coursemill.llm.corpus import read_table, table_path
from coursemill.llm.decontamination import find_contamination
from coursemill.llm.exact_dedup import deduplicate_files
from coursemill.llm.examples import is_held_out
from coursemill.llm.infilling import fill_in_middle, restore_original_text
from coursemill.llm.licenses import scan_licenses
from coursemill.llm.line_dedup import deduplicate_lines
from coursemill.llm.manifest import build_manifest, proof_digest
from coursemill.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from coursemill.llm.quality import score_quality, train_quality
from coursemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from coursemill.sources.scratch import new_scratch_path

# For each classifier: (number of folds, holdout fold), and the minimum score for predicting label 1.
TOXICITY_FOLD, TOXICITY_THRESHOLD = (5, 0), 0.5
QUALITY_FOLD, QUALITY_THRESHOLD = (4, 2), 0.7


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses each document mentions and where the three base license phrases occur in it."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base_mentions").cast("long").alias("n_base"),
        F.array_min("base_mentions.start").alias("first_word"),
        F.array_max("base_mentions.start").alias("last_word"),
        format_labels(F.col("base_mentions.label")).alias("base_labels"),
        format_labels(F.concat("base_mentions.label", "detections.label")).alias(
            "labels"
        ),
        "score",
    )


def exact_duplicates(
    spark: SparkSession, folder: str, state_folder: str | None = None
) -> DataFrame:
    """Map each document to the one kept among its exact duplicates. A `state_folder` makes reruns incremental."""
    groups = deduplicate_files(spark, table_path(folder, "documents"), state_folder)
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_into_pieces(read_table(spark, folder, "documents"))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def build_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the holdout fold."""
    labels = _read_training_labels(spark, folder, "toxic", TOXICITY_FOLD)
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    return _build_predictions(scores, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def stored_tokens(
    spark: SparkSession, folder: str, store_folder: str | None = None
) -> DataFrame:
    """Write all token ids to a new compressed store, read it back and return each document's location and checksum."""
    store_folder = store_folder or new_scratch_path(spark, "token-store")
    token_store.write_store(read_table(spark, folder, "documents"), store_folder)
    return (
        token_store.read_documents(spark, store_folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score how likely each document is to be high quality."""
    documents = read_table(spark, folder, "documents")
    model = train_quality(
        documents, _read_training_labels(spark, folder, "quality", QUALITY_FOLD)
    )
    return _build_predictions(
        score_quality(documents, model), QUALITY_FOLD, QUALITY_THRESHOLD
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share 80% of their word bigrams, and flag the first in each group as `kept`."""
    groups = find_near_duplicate_groups(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find passages of at least 50 words that have an exact or near duplicate in a document with a lower id."""
    return passages.find_repeated_passages(read_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line in the corpus."""
    return deduplicate_lines(read_table(spark, folder, "documents"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fill-in-the-middle split points, with digests of the transformed and restored text."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("output"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, co-locating identical texts where they fit.

    `law` records that sharding is by bytes. Ids alone do not determine the shard, so `grown_shard` (the assignment
    after adding one shard) is null.
    """
    records = sharding.build_sized_records(read_table(spark, folder, "documents"))
    assignments = sharding.assign_shards(
        records.withColumn("text_crc32", F.crc32("text")).drop("text")
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def verified_manifest(
    spark: SparkSession, folder: str, copy: DataFrame | None = None
) -> DataFrame:
    """Build the corpus's Merkle manifest and return each document's leaf, roots, proof and verification result.

    If `copy` is given, its documents are verified instead. Documents need `source`, `lang` and `n_chars` columns.
    """
    documents = read_table(spark, folder, "documents")
    results = build_manifest(documents).verify(documents if copy is None else copy)
    return results.withColumn("proof", proof_digest(F.col("proof"))).withColumnRenamed(
        "proof", "proof_sha256"
    )


JOBS = (
    license_scan,
    exact_duplicates,
    benchmark_contamination,
    packed_pieces,
    toxicity_scores,
    stored_tokens,
    quality_scores,
    near_duplicates,
    repeated_passages,
    deduplicated_lines,
    infilled_texts,
    sharded_documents,
    verified_manifest,
)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str, holdout: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~is_held_out(*holdout))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _build_predictions(
    scores: DataFrame, holdout: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out(*holdout).alias("held_out"), "score", predicted
    )
