"""Streaming exact deduplication with keyed state, in pure Spark SQL.

The first stream reduces each incoming row to its digest and location (file path and row index). The second stores
the id and location of the first row seen for each digest. That state lives in RocksDB and never expires. Any other
row with the same digest is a candidate duplicate, and is compared byte for byte with the text at the stored location.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.llm.corpus import broadcast_if_small, select_texts
from coursemill.operators.joins import lookup
from coursemill.session import STREAMING_SETTINGS, temporary_settings
from coursemill.sources.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
    temporary_folder,
)
from coursemill.sources.stored import StoredTable
from coursemill.streaming.runner import apply_stream_to_table

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = "doc_id long, digest binary, first_id long, differing_text string"
_STATE_SETTINGS = {
    **STREAMING_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk, however little state it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # A run has only a few large micro-batches, so executors need not keep state stores loaded after a commit.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# Matches every run of whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"(?:[\x09-\x0D]|\x20[\x20\x09-\x0D])[\x20\x09-\x0D]*"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes an empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def deduplicate_files(
    spark: SparkSession,
    source: str,
    state_folder: str | None = None,
    max_files_per_batch: int = 10_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Incrementally ingest the Parquet files under `source` and return duplicate groups for all rows seen so far.

    Each `doc_id` gets `keep_id` (the lowest id with the same text after `normalize_whitespace`), `group_size`, a
    `kept` flag and its `digest`. Source files must not change, since the state references their rows. Batch
    boundaries, restarts and hash collisions do not affect the result. Progress is tracked in `state_folder`;
    without one, the run starts from scratch.

    Null text is treated as empty, and texts are compared in full regardless of length. Rows with a null `doc_id` are
    dropped and other columns, including partition columns, are ignored. A redelivered row counts once; an id with two
    different texts is reported once for each, since a stream cannot retract a row. Empty input gives an empty result.
    """
    state_folder = state_folder or new_scratch_path(spark, "dedup-state")
    ledger = StoredTable(
        spark, f"{state_folder}/ledger", StructType.fromDDL(_LEDGER_SCHEMA)
    )

    def read_stream(path: str, schema: StructType | str) -> DataFrame:
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(schema).parquet(path, recursiveFileLookup=True)

    # The streaming file source only accepts a single file as a glob pattern.
    parent, slash, name = source.rstrip("/").rpartition("/")
    fingerprints = _with_row_location(
        read_stream(f"{parent}{slash}{{{name}}}", _DOCUMENTS_SCHEMA)
    ).select("doc_id", "place", digest(normalize_whitespace("text")).alias("digest"))
    _append_to_files(fingerprints, f"{state_folder}/fingerprints")

    fingerprint_stream = read_stream(
        f"{state_folder}/fingerprints", fingerprints.schema
    )
    # This is the micro-batch timestamp, so later batches never replace a digest's first row.
    timestamped = fingerprint_stream.withColumn("seen_at", F.current_timestamp())
    state = timestamped.groupBy("digest").agg(
        F.min(F.struct("seen_at", "doc_id", "place")).alias("first")
    )
    with_state = fingerprint_stream.unionByName(state, allowMissingColumns=True)
    with temporary_settings(spark, _STATE_SETTINGS):
        apply_stream_to_table(
            with_state, ledger, partial(_verify_digest_matches, spark, source)
        )
    return _build_duplicate_groups(ledger.read())


def deduplicate(documents: DataFrame) -> DataFrame:
    """Run `deduplicate_files` on a DataFrame. For rows with the same `doc_id`, only the maximum text is used."""
    spark = documents.sparkSession
    with temporary_folder(spark, "landed-texts") as staging_folder:
        select_texts(documents).write.parquet(staging_folder)
        return deduplicate_files(spark, staging_folder)


def _with_row_location(df: DataFrame) -> DataFrame:
    location = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.select("doc_id", "text", location.alias("place")).filter(
        F.col("doc_id").isNotNull()
    )


def _append_to_files(stream: DataFrame, folder: str) -> None:
    writer = stream.writeStream.option("checkpointLocation", f"{folder}-checkpoint")
    query = writer.trigger(availableNow=True).start(folder, "parquet")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _verify_digest_matches(
    spark: SparkSession, source: str, batch: DataFrame
) -> DataFrame:
    """Build the batch's ledger rows, setting `differing_text` where a text differs from the first with its digest."""
    batch = materialize(batch, "dedup-batch")
    first_seen = batch.filter("doc_id IS NULL").selectExpr(
        "digest", "first.doc_id first_id", "first.place first_place"
    )
    rows = materialize(
        lookup(batch.filter("doc_id IS NOT NULL").drop("first"), first_seen, "digest"),
        "dedup-rows",
    )

    is_match = F.col("place") != F.col("first_place")
    both_locations = F.explode(F.array("place", "first_place")).alias("place")
    texts = _texts_at(spark, source, rows.filter(is_match).select(both_locations))
    matches = lookup(
        rows.filter(is_match).join(texts, "place"),
        texts.toDF("first_place", "first_text"),
        "first_place",
    )
    checked = matches.withColumn(
        "differing_text", F.when(F.col("text") != F.col("first_text"), F.col("text"))
    )
    return checked.unionByName(rows.filter(~is_match), allowMissingColumns=True).select(
        StructType.fromDDL(_LEDGER_SCHEMA).names
    )


def _texts_at(spark: SparkSession, source: str, places: DataFrame) -> DataFrame:
    """Read the normalized text at each `place`, opening only the referenced files. Raise if a row is missing."""
    locations = broadcast_if_small(
        places.distinct(), "places", F.length("place.file") / 8 + 4
    )
    paths = [path for (path,) in locations.select("place.file").distinct().collect()]
    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(
        source, recursiveFileLookup=True
    )
    documents = documents.filter(F.col("_metadata.file_path").isin(paths))
    texts = (
        _with_row_location(documents)
        .join(locations, "place", "left_semi")
        .select("place", normalize_whitespace("text").alias("text"))
    )
    texts, metrics = materialize_and_measure(texts, "hit-texts", count=F.count("*"))
    if metrics["count"] != locations.count():
        raise FileNotFoundError(
            f"rows that were taken in earlier are no longer under {source}"
        )
    return texts


def _build_duplicate_groups(ledger: DataFrame) -> DataFrame:
    group_keys = ["digest", "first_id", "differing_text"]
    rows = ledger.distinct()
    groups = rows.groupBy(*group_keys).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members = lookup(rows, groups, group_keys, "inner", match_nulls=True)
    return members.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )
