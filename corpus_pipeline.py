"""Turn raw documents into packed training sequences in five stages, writing a Parquet table after each.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage reads the output of the previous one. The first four only filter documents, and return the remaining
rows unchanged, with all their columns. Every stage treats null text as empty, drops rows with a null `doc_id`,
deduplicates by `doc_id` keeping the greatest text, and returns no rows for empty input. Text is never truncated.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.llm.corpus import read_table, exclude_documents
from coursemill.llm.decontamination import find_contamination
from coursemill.llm.exact_dedup import deduplicate
from coursemill.llm.jobs import TOXICITY_THRESHOLD, build_toxicity_model
from coursemill.llm.near_dedup import find_near_duplicate_groups
from coursemill.llm.packing import tokenize_into_pieces, pack_pieces
from coursemill.llm.toxicity import score_toxicity
from coursemill.session import build_session
from coursemill.sources.scratch import new_scratch_path, scratch_scope
from coursemill.sources.stored import StoredTable

logger = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in `sf_dir`."""
    scores = score_toxicity(docs, build_toxicity_model(spark, sf_dir))
    return exclude_documents(docs, scores.filter(F.col("score") >= TOXICITY_THRESHOLD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace, keeping the lowest id."""
    return exclude_documents(docs, deduplicate(docs).filter(~F.col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each connected component of texts that share 80% of their five-word shingles."""
    return exclude_documents(
        docs,
        find_near_duplicate_groups(docs).filter(
            F.col("doc_id") != F.col("component_id")
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in `sf_dir`, since the text around a question may leak its answer."""
    return exclude_documents(
        docs,
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")).filter(
            F.col("n_hit") > 0
        ),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, their checksum and its position in a training sequence.

    Ties between pieces of equal length are broken by ascending id. Other document columns are dropped.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the last one.

    Pass the `work_folder` of an interrupted run to resume it, skipping completed stages.
    """
    work_folder = work_folder or new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{work_folder}/{name}", docs.schema)
        if not stage_table.is_written():
            with scratch_scope(spark):
                stage_table.replace(stage(spark, docs, sf_dir))
        logger.info("the result of %s is in %s", name, stage_table.snapshot_path())
        docs = spark.read.parquet(stage_table.snapshot_path())
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="the folder for the stages' results; name it again to resume"
    )
    args = parser.parse_args()
    logging.basicConfig(level=logging.INFO)
    with build_session("corpus-pipeline") as spark:
        run(spark, args.data, args.output)


if __name__ == "__main__":
    main()
