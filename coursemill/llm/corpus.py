"""Read a corpus, normalize it to the schema the operators expect, and join to it without shuffling its texts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.sources.scratch import materialize_and_measure

MAX_BROADCAST_VALUES_SETTING = "spark.coursemill.maxBroadcastValues"
DEFAULT_MAX_BROADCAST_VALUES = 4_000_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from a data folder."""
    return spark.read.parquet(table_path(folder, name))


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`, and keep one row with the greatest `text` per `doc_id`.

    The ids are checked for duplicates first, to avoid shuffling the texts when they are already unique.
    """
    valid_df = documents.filter(F.col("doc_id").isNotNull())
    if not valid_df.groupBy("doc_id").count().filter("count > 1").count():
        return valid_df
    return (
        valid_df.groupBy("doc_id")
        .agg(F.max_by(F.struct("*"), F.struct("text")).alias("row"))
        .select("row.*")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replace null text with an empty string, and apply `deduplicate_by_doc_id`."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return _repartition_across_cores(deduplicate_by_doc_id(texts))


def _repartition_across_cores(texts: DataFrame) -> DataFrame:
    """Repartition input that has only a few small files, since so few row groups would leave most cores idle."""
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    size_bytes = texts._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    needs_repartition = (
        size_bytes < num_cores * 16_000_000 and 0 < len(texts.inputFiles()) < num_cores
    )
    return texts.repartition(num_cores, "doc_id") if needs_repartition else texts


def broadcast_if_small(
    df: DataFrame, label: str, value_count: Column | None = None
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it contains few enough values. Otherwise joins shuffle as usual.

    For array columns, pass the number of values per row as `value_count`. The limit is `spark.coursemill.maxBroadcastValues`.
    """
    values_per_row = F.lit(len(df.columns)) if value_count is None else value_count
    materialized_df, metrics = materialize_and_measure(
        df, label, values=F.sum(values_per_row + 1)
    )
    return broadcast_if_within_limit(materialized_df, metrics["values"])


def broadcast_if_within_limit(df: DataFrame, total_values: int | None) -> DataFrame:
    """Like `broadcast_if_small`, for an already materialized DataFrame known to contain `total_values` values."""
    limit = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_VALUES_SETTING, str(DEFAULT_MAX_BROADCAST_VALUES)
        )
    )
    return F.broadcast(df) if (total_values or 0) <= limit else df


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Deduplicate `documents` and anti-join them with `excluded_df` on `doc_id`, preserving all their columns."""
    excluded_ids = broadcast_if_small(excluded_df.select("doc_id"), "dropped-ids")
    deduplicated_df = deduplicate_by_doc_id(documents)
    return deduplicated_df.join(
        excluded_ids, deduplicated_df["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
