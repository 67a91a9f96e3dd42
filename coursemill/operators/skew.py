"""Detect skewed groups that are too large for one task and route them to a plan that splits them."""

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.functions.numbers import sum_if
from coursemill.operators.joins import lookup
from coursemill.session import temporary_settings
from coursemill.sources.files import estimate_input_bytes
from coursemill.sources.scratch import materialize, materialize_and_measure

MAX_GROUP_ROWS_SETTING = "spark.coursemill.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 200_000
TASK_ROWS_SETTING = "spark.coursemill.taskRows"
DEFAULT_TASK_ROWS = 500_000
MAX_PARTITION_BYTES_SETTING = "spark.coursemill.maxSpreadBytes"
DEFAULT_MAX_PARTITION_BYTES = 128 << 20

Transform = Callable[[DataFrame], DataFrame]

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_SIZING_LOCK = threading.RLock()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. This affects query plans, never results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for `row_count` rows at `spark.coursemill.taskRows` rows per task."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


@contextmanager
def sized_for(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily size shuffles for `row_count` rows, if `compute_task_count` returns more than one task.

    Broadcast joins then rely only on runtime sizes: keys compress so well that a few megabytes of Parquet can become
    a hash table of hundreds of megabytes. The settings are session-wide and guarded by a lock, so to avoid deadlock,
    a block must not wait on a `sized_for` block in another thread.
    """
    num_tasks = compute_task_count(spark, row_count)
    if num_tasks <= 1:
        yield
        return
    with _SIZING_LOCK:
        settings = {
            "spark.sql.shuffle.partitions": str(
                max(num_tasks, spark.sparkContext.defaultParallelism)
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            _AQE_BROADCAST_THRESHOLD_SETTING: spark.conf.get(
                _AQE_BROADCAST_THRESHOLD_SETTING,
                spark.conf.get(_BROADCAST_THRESHOLD_SETTING),
            ),
            _BROADCAST_THRESHOLD_SETTING: "-1",
        }
        with temporary_settings(spark, settings):
            yield


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    whole: Transform,
    split: Transform,
    sized_by: DataFrame | None = None,
    deal: bool = False,
) -> DataFrame:
    """Apply `whole` to groups that fit in one task and `split`, its more expensive equivalent, to skewed groups.

    Computing group sizes eagerly triggers a job. It reads only the key columns, from `sized_by` if that is provided
    as a cheaper proxy for `df`.

    With `deal`, the input to `whole` is repartitioned by `keys` at about `spark.coursemill.taskRows` rows per task.
    More rows then mean more tasks rather than larger ones, whereas adaptive query execution (AQE) can only coalesce
    the session's shuffle partitions. If the input to `split` needs several tasks, it is repartitioned evenly and
    the result is materialized eagerly, with shuffles sized by `sized_for`.
    """
    spark = df.sparkSession
    skewed_key = F.col("_crowd")
    sizes = (
        (df if sized_by is None else sized_by)
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    # All non-skewed groups are aggregated into one row with a null `_crowd`.
    sizes = sizes.withColumn(
        "_crowd", F.when(F.col("_rows") > get_max_group_rows(spark), F.struct(*keys))
    )
    sizes = sizes.groupBy(skewed_key).agg(F.sum("_rows").alias("_rows"))
    conditions = {
        "crowded_rows": skewed_key.isNotNull(),
        "ordinary_rows": skewed_key.isNull(),
    }
    counts = {
        name: F.zeroifnull(sum_if(condition, "_rows"))
        for name, condition in conditions.items()
    }
    sizes, metrics = materialize_and_measure(sizes, "crowded-keys", **counts)

    def maybe_repartition(subset_df: DataFrame) -> DataFrame:
        num_tasks = compute_task_count(spark, metrics["ordinary_rows"])
        return (
            subset_df.repartition(
                max(num_tasks, spark.sparkContext.defaultParallelism), *keys
            )
            if deal
            else subset_df
        )

    def process_skewed(subset_df: DataFrame) -> DataFrame:
        num_tasks = compute_task_count(spark, metrics["crowded_rows"])
        if not deal or num_tasks <= 1:
            return split(subset_df)
        with sized_for(spark, metrics["crowded_rows"]):
            return materialize(
                split(subset_df.repartition(num_tasks)), "crowded-groups"
            )

    if not metrics["crowded_rows"]:
        return whole(maybe_repartition(df))
    # Both plans read the input, `split` more than once, so materialize the flagged rows to avoid recomputation.
    skewed_keys_df = sizes.filter(skewed_key.isNotNull()).select(
        "_crowd.*", F.lit(True).alias("_is_crowded")
    )
    flagged_df = materialize(
        lookup(df, skewed_keys_df, keys, match_nulls=True), "marked-rows"
    )
    ordinary_df = flagged_df.filter("_is_crowded IS NULL")
    skewed_df = flagged_df.filter("_is_crowded")
    return whole(maybe_repartition(ordinary_df.drop("_is_crowded"))).unionByName(
        process_skewed(skewed_df.drop("_is_crowded"))
    )


def many_to_many_join(large_df: DataFrame, small_df: DataFrame, key: str) -> DataFrame:
    """Run a salted many-to-many inner join, for cases where the output can be much larger than the input.

    AQE detects skew from input bytes and would miss this fan-out. Each key's `large_df` rows are salted into as
    many buckets as its output needs, and its `small_df` rows are replicated for each salt.
    """
    large_df = materialize(large_df, "many-side")
    small_df = materialize(small_df, "few-side")
    sizes = (
        large_df.groupBy(key)
        .agg(F.count("*").alias("many"))
        .join(small_df.groupBy(key).count(), key)
    )
    salt_counts = F.least(
        F.ceil(
            F.col("many") * F.col("count") / get_max_group_rows(large_df.sparkSession)
        ),
        "many",
    )
    salt_counts = sizes.select(key, salt_counts.alias("_parts"))
    salted_df = lookup(large_df, salt_counts, key, "inner").withColumn(
        "_part", F.pmod(F.xxhash64(*large_df.columns), "_parts")
    )
    replicated_df = lookup(small_df, salt_counts, key, "inner").withColumn(
        "_part", F.expr("explode(sequence(0L, _parts - 1))")
    )
    num_partitions = _estimate_partition_count(salted_df)
    sides = [
        side.drop("_parts").repartition(num_partitions, key, "_part")
        for side in (salted_df, replicated_df)
    ]
    return sides[0].join(sides[1], [key, "_part"]).drop("_part")


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` across all cores before compute-heavy work on small rows.

    AQE sizes partitions by bytes and would coalesce such rows into a few tasks. This uses one partition per
    `spark.coursemill.maxSpreadBytes` of the largest source, and at least `spark.sql.shuffle.partitions`.
    """
    return df.repartition(_estimate_partition_count(df), *keys)


def _estimate_partition_count(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    num_partitions = math.ceil(
        estimate_input_bytes(df)
        / int(conf.get(MAX_PARTITION_BYTES_SETTING, str(DEFAULT_MAX_PARTITION_BYTES)))
    )
    return max(num_partitions, int(conf.get("spark.sql.shuffle.partitions")))
