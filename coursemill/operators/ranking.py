"""Row numbering and top-N selection within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.operators.skew import apply_by_group_size
from coursemill.sources.scratch import materialize

Order = Sequence[Column | str]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add the one-based row number within each group (`place`) and the `group_size`. `order_by` must have no ties."""

    def number_with_window(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return subset_df.withColumns(
            {
                "place": F.row_number().over(window).cast("long"),
                "group_size": F.count("*").over(full_frame),
            }
        )

    return apply_by_group_size(
        df,
        keys,
        number_with_window,
        lambda subset_df: number_rows_by_range(subset_df, keys, order_by),
        sized_by,
    )


def number_rows_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Number rows like `number_rows`, for data known to have a few large groups.

    Range-partition and sort, number each partition independently, then offset by the group's row count in
    preceding partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    numbered_df = sorted_df.withColumns(
        {"_slice": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
    # Range bounds are sampled, so materialize to give both reads below the same partitioning.
    numbered_df = materialize(numbered_df, "sorted-slices")

    partition_stats = numbered_df.groupBy(*keys, "_slice").agg(
        F.min("_serial").alias("first"), F.count("*").alias("rows")
    )
    group_window = Window.partitionBy(*keys)
    preceding_rows = F.sum("rows").over(group_window.orderBy("_slice")) - F.col("rows")
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (preceding_rows - F.col("first") + 1).alias("_offset"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    return (
        lookup(numbered_df, offsets, [*keys, "_slice"], "inner", match_nulls=True)
        .withColumn("place", F.col("_serial") + F.col("_offset"))
        .drop("_slice", "_serial", "_offset")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    salt_by: str,
    salts: int = 1024,
) -> DataFrame:
    """Return the top `limit` rows per group, with their rank (`place`) and the full `group_size`, in one pass.

    Each group is salted into `salts` buckets by a hash of `salt_by`. Only each bucket's top rows enter the
    final ranking.
    """
    salted_window = Window.partitionBy(
        *keys, F.pmod(F.xxhash64(salt_by), F.lit(salts))
    ).orderBy(*order_by)
    salted_frame = salted_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = df.withColumns(
        {
            "place": F.row_number().over(salted_window),
            "group_size": F.count("*").over(salted_frame),
        }
    )

    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_size_if_first = F.when(F.col("place") == 1, F.col("group_size"))
    return (
        ranked_df.filter(F.col("place") <= limit)
        .withColumns(
            {
                "group_size": F.sum(bucket_size_if_first).over(group_frame),
                "place": F.row_number().over(group_window),
            }
        )
        .filter(F.col("place") <= limit)
    )
