"""Exact quantiles from value counts.

Counting each distinct value first uses a hash aggregation that shrinks skewed groups before the shuffle, and the
subsequent window sort can spill to disk. Spark's `percentile` would hold each group's values in memory instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the `frequency`, cumulative count (`at_or_below`) and `group_size` per group and distinct value."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    cumulative_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("frequency"))
    return counts.withColumns(
        {
            "at_or_below": F.sum("frequency").over(cumulative_frame),
            "group_size": F.sum("frequency").over(full_frame),
        }
    )


def quantile(value_col: str, probability: float) -> Column:
    """Aggregate `value_counts` to the linearly interpolated value at zero-based position (n - 1) * probability."""
    position = (F.col("group_size") - 1) * probability
    lower = F.min(F.when(F.col("at_or_below") > F.floor(position), F.col(value_col)))
    upper = F.min(F.when(F.col("at_or_below") > F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * (F.max(position) % 1)
