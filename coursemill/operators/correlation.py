"""Rank correlation within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.sources.scratch import materialize

# Correlations this close to 0 are treated as floating-point error.
_EPSILON = 1e-9


def rank_correlation(
    df: DataFrame, keys: Sequence[str], x_col: str, y_col: str
) -> DataFrame:
    """Compute each group's `size` and the Spearman `correlation` of two non-null columns.

    The correlation is null if either column is constant. Ties get their average rank. Only a group's distinct
    values are sorted, not its rows.
    """
    pair_counts = materialize(
        df.groupBy(*keys, x_col, y_col).agg(F.count("*").alias("size")), "value-pairs"
    )
    size = F.col("size")
    window = Window.partitionBy(*keys)
    ranked = pair_counts
    for name in (x_col, y_col):
        # Centring and doubling the rank makes it an integer without changing the correlation.
        centred_rank = (
            2 * F.sum(size).over(window.orderBy(name)) - size - F.sum(size).over(window)
        )
        value_counts = pair_counts.groupBy(*keys, name).agg(F.sum(size).alias("size"))
        ranks = value_counts.select(
            *keys, name, centred_rank.cast("double").alias(f"{name}_place")
        )
        ranked = lookup(ranked, ranks, [*keys, name], "inner", match_nulls=True)

    x = F.col(f"{x_col}_place")
    y = F.col(f"{y_col}_place")
    ratio = F.try_divide(
        F.sum(size * x * y), F.sqrt(F.sum(size * x * x) * F.sum(size * y * y))
    )
    correlation = F.when(F.abs(ratio) <= _EPSILON, 0.0).otherwise(ratio)
    return ranked.groupBy(*keys).agg(
        F.sum(size).alias("size"), correlation.alias("correlation")
    )
