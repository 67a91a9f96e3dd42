"""Joins and filters by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a potentially skewed `df` to a `lookup_df` with few rows per key.

    The result equals `df.join(lookup_df, on, how)`, and Spark still broadcasts `lookup_df` if it is small
    enough. The difference matters for shuffle joins. Adaptive query execution (AQE) splits a skewed partition
    only if both inputs come directly from a shuffle and nothing downstream relies on the join's partitioning,
    which rules out the common case of a table just grouped by the join key. A null-safe join partitions by
    derived expressions instead of the key columns themselves, so both conditions always hold.

    Null keys never match unless `match_nulls` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        for key in keys:
            lookup_df = lookup_df.filter(F.col(key).isNotNull())
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def attach_counts(
    df: DataFrame, other_df: DataFrame, on: str | Sequence[str], count_col: str
) -> DataFrame:
    """Add `count_col` with the number of rows in `other_df` that match each row's key, or 0 if none do."""
    keys = [on] if isinstance(on, str) else list(on)
    counts = other_df.groupBy(*keys).agg(F.count("*").alias(count_col))
    return lookup(df, counts, keys).fillna(0, [count_col])


def filter_by_values(df: DataFrame, **filters: object) -> DataFrame:
    """Keep the rows whose columns equal the given values. Filters set to None are ignored."""
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df
