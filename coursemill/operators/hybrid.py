"""A hybrid broadcast/shuffle join for rows that are repeatedly joined to a small, changing table.

`lookup` relies on adaptive query execution to handle skew, at the cost of shuffling both sides in every join. This
module detects hot keys once and joins their rows by broadcast, without a shuffle. All other rows are joined directly
on the key columns, so any existing partitioning is reused and preserved.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.operators.skew import get_max_group_rows, repartition_by_keys
from coursemill.sources.buckets import BucketSpec, choose_bucket_spec
from coursemill.sources.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class SplitRows:
    """A DataFrame split into `hot` rows, whose key is in `hot_keys`, and the remaining `ordinary` rows."""

    keys: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None
    hot_keys: DataFrame | None = None
    buckets: BucketSpec | None = None

    def stored(self) -> "SplitRows":
        """Materialize ordinary rows bucketed by key and hot rows evenly partitioned, so later joins shuffle neither."""
        spark = self.ordinary.sparkSession
        bucket_spec = choose_bucket_spec(self.ordinary, self.keys, at_least=2)
        path = new_scratch_path(spark, "rows-by-key")
        bucket_spec.write(self.ordinary, path, self.keys, {})
        hot_df = (
            None
            if self.hot is None
            else materialize(repartition_by_keys(self.hot), "hot-rows")
        )
        return replace(
            self,
            ordinary=bucket_spec.read(spark, path, self.ordinary.schema),
            hot=hot_df,
            buckets=bucket_spec,
        )

    def lookup(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Inner or left join to `table`, equivalent to `rows.join(table, keys, how)`. `table` must have unique keys."""
        keys = list(self.keys)
        joined_df = self.ordinary.join(
            self.buckets.align(table.dropna(subset=keys)) if self.buckets else table,
            keys,
            how,
        )
        if self.hot is None:
            return joined_df
        hot_lookup_df = table.join(F.broadcast(self.hot_keys), keys, "left_semi")
        return joined_df.unionByName(
            self.hot.join(F.broadcast(hot_lookup_df), keys, how)
        )


@dataclass(frozen=True)
class HotKeys:
    """Values of the `keys` columns with too many rows for a single task. `values` is None if there are no hot keys."""

    keys: Sequence[str]
    values: DataFrame | None

    def split(self, rows: DataFrame) -> SplitRows:
        """Split any DataFrame with the key columns into ordinary and hot rows. It is computed twice if hot keys exist."""
        if self.values is None:
            return SplitRows(self.keys, rows)
        split_dfs = [
            lookup(rows, F.broadcast(self.values), self.keys, how, True)
            for how in ("left_anti", "left_semi")
        ]
        return SplitRows(self.keys, *split_dfs, self.values)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find keys whose row count exceeds both `get_max_group_rows` and 1 / `MAX_HOT_KEYS` of all rows.

    The second threshold guarantees fewer than `MAX_HOT_KEYS` hot keys.
    """
    observation = Observation()
    row_count = F.col("_rows")
    key_counts_df = (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .observe(observation, F.sum(row_count).alias("rows"))
    )
    candidates_df = key_counts_df.filter(
        row_count > get_max_group_rows(rows.sparkSession)
    )
    candidates_df, metrics = materialize_and_measure(
        candidates_df, "hot-keys", largest=F.zeroifnull(F.max(row_count))
    )
    threshold = (observation.get["rows"] or 0) // MAX_HOT_KEYS
    return HotKeys(
        keys,
        (
            candidates_df.filter(row_count > threshold).select(*keys)
            if metrics["largest"] > threshold
            else None
        ),
    )
