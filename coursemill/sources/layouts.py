"""Physical table layouts that keep the cost of looking up a few keys independent of table size.

Lookup keys are converted to a filter that Spark pushes down. Bucket pruning skips the files of other buckets.
In the remaining files, statistics, dictionaries and Bloom filters skip row groups, and the page index skips pages.
Spark only prunes buckets on a single column, so buckets for composite keys are selected by key hash instead.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.schemas import CLASS_USER_KEY
from coursemill.sources.buckets import BucketSpec, choose_bucket_spec

# Maximum number of keys in an IN filter. The driver collects about this many rows per key column.
MAX_LISTED_KEYS = 2_000
_ROWS_PER_GROUP, _ROWS_PER_PAGE = 50_000, 2_000


@dataclass(frozen=True)
class Layout:
    """File layout in which rows are bucketed by `bucket_by`, then sorted and indexed by `index_by` in each file."""

    bucket_by: Sequence[str] = ()
    index_by: Sequence[str] = ()

    def buckets(
        self, df: DataFrame, join_keys: Sequence[str] = ()
    ) -> BucketSpec | None:
        """Choose a bucket spec. Small inputs get one bucket, unless bucketing avoids a shuffle on `join_keys`."""
        min_buckets = 2 if tuple(join_keys) == tuple(self.bucket_by) else 1
        return (
            choose_bucket_spec(df, self.bucket_by, min_buckets)
            if self.bucket_by
            else None
        )

    def write(self, df: DataFrame, path: str, buckets: BucketSpec | None) -> None:
        """Write `df` to a new directory. The `_SUCCESS` marker is written last."""
        options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        if self.index_by:
            options |= {
                "parquet.block.row.count.limit": _ROWS_PER_GROUP,
                "parquet.page.row.count.limit": _ROWS_PER_PAGE,
                f"parquet.bloom.filter.enabled#{self.index_by[-1]}": True,
                f"parquet.bloom.filter.expected.ndv#{self.index_by[-1]}": _ROWS_PER_GROUP,
            }
        if buckets:
            buckets.write(df, path, self.index_by or self.bucket_by, options)
        else:
            df.write.options(**options).parquet(path)

    def may_match(self, keys_df: DataFrame) -> Column:
        """Build a filter on the indexed integer columns that keeps a superset of the rows matching `keys_df`.

        Uses IN lists for the full key. With too many keys, falls back to a key prefix and then to a min/max range.
        """
        columns = [name for name in self.index_by if name in keys_df.columns]
        if not columns:
            return F.lit(True)
        global_stats, *prefixes_by_width = _collect_distinct_prefixes(keys_df, columns)
        if within_limit := list(
            takewhile(lambda keys: len(keys) <= MAX_LISTED_KEYS, prefixes_by_width)
        ):
            keys = within_limit[-1]
            prefix_cols = columns[: len(within_limit)]
            return F.expr(
                " AND ".join(
                    _build_in_predicate(name, {key[name] for key in keys})
                    for name in prefix_cols
                )
            )
        leading_col = F.col(columns[0])
        return (
            leading_col.between(global_stats[0].least, global_stats[0].greatest)
            | leading_col.isNull()
        )

    def bucket_hashes(self, keys_df: DataFrame, schema: StructType) -> list[int] | None:
        """Return the distinct bucket hashes of `keys_df`, after casting the keys to their types in `schema`.

        Returns None if there are too many, if `keys_df` lacks a bucket column, or if `may_match` already prunes.
        """
        is_pruned_by_filter = (
            len(self.bucket_by) == 1 and self.bucket_by[0] in self.index_by
        )
        if (
            is_pruned_by_filter
            or not self.bucket_by
            or not set(self.bucket_by) <= set(keys_df.columns)
        ):
            return None
        cast_keys = [
            F.col(name).try_cast(schema[name].dataType) for name in self.bucket_by
        ]
        hashes_df = keys_df.select(F.hash(*cast_keys))
        # Without duplicate keys, the first rows show whether the limit is exceeded, avoiding a full scan and shuffle.
        hashes = hashes_df.head(MAX_LISTED_KEYS + 1)
        if len(set(hashes)) <= MAX_LISTED_KEYS < len(hashes):
            hashes = hashes_df.distinct().head(MAX_LISTED_KEYS + 1)
        return (
            [value for (value,) in set(hashes)]
            if len(hashes) <= MAX_LISTED_KEYS
            else None
        )


# Old classes become inactive, so even a batch with many learners skips most row groups.
BY_LEARNER = Layout(bucket_by=("user_id",), index_by=CLASS_USER_KEY)


def _collect_distinct_prefixes(
    keys_df: DataFrame, columns: Sequence[str]
) -> list[list[Row]]:
    """Collect the distinct values of every prefix of `columns`, starting with the empty prefix, in a single scan.

    Each row includes the first column's minimum (`least`) and maximum (`greatest`) within its group. The first list
    that exceeds `MAX_LISTED_KEYS`, and any later ones, may be truncated.
    """
    rollup_df = keys_df.rollup(*columns).agg(
        (len(columns) - F.bit_count(F.grouping_id())).alias("width"),
        F.min(columns[0]).alias("least"),
        F.max(columns[0]).alias("greatest"),
    )
    limited_df = rollup_df.orderBy("width").limit(len(columns) * MAX_LISTED_KEYS + 2)
    prefixes_by_width = dict(
        limited_df.groupBy("width").agg(F.collect_list(F.struct("*"))).collect()
    )
    return [prefixes_by_width.get(width, []) for width in range(len(columns) + 1)]


def _build_in_predicate(column: str, values: Collection[int | None]) -> str:
    """Build a null-aware IN predicate as SQL, because `isin` would send the values to the JVM one at a time."""
    literals = ", ".join(f"{value:d}L" for value in values if value is not None)
    predicates = [f"{column} IN ({literals})"] * bool(literals) + [
        f"{column} IS NULL"
    ] * (None in values)
    return f"({' OR '.join(predicates) or 'false'})"
