"""Versioned, merge-on-read Parquet tables that can be updated safely without overwriting data.

Parquet has no MERGE, and an overwrite that fails partway destroys the only valid copy. Every write therefore goes to
a new directory, and reads apply subsequent change sets to the latest snapshot. Concurrent writers are not supported.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from coursemill.operators.joins import lookup
from coursemill.operators.latest import greatest_per_key
from coursemill.operators.merge import find_new_rows
from coursemill.operators.unions import create_empty_df
from coursemill.sources import files
from coursemill.sources.layouts import Layout
from coursemill.sources.versions import CHANGES, FOLDED, SNAPSHOT, Version, VersionLog

logger = logging.getLogger(__name__)

REMOVED = "removed"
_VERSION = "_version"
_METADATA_FIELDS = (
    StructField(_VERSION, LongType()),
    StructField(REMOVED, BooleanType()),
)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at `path` that starts from `initial`, or empty if none is given.

    Changes are upserted by `key`, or delete the row if the optional `removed` column is true. In an `additive`
    table they are added to the existing values instead, and rows whose values are all zero are dropped. Without a
    key, changes are appended. A key that `layout` uses for bucketing must not contain nulls.

    During compaction, rows pass through `compact`, which may merge or drop those the owning job no longer needs.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    initial: DataFrame | None = None
    additive: bool = False
    layout: Layout = Layout()
    max_change_sets: int | None = 16
    compact: Callable[[DataFrame], DataFrame] = lambda df: df

    @property
    def versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    def read(
        self, matching: DataFrame | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current table, or its state just prior to the change set tagged `before`.

        If `matching` is given, it holds a subset of the key columns, and only matching rows are read and merged.
        """
        active = self.versions.current(before)
        hashes = None
        # The smallest tables have two buckets, and pruning one of them is not worth an extra Spark job.
        if matching is not None and any(
            version.buckets and version.buckets.count > 2 for version in active
        ):
            hashes = self.layout.bucket_hashes(matching, self.schema)
        snapshot = active.pop() if active and active[-1].kind == SNAPSHOT else None
        dfs = [
            self._whole(snapshot, hashes),
            *([self._changes_in(active, hashes)] if active else []),
        ]
        if matching is not None:
            pushdown_filter = (
                self.layout.may_match(matching) if snapshot or active else F.lit(True)
            )
            dfs = [
                lookup(
                    df.filter(pushdown_filter),
                    matching,
                    matching.columns,
                    "left_semi",
                    True,
                )
                for df in dfs
            ]
        if not active:
            return dfs[0]
        base, changes = dfs
        if self.additive or not self.key:
            return self._settled(base.union(changes))
        if matching is None and self._is_bucketed_by_key(snapshot):
            unchanged = base.join(
                snapshot.buckets.align(changes), list(self.key), "left_anti"
            ).select(*self.schema.names)
            return unchanged.unionByName(self._surviving(changes))
        return find_new_rows(changes, base, self.key).unionByName(
            self._surviving(changes)
        )

    def meet(
        self, df: DataFrame, join_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute `join_fn(self.read(), df)` for a join on the table key, without shuffling a bucketed snapshot."""
        *newer_versions, oldest = self.versions.current() or [None]
        if not self._is_bucketed_by_key(oldest):
            return join_fn(self.read(), df)
        base = self._whole(oldest)
        df = oldest.buckets.align(df)
        join_keys = list(self.key)
        if not newer_versions:
            return join_fn(base, df)
        # A union of the snapshot and the changes would lose the bucketing, so join each to its own subset of `df`.
        changes = oldest.buckets.align(self._changes_in(newer_versions))
        base_result = join_fn(
            base.join(changes, join_keys, "left_anti"),
            df.join(changes, join_keys, "left_anti"),
        )
        return base_result.unionByName(
            join_fn(self._surviving(changes), df.join(changes, join_keys, "left_semi"))
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df` as a new snapshot and return the written rows, including columns not in the table schema."""
        return self.scan([self._write(df, SNAPSHOT)], df.schema)

    def store_initial(self) -> None:
        """Write `initial` if the table has not been written yet, so that changes apply to a fixed base."""
        if self.initial is not None and not self.is_written():
            self.replace(self.read())

    def apply(self, changes: DataFrame, tag: str) -> DataFrame:
        """Write `changes` idempotently (at most once per `tag`) and return the change set stored under that tag."""
        version = self.versions.tagged(tag) or self._write(changes, CHANGES, tag)
        active = self.versions.current() if self.max_change_sets else []
        if active and sum(v.kind != SNAPSHOT for v in active) >= self.max_change_sets:
            self._fold(active)
        return self.scan([version], changes.schema)

    def is_written(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions.current())

    def stored_rows(self) -> int:
        """Count the rows that a full `read` scans, including superseded ones."""
        active = self.versions.current()
        return (self.scan(active, self.schema) if active else self._whole(None)).count()

    def has(self, tag: str) -> bool:
        """Return whether a change set was committed under `tag`."""
        return self.versions.tagged(tag) is not None

    def changes(self, tag: str) -> DataFrame:
        """Read the change set committed under `tag`."""
        return self.scan([self.versions.tagged(tag)], self.schema)

    def last_tag(self, prefix: str = "") -> str | None:
        """Return the latest tag that starts with `prefix`, if any."""
        return next(
            (version.tag for version in self.versions.change_sets(prefix)), None
        )

    def snapshot_path(self) -> str | None:
        """Return the path of the latest snapshot, for tools that read plain Parquet."""
        return next(
            (
                version.folder
                for version in self.versions.current()
                if version.kind == SNAPSHOT
            ),
            None,
        )

    def scan(
        self,
        versions: Sequence[Version],
        schema: StructType,
        hashes: list[int] | None = None,
    ) -> DataFrame:
        """Read `versions` without merging them. `hashes` from `Layout.bucket_hashes` may be used to prune buckets."""
        bucketed = [
            version
            for version in versions
            if version.buckets and version.buckets.count > 1
        ]
        dfs = []
        for version in bucketed:
            matches_layout = version.buckets.columns == tuple(self.layout.bucket_by)
            dfs.append(
                version.buckets.read(
                    self.spark,
                    version.folder,
                    schema,
                    hashes if matches_layout else None,
                )
            )
        unbucketed_paths = [
            version.folder for version in versions if version not in bucketed
        ]
        # Spark 4.1 wrongly treats a union of only bucketed scans as bucketed. An empty unbucketed scan prevents this.
        if unbucketed_paths or versions[0].kind != SNAPSHOT:
            dfs.append(
                self.spark.read.schema(schema).parquet(
                    *unbucketed_paths, recursiveFileLookup=True
                )
            )
        return reduce(DataFrame.union, dfs)

    def _fold(self, active: list[Version]) -> None:
        """Compact the latest versions, stopping before one that is more than twice their combined size.

        This prevents small changes from triggering a rewrite of a large table.
        """
        sizes = [files.size(self.spark, version.folder) for version in active]
        num_to_compact = next(
            (i for i in range(2, len(sizes)) if sizes[i] > 2 * sum(sizes[:i])),
            len(sizes),
        )
        if num_to_compact == len(active):
            self.replace(self.compact(self.read()))
        else:
            compacted = self.compact(
                self._settled(self._changes_in(active[:num_to_compact]))
            )
            self._write(compacted, FOLDED, str(active[num_to_compact - 1].since))

    def _whole(
        self, snapshot: Version | None, hashes: list[int] | None = None
    ) -> DataFrame:
        if snapshot:
            return self.scan([snapshot], self.schema, hashes)
        return (
            create_empty_df(self.spark, self.schema)
            if self.initial is None
            else self.initial.select(*self.schema.names)
        )

    def _changes_in(
        self, versions: list[Version], hashes: list[int] | None = None
    ) -> DataFrame:
        is_upsert = self.key and not self.additive
        return self.scan(
            versions,
            StructType([*self.schema, *_METADATA_FIELDS]) if is_upsert else self.schema,
            hashes,
        )

    def _settled(self, changes: DataFrame) -> DataFrame:
        """Reduce `changes` to at most one row per key: the sum for additive tables, otherwise the latest change."""
        value_cols = [name for name in self.schema.names if name not in self.key]
        if self.additive:
            sums = (
                changes.groupBy(*self.key).sum(*value_cols).toDF(*self.key, *value_cols)
            )
            return sums.filter(
                " OR ".join(f"{name} <> 0" for name in value_cols)
            ).selectExpr(*self.schema.names)
        return (
            greatest_per_key(changes, self.key, [_VERSION, REMOVED, *value_cols])
            if self.key
            else changes
        )

    def _surviving(self, changes: DataFrame) -> DataFrame:
        return (
            self._settled(changes)
            .filter(~F.col(REMOVED).eqNullSafe(True))
            .drop(_VERSION, REMOVED)
        )

    def _is_bucketed_by_key(self, version: Version | None) -> bool:
        buckets = version and version.kind == SNAPSHOT and version.buckets
        return bool(buckets) and buckets.columns == tuple(self.key)

    def _write(self, df: DataFrame, kind: str, tag: str = "") -> Version:
        version = self.versions.new(
            kind, tag, self.layout.buckets(df, self.key if kind == SNAPSHOT else ())
        )
        versioned = (
            df.withColumn(_VERSION, F.lit(version.number).cast("long"))
            if kind == CHANGES
            else df
        )
        self.layout.write(versioned, version.folder, version.buckets)
        logger.info("wrote %s", version.folder)
        return version
