"""The warehouse of stored tables maintained by the refresh, form and streaming jobs."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill import schemas
from coursemill.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    insert_missing,
    upsert,
)
from coursemill.sources import files
from coursemill.sources.layouts import Layout
from coursemill.sources.stored import StoredTable


def _no_initial_rows(name: str) -> None:
    return None


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`. Before its first write, a table reads from `starting_rows`, if available."""

    spark: SparkSession
    root: str
    starting_rows: Callable[[str], DataFrame | None] = _no_initial_rows

    def table(self, name: str) -> StoredTable:
        """Return a table declared in `schemas`, bucketed by its full key to avoid skew."""
        path = f"{self.root}/{name}"
        key = schemas.KEYS.get(name, ())
        layout = Layout(
            bucket_by=key,
            index_by=[column for column in schemas.CLASS_USER_KEY if column in key],
        )
        return StoredTable(
            self.spark,
            path,
            schemas.TABLES[name],
            key,
            self.starting_rows(name),
            layout=layout,
        )

    def own_table(
        self, name: str, schema: StructType, key: Sequence[str] = (), **options: object
    ) -> StoredTable:
        """Return a job-specific table with the given schema and key. `options` are passed to `StoredTable`."""
        return StoredTable(self.spark, f"{self.root}/{name}", schema, key, **options)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()


class MergeResult(NamedTuple):
    """The result of a merge: all table `rows` with their `action`, plus insert and update counts."""

    rows: DataFrame
    inserted: int
    updated: int


def preview_upsert(
    table: StoredTable, source_df: DataFrame, keep_previous: Sequence[str] = ()
) -> DataFrame:
    """Return the result of upserting `source_df` into `table`, without writing it.

    The source is shuffled to match the table's bucketing.
    """
    merge = (
        partial(upsert, keep_previous=keep_previous)
        if len(source_df.columns) > len(table.key)
        else insert_missing
    )
    return table.meet(source_df, partial(merge, keys=table.key))


def store_changes(
    table: StoredTable, merged: DataFrame, is_changed: Column | None = None
) -> MergeResult:
    """Persist a merge result to `table` in a single write: a full snapshot the first time, then only changed rows.

    By default, changed rows are identified by their `action`. Columns not in the table schema are dropped.
    """
    action = F.col("action")
    observation = Observation()
    tag = f"merge{uuid.uuid4().hex}"

    def observe_counts(df: DataFrame) -> DataFrame:
        counts = [
            F.count_if(action == name).alias(name) for name in (INSERTED, UPDATED)
        ]
        return df.observe(observation, *counts).select(*table.schema.names)

    if not table.is_written():
        written = table.replace(observe_counts(merged))
    else:
        written = table.apply(
            observe_counts(
                merged.filter(action != UNCHANGED if is_changed is None else is_changed)
            ),
            tag,
        )
    # Spark prunes empty relations from the plan, along with their observed metrics.
    if not written.isEmpty():
        return MergeResult(merged, **observation.get)
    if empty_version := table.versions.tagged(tag):
        files.remove(table.spark, empty_version.folder)
    return MergeResult(merged, 0, 0)
