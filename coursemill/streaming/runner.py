"""Write a stream to stored tables, exactly once per micro-batch.

Spark cannot chain two aggregations in update mode. A job that needs two stores the finer-grained one with
`apply_stream_to_table`, and propagates each batch's changes to the coarser one with `recompute_groups` or
`update_counts_incrementally`.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.skew import sized_for, compute_task_count
from coursemill.session import temporary_settings
from coursemill.sources import files
from coursemill.sources.scratch import scratch_scope
from coursemill.sources.stored import StoredTable

Transform = Callable[[DataFrame], DataFrame]

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class MicroBatch:
    """The `changes` that one micro-batch made to `table`."""

    number: int
    tag: str
    table: StoredTable
    changes: DataFrame


def apply_stream_to_table(
    stream: DataFrame,
    table: StoredTable,
    prepare: Transform | None = None,
    then: Callable[[MicroBatch], None] | None = None,
) -> None:
    """Transform each available micro-batch of `stream` with `prepare`, apply it to `table`, and call `then`.

    Spark replays interrupted batches. Tables ignore changes whose tag is already committed, so replays are
    idempotent as long as `then` also writes under the batch's tag. The checkpoint is stored in the table's folder,
    because the tags are only valid together with it. Intermediate results are cleaned up after each batch.
    """

    @scratch_scope(table.spark)
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch{batch_id}"
        if table.has(tag):
            # Force evaluation: aggregation state only advances if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        # Spark disables AQE for stateful streams. Restore the setting for the steps after the stateful operator.
        with temporary_settings(
            batch_df.sparkSession, {_AQE_SETTING: table.spark.conf.get(_AQE_SETTING)}
        ):
            changes = table.apply(prepare(batch_df) if prepare else batch_df, tag)
        if then:
            then(MicroBatch(batch_id, tag, table, changes))

    checkpoint = f"{table.path}/_checkpoint"
    if table.last_tag() and not files.exists(table.spark, checkpoint):
        raise FileNotFoundError(
            f"{checkpoint} is gone, so new batches could not be told from stored ones"
        )
    table.store_initial()
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    query = writer.trigger(availableNow=True).foreachBatch(process_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def tune_for_batch(
    batch_df: DataFrame, *tables: StoredTable
) -> AbstractContextManager[None]:
    """Return a context manager for joining `batch_df` with `tables` that keeps task size independent of input size.

    A batch that fits in one task filters the tables during the scan, so their row counts are not needed.
    """
    spark = batch_df.sparkSession
    row_count = batch_df.count()
    if compute_task_count(spark, row_count) > 1:
        row_count += max(table.stored_rows() for table in tables)
    return sized_for(spark, row_count)


def recompute_groups(
    batch: MicroBatch, totals: StoredTable, aggregate: Transform
) -> None:
    """Recompute the rows of `totals` affected by a batch, applying `aggregate` to all stored rows for their keys."""
    affected_keys = batch.changes.select(*totals.key).distinct()
    with tune_for_batch(batch.changes, batch.table):
        totals.apply(aggregate(batch.table.read(matching=affected_keys)), batch.tag)


def update_counts_incrementally(
    batch: MicroBatch, counts: StoredTable, aggregate: Transform
) -> None:
    """Update the additive table `counts` by subtracting the rows a batch replaced and adding its new rows."""
    negated = {
        name: -F.col(name) for name in counts.schema.names if name not in counts.key
    }
    with tune_for_batch(batch.changes, batch.table):
        replaced = batch.table.read(
            matching=batch.changes.select(*batch.table.key), before=batch.tag
        )
        counts.apply(
            aggregate(batch.changes).unionByName(
                aggregate(replaced).withColumns(negated)
            ),
            batch.tag,
        )
