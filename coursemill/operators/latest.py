"""Deduplicate to the greatest or latest row per key.

Both operators use aggregations rather than windows, so each task reduces its rows before the shuffle and
a hot key costs no more than any other. They also support streaming in update mode.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of streaming rows a task buffers before aggregating them.
MAX_COLLECTED_ROWS = 2_000_000


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest tuple of `order_by` columns per key. Nulls sort lowest; strings compare by code point."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("winner"))
        .select(*keys, "winner.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return each key's `value_cols` at its latest `time_col`, breaking ties by the greatest values."""
    # Comparing structs requires a sort. Values rarely change, so a hash aggregation first leaves little to sort.
    if df.isStreaming:
        df = _preaggregate_latest(df, [*keys, *value_cols], time_col)
    else:
        df = df.groupBy(*keys, *value_cols).agg(F.max(time_col).alias(time_col))
    return greatest_per_key(df, keys, [time_col, *value_cols]).drop(time_col)


def _preaggregate_latest(
    stream: DataFrame, columns: list[str], time_col: str
) -> DataFrame:
    """Deduplicate on `columns` within each task, keeping the latest `time_col`. Best effort, as memory is bounded.

    This replaces the first aggregation, because Spark cannot chain two aggregations in update mode.
    """

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = (
            pa.Table.from_batches(batches)
            .group_by(columns, use_threads=False)
            .aggregate([(time_col, "max")])
        )
        return (
            table.select([*columns, f"{time_col}_max"])
            .rename_columns([*columns, time_col])
            .to_batches(10_000)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(batch)
            row_count += len(batch)
            if row_count >= MAX_COLLECTED_ROWS:
                buffer = aggregate_batches(buffer)
                row_count = sum(map(len, buffer))
                if 2 * row_count > MAX_COLLECTED_ROWS:
                    yield from buffer
                    buffer, row_count = [], 0
        if buffer:
            yield from aggregate_batches(buffer)

    projected_df = stream.select(*columns, time_col)
    return projected_df.mapInArrow(aggregate_partition, projected_df.schema)
