"""Skew-tolerant running aggregates over each key's time-ordered events."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div
from coursemill.operators.skew import apply_by_group_size

HOUR_MS = 3_600_000

Aggregate = Callable[[str], Column]


def with_running_aggregates(
    events: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Aggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add `<measure>_before`: the measure aggregated over the key's preceding events, or null for the first event.

    The first `order_by` column must be a non-null time in epoch milliseconds. Each aggregate must support
    re-aggregating its partial results, as `sum` and `max` do. Events with the same `keys` and `order_by` values are
    aggregated into one row. Other columns are dropped.
    """

    def build_running_cols(
        partition_cols: Sequence[str], order_cols: Sequence[str], suffix: str
    ) -> dict[str, Column]:
        preceding_frame = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name + suffix: aggregate(name).over(preceding_frame)
            for name, aggregate in measures.items()
        }

    def aggregate_by(df: DataFrame, *columns: str) -> DataFrame:
        return df.groupBy(*columns).agg(
            *[aggregate(name).alias(name) for name, aggregate in measures.items()]
        )

    def apply_single_window(subset_df: DataFrame) -> DataFrame:
        return aggregate_by(subset_df, *keys, *order_by).withColumns(
            build_running_cols(keys, order_by, "_before")
        )

    def apply_hourly_windows(subset_df: DataFrame) -> DataFrame:
        # Each hour starts with a carry-over row that aggregates all earlier hours. Its null time makes it sort first.
        events_with_hour = aggregate_by(subset_df, *keys, *order_by).withColumn(
            "_hour", floor_div(F.col(order_by[0]), HOUR_MS)
        )
        carryover_df = aggregate_by(events_with_hour, *keys, "_hour").withColumns(
            build_running_cols(keys, ["_hour"], "")
        )
        return (
            events_with_hour.unionByName(carryover_df, allowMissingColumns=True)
            .withColumns(build_running_cols([*keys, "_hour"], order_by, "_before"))
            .filter(F.col(order_by[0]).isNotNull())
            .drop("_hour")
        )

    return apply_by_group_size(
        events.select(*keys, *order_by, *measures),
        keys,
        apply_single_window,
        apply_hourly_windows,
        sized_by,
        deal=True,
    )
