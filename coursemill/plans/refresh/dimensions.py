"""The course, activity, class and enrollment dimensions, which the platform exports only as access log columns.

Log rows are included regardless of visit duration.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.latest import latest_per_key
from coursemill.operators.merge import UNCHANGED
from coursemill.operators.unions import union_with_label
from coursemill.schemas import KEYS, TABLES
from coursemill.session import run_concurrently
from coursemill.sources.scratch import materialize
from coursemill.sources.tables import DataLocation, find_table, read_table
from coursemill.sources.warehouse import (
    MergeResult,
    Warehouse,
    preview_upsert,
    store_changes,
)

# Placeholders that the platform's pages log when a name is missing.
COURSE_PLACEHOLDER = "undefined"
ACTIVITY_PLACEHOLDER = "[object Object]"

_NAME_COLUMNS = {
    "courses": "course_name",
    "activities": "activity_name",
    "classes": "class_name",
}
_UNION_COLUMNS = (
    "table_name",
    "course_id",
    "class_id",
    "activity_id",
    "user_id",
    "name",
    "activity_type",
)

# Per dimension: the filter for valid log rows, and the source columns for a record's key and attributes.
_VALID_ROW_FILTERS = {
    "courses": f"course_name IS DISTINCT FROM '{COURSE_PLACEHOLDER}'",
    "activities": f"activity_name IS DISTINCT FROM '{ACTIVITY_PLACEHOLDER}'",
    "classes": "class_id IS NOT NULL",
    "enrollment": "class_id IS NOT NULL",
}
SIGHTING_KEY = ("table_name", "first_id", "second_id")
_SIGHTED_VALUES = ("course_id", "name", "activity_type")
_SOURCE_COLUMNS = {
    "courses": ("course_id", None, None, "course_name", None),
    "activities": ("course_id", "activity_id", None, "activity_name", "activity_type"),
    "classes": ("class_id", None, "course_id", "class_name", None),
    "enrollment": ("class_id", "user_id", None, None, None),
}

Dimensions = Mapping[str, DataFrame]


def derive_dimension(log: DataFrame, name: str) -> DataFrame:
    """Derive one dimension table from the log alone.

    Each key takes the values of its latest row, which may be null. Keys that appear only with a placeholder are omitted.
    """
    valid_df = log.filter(_VALID_ROW_FILTERS[name])
    value_columns = TABLES[name].names[len(KEYS[name]) :]
    return (
        latest_per_key(valid_df, KEYS[name], "entered_ms", value_columns)
        if value_columns
        else valid_df.select(*KEYS[name]).distinct()
    )


def get_latest_dimension_records(log: DataFrame) -> DataFrame:
    """Return the latest record per key for all four dimensions in a single scan of the log, which may be a stream."""
    stack_args = [
        ", ".join(
            [
                _VALID_ROW_FILTERS[name],
                f"'{name}'",
                *[column or "NULL" for column in columns],
            ]
        )
        for name, columns in _SOURCE_COLUMNS.items()
    ]
    stack_expr = F.expr(f"stack(4, {', '.join(stack_args)})").alias(
        "is_telling", *SIGHTING_KEY, *_SIGHTED_VALUES
    )
    records = log.select("entered_ms", stack_expr).filter("is_telling")
    return latest_per_key(records, SIGHTING_KEY, "entered_ms", _SIGHTED_VALUES)


def split_dimension_records(records: DataFrame) -> Dimensions:
    """Split the output of `get_latest_dimension_records` into the four dimension tables."""

    def extract_dimension(name: str) -> DataFrame:
        column_pairs = zip([*SIGHTING_KEY[1:], *_SIGHTED_VALUES], _SOURCE_COLUMNS[name])
        columns = [
            F.col(source).alias(target) for source, target in column_pairs if target
        ]
        return records.filter(F.col("table_name") == name).select(*columns)

    return {name: extract_dimension(name) for name in _SOURCE_COLUMNS}


def find_or_derive(
    spark: SparkSession, data: DataLocation, name: str
) -> DataFrame | None:
    """Look up a table with `find_table`, deriving it from the log if it is a dimension that is not yet stored."""
    df = find_table(spark, data, name)
    return (
        derive_dimension(read_table(spark, data, "access_log"), name)
        if df is None and name in _VALID_ROW_FILTERS
        else df
    )


def read_dimensions(spark: SparkSession, data: DataLocation, *names: str) -> Dimensions:
    """Read the named dimension tables, deriving any that are not stored."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, [partial(find_or_derive, spark, data, name) for name in names]
            ),
        )
    )


def merge_dimensions(log: DataFrame, warehouse: Warehouse) -> Dimensions:
    """Preview the result of upserting the log into the four dimension tables, without modifying them.

    Each row includes its merge `action` and, for tables with a name column, the previous name.
    """

    def preview_merge(name: str, updates: DataFrame) -> DataFrame:
        return preview_upsert(
            warehouse.table(name),
            updates,
            [_NAME_COLUMNS[name]] if name in _NAME_COLUMNS else [],
        )

    records = materialize(get_latest_dimension_records(log), "sightings")
    return {
        name: preview_merge(name, updates)
        for name, updates in split_dimension_records(records).items()
    }


def refresh_dimensions(log: DataFrame, warehouse: Warehouse) -> dict[str, MergeResult]:
    """Write the changes computed by `merge_dimensions` to each dimension table."""
    merged = merge_dimensions(log, warehouse)
    write_tasks = [
        partial(store_changes, warehouse.table(name), df) for name, df in merged.items()
    ]
    return dict(zip(merged, run_concurrently(warehouse.spark, write_tasks)))


def union_dimensions(
    dimensions: Dimensions, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union the four dimension tables, labeled by `table_name`. Missing columns are filled with nulls."""
    column_renames = {column: "name" for column in _NAME_COLUMNS.values()}
    column_renames.update(
        {f"previous_{column}": "old_name" for column in _NAME_COLUMNS.values()}
    )
    renamed_dfs = {
        name: df.withColumnsRenamed(column_renames) for name, df in dimensions.items()
    }
    return union_with_label(renamed_dfs, "table_name").select(
        *_UNION_COLUMNS, *extra_columns
    )


def refresh_and_list_changes(log: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Refresh the dimension tables and return the inserted and updated rows with their previous names."""
    refreshed = {
        name: result.rows for name, result in refresh_dimensions(log, warehouse).items()
    }
    return union_dimensions(refreshed, ["old_name", "action"]).filter(
        F.col("action") != UNCHANGED
    )
