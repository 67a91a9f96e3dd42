"""Read Parquet files with an explicit schema, failing if any file is missing a column.

Spark would fill a missing column with nulls, which a merge would then persist. Sentinel defaults are used instead
so that missing columns can be detected.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from coursemill.sources.cells import SOURCE_FILE

# These values never occur in the data and fall outside every file's min/max statistics.
_MISSING_COLUMN_SENTINELS = {
    LongType(): "-9223372036854770001L",
    StringType(): "'\U0010ffff absent'",
    TimestampNTZType(): "TIMESTAMP_NTZ '0001-02-03 04:05:06'",
}


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_filters: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Read the `schema` columns of a Parquet table, eagerly raising ValueError if any file is missing one.

    `partition_filters` maps column names to predicates. Those on the table's partition columns prune the files read.
    """

    def scan(read_schema: StructType) -> DataFrame:
        df = spark.read.schema(read_schema).parquet(path)
        filters = [
            predicate
            for name, predicate in (partition_filters or {}).items()
            if name in df.columns
        ]
        return reduce(DataFrame.where, filters, df)

    table_df = scan(schema)
    if len(table_df.inputFiles()) > 1:
        mismatch = _find_files_missing_columns(
            scan(_with_sentinel_defaults(schema)), schema
        ).first()
    else:
        file_columns = spark.read.parquet(path).columns
        mismatch = path, [name for name in schema.names if name not in file_columns]
    if mismatch and mismatch[1]:
        raise ValueError(f"{mismatch[0]} lacks the columns {', '.join(mismatch[1])}")
    return table_df.selectExpr(*schema.names)


def read_validated_parquet(
    reader: DataFrameReader | DataStreamReader, schema: StructType, *paths: str
) -> DataFrame:
    """Read Parquet files and add `source_file`. A job or micro-batch fails if it uses a column missing from a file."""
    source_file = F.col("_metadata.file_path")

    def require(field: StructField) -> Column:
        message = F.concat(source_file, F.lit(f" lacks the column {field.name}"))
        return (
            F.when(_is_column_missing(field), F.raise_error(message))
            .otherwise(F.col(field.name))
            .alias(field.name)
        )

    df = reader.schema(_with_sentinel_defaults(schema)).parquet(*paths)
    return df.select(*map(require, schema), source_file.alias(SOURCE_FILE))


def _find_files_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the path and missing columns of each invalid file. Valid files are skipped using only their footers."""
    missing_cols = F.array_compact(
        F.array(*[F.when(_is_column_missing(field), field.name) for field in schema])
    )
    # Spark does not push down TIMESTAMP_NTZ predicates, so they must not share a filter with the other columns.
    ts_fields = [field for field in schema if field.dataType == TimestampNTZType()]
    non_ts_filter = reduce(
        or_, [_is_column_missing(field) for field in schema if field not in ts_fields]
    )
    ts_dfs = [
        df.filter(_is_column_missing(field)).select(
            "_metadata.file_path", F.lit([field.name])
        )
        for field in ts_fields
    ]
    return reduce(
        DataFrame.union,
        ts_dfs,
        df.filter(non_ts_filter).select("_metadata.file_path", missing_cols),
    ).distinct()


def _with_sentinel_defaults(schema: StructType) -> StructType:
    defaults = [
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[field.dataType]}
        for field in schema
    ]
    return StructType(
        [
            StructField(field.name, field.dataType, True, meta)
            for field, meta in zip(schema, defaults)
        ]
    )


def _is_column_missing(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_MISSING_COLUMN_SENTINELS[field.dataType])
