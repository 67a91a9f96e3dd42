"""Helpers for labelled unions and for creating empty or small literal DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union `tables` by column name, prepending the source table's name as `label_col`. Missing columns are null."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with `schema` that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding the Python workers that `createDataFrame` would start."""
    rows = [F.struct(*map(F.lit, record)).cast(schema) for record in records]
    return (
        spark.range(0, 1, 1, 1).select(F.inline(F.array(*rows)))
        if rows
        else create_empty_df(spark, schema)
    )
