"""Filter the access log to a date range."""

import uuid
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.times import DAY_MS, date_to_epoch_ms, local_date
from coursemill.sources import files
from coursemill.sources.stored_log import ENTERED_DATE


def filter_date_range(log: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Keep rows entered between midnight UTC of `start` (inclusive) and `end` (exclusive), and add `entered_date`.

    If either bound is None, no filter is applied. A malformed date raises ValueError.
    """
    entered_ms = F.col("entered_ms")
    return log.filter(_is_in_range(entered_ms, start, end)).withColumn(
        ENTERED_DATE, local_date(entered_ms, "UTC")
    )


def date_partition_filter(start: str | None, end: str | None) -> Column:
    """Return a partition pruning predicate for the date range. Spark cannot infer it from the timestamp filter."""
    return _is_in_range(F.unix_date(ENTERED_DATE).cast("long") * DAY_MS, start, end)


def _is_in_range(epoch_ms: Column, start: str | None, end: str | None) -> Column:
    bounds = [
        date_to_epoch_ms(date_str) for date_str in (start, end) if date_str is not None
    ]
    return (
        (epoch_ms >= bounds[0]) & (epoch_ms < bounds[1])
        if len(bounds) == 2
        else F.lit(True)
    )


def write_export(df: DataFrame, export_dir: str) -> DataFrame:
    """Write `df` to `export_dir` as plain Parquet and return the written data.

    An existing export is replaced only after the new one is complete, using two directory renames regardless of their
    contents. It is kept as a backup in a sibling directory, whose leading underscore makes readers skip it.
    """
    spark = df.sparkSession
    existing_names = files.list_names(df.sparkSession, export_dir)
    if unexpected_names := [
        name
        for name in existing_names
        if name[0] not in "_." and not fnmatch(name, "part-*.parquet")
    ]:
        raise FileExistsError(
            f"{export_dir} holds {unexpected_names[0]}, which is no part of an export"
        )
    if existing_names:
        parent, _, name = files.qualify_path(spark, export_dir).rpartition("/")
        staging_dir, backup_dir = (
            f"{parent}/_{name}-{suffix}-{uuid.uuid4().hex}"
            for suffix in ("staging", "before")
        )
        df.write.parquet(staging_dir)
        files.rename(spark, export_dir, backup_dir)
        files.rename(spark, staging_dir, export_dir)
    else:
        df.write.parquet(export_dir, mode="append")
    return spark.read.schema(df.schema).parquet(export_dir)
