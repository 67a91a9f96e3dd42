"""Bucketed Parquet directories for shuffle-free joins and bucket-pruned lookups.

Spark reads bucketing metadata only from its catalog. Each directory is registered as an external table just long
enough to write or open it, so no persistent metastore is needed, and dropping the table leaves the files intact.
"""

import math
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursemill.sources import files

MIN_BUCKET_BYTES_SETTING = "spark.coursemill.minBucketBytes"
DEFAULT_MIN_BUCKET_BYTES = 16 << 20


class BucketSpec(NamedTuple):
    """Hash partitioning on `columns` into `count` buckets, matching Spark's shuffle partitioning."""

    count: int
    columns: Sequence[str]

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the buckets. Otherwise Spark may shuffle the bucketed table to match `df`."""
        return df.repartition(self.count, *self.columns)

    def write(
        self,
        df: DataFrame,
        path: str,
        sort_columns: Sequence[str],
        options: Mapping[str, object],
    ) -> None:
        """Write `df` to a new directory. Adaptive query execution splits skewed buckets across tasks and files."""
        rebalanced_df = df.hint("rebalance", self.count, *self.columns)
        if self.count == 1:
            rebalanced_df.sortWithinPartitions(*sort_columns).write.options(
                **options
            ).parquet(path)
            return
        writer = rebalanced_df.write.bucketBy(self.count, *self.columns).sortBy(
            *sort_columns
        )
        with _temporary_catalog_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                path=files.qualify_path(df.sparkSession, path),
                **options,
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key_hashes: Collection[int] | None = None,
    ) -> DataFrame:
        """Read a directory with two or more buckets, pruned to the buckets for `key_hashes` if given.

        A single-bucket directory is plain Parquet.
        """
        columns_ddl = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        location = (
            files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        with _temporary_catalog_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet OPTIONS (pathGlobFilter '{self._file_names(key_hashes)}') "
                f"CLUSTERED BY ({', '.join(self.columns)}) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def _file_names(self, key_hashes: Collection[int] | None) -> str:
        """Build a glob on the bucket ID that Spark puts in file names, e.g. `part-00000-<job>_00007.c000.parquet`."""
        if key_hashes is None:
            return "*"
        bucket_ids = sorted({f"{key_hash % self.count:05d}" for key_hash in key_hashes})
        return f"*_{{{','.join(bucket_ids)}}}.*"


def choose_bucket_spec(
    df: DataFrame, columns: Sequence[str], at_least: int
) -> BucketSpec:
    """Choose one bucket per shuffle partition, or fewer for small inputs, with a minimum of `at_least`."""
    conf = df.sparkSession.conf
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    target_count = math.ceil(
        input_bytes
        / int(conf.get(MIN_BUCKET_BYTES_SETTING, str(DEFAULT_MIN_BUCKET_BYTES)))
    )
    return BucketSpec(
        max(at_least, min(target_count, int(conf.get("spark.sql.shuffle.partitions")))),
        tuple(columns),
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.coursemill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
