"""File utilities for any Hadoop-compatible file system that Spark can read."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of the largest source in the plan for `df`. Unknown sizes count as zero."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    ]
    return max(
        (size_bytes for size_bytes in sizes if size_bytes < default_size), default=0
    )


def compute_split_bytes(scan_df: DataFrame, min_partitions: int) -> int:
    """Compute Spark's input split size for `scan_df`: bytes per partition, clamped to the session's limits."""
    conf = scan_df.sparkSession._jsparkSession.sessionState().conf()
    open_cost = conf.filesOpenCostInBytes()
    total_bytes = estimate_input_bytes(scan_df) + open_cost * len(
        scan_df._jdf.inputFiles()
    )
    return min(
        conf.filesMaxPartitionBytes(), max(open_cost, total_bytes // min_partitions)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def as_pattern(uri: str) -> str:
    """Decode a URI reported by Spark and escape glob characters so that readers match exactly that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"cannot rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory created by this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, since a Py4J call costs more than listing an entry.
    entry_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(entry_paths)
        .mkString("\0")
    )
    return sorted(
        entry_path.rpartition("/")[2]
        for entry_path in listing.split("\0")
        if entry_path
    )
