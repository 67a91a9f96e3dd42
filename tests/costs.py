"""Helpers for measuring a job's read, write and shuffle costs."""

import json
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from coursemill.session import temporary_settings


def count_shuffles_per_scan(df: DataFrame, folder: str) -> list[int]:
    """Count the shuffles downstream of each Parquet scan whose path contains `folder` in the physical plan."""

    def walk(node, shuffle_count: int) -> Iterator[int]:
        if (
            node.nodeName().startswith("Scan parquet")
            and folder in node.relation().location().rootPaths().toString()
        ):
            yield shuffle_count
        children = node.children()
        for index in range(children.size()):
            yield from walk(
                children.apply(index), shuffle_count + (node.nodeName() == "Exchange")
            )

    return sorted(walk(df._jdf.queryExecution().executedPlan().initialPlan(), 0))


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any job that reads them fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


@contextmanager
def traffic(spark: SparkSession, folder: Path) -> Iterator[SimpleNamespace]:
    """Yield I/O metrics, set on exit: `bytes_read` from any file and `rows_written` to new files under `folder`."""

    def get_bytes_read() -> int:
        return (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
            .get("file")
            .getLong("bytesRead")
        )

    metrics = SimpleNamespace()
    files_before = set(folder.rglob("*.parquet"))
    bytes_before = get_bytes_read()
    # Hadoop does not count vectored reads.
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        yield metrics
    metrics.bytes_read = get_bytes_read() - bytes_before
    new_files = set(folder.rglob("*.parquet")) - files_before
    metrics.rows_written = sum(pq.read_metadata(file).num_rows for file in new_files)


@contextmanager
def recorded_tasks(
    spark: SparkSession, tmp_path: Path
) -> Iterator[list[SimpleNamespace]]:
    """Yield a list of per-task metrics, populated on exit.

    Each entry has row counts for input (`read`), shuffle read (`fetched`) and shuffle write (`shuffled`), and the
    peak execution `memory` in bytes.
    """
    context = spark._jsc.sc()
    folder = Path(tempfile.mkdtemp(dir=tmp_path))
    tasks = []
    listener = spark._jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(folder.as_uri()),
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_read = metrics["Shuffle Read Metrics"]["Total Records Read"]
            shuffle_written = metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            input_rows = metrics["Input Metrics"]["Records Read"]
            peak_memory = metrics["Peak Execution Memory"]
            tasks.append(
                SimpleNamespace(
                    read=input_rows,
                    fetched=shuffle_read,
                    shuffled=shuffle_written,
                    memory=peak_memory,
                )
            )
