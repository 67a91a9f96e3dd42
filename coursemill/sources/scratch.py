"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from coursemill.sources import files

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coursemill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under `spark.checkpoint.dir`, in a folder that holds only this application's files."""
    parent = (
        _SCOPE.get()
        or f"{_get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a `new_scratch_path` for large temporary data and delete it on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        files.remove(spark, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every `new_scratch_path` created in the block. The block must write its result elsewhere."""
    with temporary_folder(spark, "step") as path:
        token = _SCOPE.set(path)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch storage and read it back, so that it is computed only once.

    Unlike caching, this truncates the lineage. Unlike `checkpoint()`, it gives the planner the actual size, which
    determines whether to use a broadcast join.
    """
    return _read_materialized(df, new_scratch_path(df.sparkSession, label))


def materialize_in_scope(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate tables it wrote."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _read_materialized(compute(), path)


def materialize_and_measure(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and collect the aggregate `metrics` during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return materialize(observed_df, label), observation.get


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
