"""Process partitions with NumPy in size-bounded chunks, and convert between Arrow and NumPy buffers."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk of `df`. Columns of `schema` that it does not return are passed through."""

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield {**dict(zip(chunk.column_names, chunk.columns)), **func(chunk)}

    return map_partition_chunks(df, process_chunks, schema, max_bytes)


def map_partition_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's iterator of chunks, so that it can keep state across chunks.

    Each Arrow batch sent to Python has three off-heap copies. Unless the session already configures the maximum
    batch size in bytes, this sets it to a value suited to long texts.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_BYTES_SETTING, conf.get(_BATCH_BYTES_SETTING, "4m"))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_into_chunks(batches, max_bytes)):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )
        release_memory()

    return df.mapInArrow(process_partition, spark_schema)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_into_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each chunk with the row that brings its estimated size to `max_bytes` or more."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        cumulative_bytes = np.cumsum(_estimate_row_sizes(batch))
        while len(cumulative_bytes) and cumulative_bytes[-1] >= remaining_bytes:
            num_rows = int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1
            yield pa.concat_batches([*buffered, batch[:num_rows]])
            batch = batch[num_rows:]
            cumulative_bytes = (
                cumulative_bytes[num_rows:] - cumulative_bytes[num_rows - 1]
            )
            buffered, remaining_bytes = [], max_bytes
        if len(cumulative_bytes):
            buffered.append(batch)
            remaining_bytes -= cumulative_bytes[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def align_chunks_by_key(
    chunks: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Adjust chunk boundaries so that rows with the same key are in the same chunk. Input must be sorted by `key`."""
    buffered = []
    for chunk in chunks:
        batch = pa.concat_batches([*buffered, chunk])
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start:
            yield batch[:last_group_start]
        buffered = [batch[last_group_start:]]
    yield from buffered


def _estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contents of a string or binary column as a flat array of `dtype`, along with the row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat `values` and row `offsets`. Inverse of `flatten_binary_column`."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def explode_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Explode a list-of-structs column into an array of parent row indices, followed by one array per field."""
    return [
        column.to_numpy()
        for column in (lists.value_parent_indices(), *lists.flatten().flatten())
    ]
