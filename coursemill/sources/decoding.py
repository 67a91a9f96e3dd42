"""Decode XLSX workbooks into a single DataFrame.

Workbooks are not splittable, but the format limits a sheet to about a million rows, so each file is a bounded
unit of work. Spark distributes the files across tasks, which stream out cells as strings for Spark to cast.
"""

import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from decimal import Decimal
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from coursemill.sources import sheet
from coursemill.sources.cells import SOURCE_FILE, apply_schema, column_positions
from coursemill.sources.sheet import FirstSheet

ROWS_PER_BATCH = 10_000
_NUMBER, _TEXT, _TIME = "number", "text", "time"

ColumnLocator = Callable[[dict[int, str]], list[int]]

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sheet)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_file_pattern(*extensions: str) -> str:
    """Build a glob for the given file extensions, excluding the '~'-prefixed lock files of open workbooks."""
    return "[!~]*.{" + ",".join([*extensions, *map(str.upper, extensions)]) + "}"


def decode_workbooks(
    binary_files_df: DataFrame,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    time_columns: Collection[str] = (),
) -> DataFrame:
    """Decode each `binaryFile` row into data rows with a `source_file` column. Empty cells become null.

    Only the first sheet is read, and numeric cells in `time_columns` are treated as dates. Columns are resolved by
    `column_positions` or from partition directories such as `class_id=7`. A schema mismatch fails the job.
    """
    metadata_columns = [
        SOURCE_FILE,
        *[name for name in schema.names if name in binary_files_df.columns],
    ]
    data_columns = [name for name in schema.names if name not in metadata_columns]
    string_columns = [
        name for name in data_columns if schema[name].dataType == StringType()
    ]
    column_types = [
        _TIME if name in time_columns else _TEXT if name in string_columns else _NUMBER
        for name in data_columns
    ]
    locate_columns = partial(column_positions, columns=data_columns, headers=headers)

    def decode_file(
        content: bytes, metadata_values: list[pa.Scalar]
    ) -> Iterator[pa.RecordBatch]:
        for data_arrays in _read_sheet_batches(content, locate_columns, column_types):
            metadata_arrays = [
                pa.repeat(value, len(data_arrays[0])) for value in metadata_values
            ]
            yield pa.record_batch(
                metadata_arrays + data_arrays, metadata_columns + data_columns
            )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, *metadata_values in zip(*batch.columns):
                try:
                    yield from decode_file(content.as_py(), metadata_values)
                except Exception as error:
                    raise ValueError(
                        f"cannot read {metadata_values[0]}: {error}"
                    ) from error

    contents_df = binary_files_df.withColumnRenamed("path", SOURCE_FILE).select(
        "content", *[F.col(name).cast("string") for name in metadata_columns]
    )
    raw_schema = StructType(
        [StructField(name, StringType()) for name in metadata_columns + data_columns]
    )
    return apply_schema(contents_df.mapInArrow(decode_partition, raw_schema), schema)


def _read_sheet_batches(
    content: bytes, locate_columns: ColumnLocator, column_types: list[str]
) -> Iterator[list[pa.Array]]:
    first_sheet = FirstSheet(content)
    formatters = {_TIME: first_sheet.time_text, _TEXT: _format_number}

    def to_string_array(cells: list[sheet.Cell | None], column_type: str) -> pa.Array:
        cell_types = set(map(type, cells))
        if ValueError in cell_types:
            raise next(cell for cell in cells if isinstance(cell, ValueError))
        if column_type in formatters and bytes in cell_types:
            cells = [
                formatters[column_type](cell) if isinstance(cell, bytes) else cell
                for cell in cells
            ]
        return pa.array(cells, pa.string())

    rows = first_sheet.rows()
    positions = locate_columns(next(rows, {}))
    while batch := list(islice(rows, ROWS_PER_BATCH)):
        yield [
            to_string_array([row.get(position) for row in batch], column_type)
            for position, column_type in zip(positions, column_types)
        ]


def _format_number(number: bytes) -> str:
    """Normalize a number to plain decimal notation, e.g. 2.02E+3 and 2020.0 both become 2020."""
    return f"{Decimal(number.decode()).normalize():f}"
