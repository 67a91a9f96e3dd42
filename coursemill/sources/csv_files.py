"""Read any number of CSV files of any size into a single DataFrame."""

import codecs
import csv
import re
import sys
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coursemill.sources.cells import column_positions
from coursemill.sources.csv_splits import read_records

# GB18030 is a superset of GBK and covers the extra characters that some programs write to files labeled as GBK.
_CHINESE_ENCODING = "gb18030"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_HIVE_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_csv_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    headers: Mapping[str, str] | None,
    encoding: str | None = None,
) -> DataFrame:
    """Read all files under `paths` and add a `source_file` column. Empty fields become null.

    Columns are resolved by `column_positions` or from partition directories such as `course_id=7`. Column order and
    line endings may vary between files. If `encoding` is omitted, a file is decoded as UTF-8 if it is entirely valid
    UTF-8, and otherwise as GBK. A missing header, a wrong field count or an unparseable value fails immediately
    with an error that names the file.
    """
    encoding = encoding and codecs.lookup(encoding).name
    if encoding and b'",\n'.decode(encoding, "replace") != '",\n':
        raise ValueError(f"CSV files in {encoding} cannot be split into lines")
    parse = partial(
        _parse_csv_records,
        schema.names,
        headers,
        _CHINESE_ENCODING if encoding == "gbk" else encoding,
    )
    return read_records(spark, paths, schema, parse, needs_is_utf8=not encoding)


def _parse_csv_records(
    columns: list[str],
    headers: Mapping[str, str] | None,
    encoding: str | None,
    split: dict,
    records: bytes,
) -> dict[str, pa.Array]:
    encoding = encoding or ("utf-8" if split["is_utf8"] else _CHINESE_ENCODING)
    titles = next(
        csv.reader(
            [split["header"].decode(encoding, "replace").lstrip(_BYTE_ORDER_MARK)]
        )
    )
    partition_spec = dict(re.findall(r"/(\w+)=([^/]*)(?=/)", unquote(split["file"])))
    partition_columns = [
        name
        for name in columns
        if headers and name in partition_spec and headers[name] not in titles
    ]
    data_columns = [name for name in columns if name not in partition_columns]
    include_columns = [
        str(position)
        for position in column_positions(dict(enumerate(titles)), data_columns, headers)
    ]

    utf8_bytes = (
        records if encoding == "utf-8" else records.decode(encoding).encode()
    ) or b"\n"
    string_options = {
        "column_types": dict.fromkeys(include_columns, pa.string()),
        "null_values": [""],
        "strings_can_be_null": True,
    }
    arrow_table = arrow_csv.read_csv(
        pa.BufferReader(utf8_bytes),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(len(titles)))),
            use_threads=False,
            block_size=len(utf8_bytes),
        ),
        arrow_csv.ParseOptions(newlines_in_values=True),
        arrow_csv.ConvertOptions(include_columns=include_columns, **string_options),
    )
    partition_values = {
        name: (
            None
            if partition_spec[name] == _HIVE_NULL_PARTITION
            else partition_spec[name]
        )
        for name in partition_columns
    }
    return {
        **{
            name: column.combine_chunks()
            for name, column in zip(data_columns, arrow_table.columns)
        },
        **{
            name: pa.repeat(pa.scalar(value, pa.string()), len(arrow_table))
            for name, value in partition_values.items()
        },
    }
