"""Cast spreadsheet cells and CSV fields from strings to typed columns, failing on unparseable values."""

import sys
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SOURCE_FILE = "source_file"

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def column_positions(
    titles: Mapping[int, str], columns: Sequence[str], headers: Mapping[str, str] | None
) -> list[int]:
    """Return the position of each of `columns` in a file, given its header row as `titles` keyed by position.

    `headers` maps column names to header names, which allows any column order and extra columns. Without it, columns
    are matched by position and the header row must have exactly `len(columns)` fields.
    """
    if headers is None:
        column_count = max(titles, default=-1) + 1
        if column_count != len(columns):
            raise ValueError(
                f"the header has {column_count} columns, not {len(columns)}"
            )
        return list(range(column_count))
    positions_by_title = {
        title: position for position, title in reversed(titles.items())
    }
    if missing := [
        headers[name] for name in columns if headers[name] not in positions_by_title
    ]:
        raise ValueError(f"the header lacks {', '.join(missing)}")
    return [positions_by_title[headers[name]] for name in columns]


def _parse_integer(text: Column) -> Column:
    # Spreadsheets may write an integer as 12.0 or 1.2E+11. Use a decimal, since a double loses precision on large IDs.
    decimal_value = text.try_cast("decimal(38,18)")
    return F.coalesce(
        text.try_cast("long"),
        F.when(decimal_value % 1 == 0, decimal_value.try_cast("long")),
    )


def _parse_timestamp_ntz(text: Column) -> Column:
    # Require a full date, since the cast alone would also accept just a year or year-month.
    return F.when(
        text.rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp_ntz")
    )


_PARSERS_BY_TYPE = {
    LongType(): _parse_integer,
    TimestampNTZType(): _parse_timestamp_ntz,
}


def _cast_or_raise(field: StructField) -> Column:
    text = F.col(field.name)
    if field.dataType == StringType():
        return text
    parser = _PARSERS_BY_TYPE.get(field.dataType)
    value = parser(text) if parser else text.try_cast(field.dataType)
    error_message = F.format_string(
        f"unreadable {field.name} '%s' in %s", text, SOURCE_FILE
    )
    return F.when(text.isNotNull(), F.coalesce(value, F.raise_error(error_message)))


def apply_schema(df: DataFrame, schema: StructType, *extra_columns: str) -> DataFrame:
    """Cast string columns to `schema`, keeping `source_file` and `extra_columns`.

    An unparseable value fails the job with an error that names the source file.
    """
    return df.select(
        *[_cast_or_raise(field).alias(field.name) for field in schema],
        SOURCE_FILE,
        *extra_columns,
    )
