"""Compare a job's result with that of a SQL statement, regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df`, optionally selecting `columns`, as sorted tuples with nulls first."""
    return sort_rows(to_tuples(df.select(*columns or df.columns).toArrow()))


def sort_rows(records) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        floats = [value for value in row if isinstance(value, float)]
        return [[isinstance(value, float) for value in row], non_floats, floats]

    return sorted(records, key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches the query's column names, column types and rows, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_same_rows(to_tuples(actual), to_tuples(expected))
    return actual.num_rows


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
