"""Tests for loading multi-split and single-split CSV files. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from coursemill.session import temporary_settings
from coursemill.sources import csv_splits, exports
from tests.comparison import sort_rows, rows
from tests.costs import recorded_tasks
from tests.export_files import write_table_csv
from tests.tables import make_visit

# Includes a line that looks like a record, one that looks like the header, and a name that spans several splits.
ADVERSARIAL_NAMES = [
    "乗乣亅",
    '"',
    '""\n"',
    "a\r\nb",
    "\n\n",
    ",",
    '\n1,1,"c",10,c,100,a,page,0,60\n',
    "\n用户id,课程id\n",
    "长\n" * 3000,
]


@pytest.fixture
def small_splits(spark):
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        yield


def make_adversarial_log(count: int) -> list[dict]:
    rng = random.Random(0)
    names = rng.choices(
        ADVERSARIAL_NAMES, [40] * (len(ADVERSARIAL_NAMES) - 1) + [2], k=count
    )
    return [
        make_visit(i, activity_name=name, class_name=rng.choice(ADVERSARIAL_NAMES[:-1]))
        for i, name in enumerate(names)
    ]


@pytest.mark.parametrize("max_broadcast_bytes", [csv_splits.MAX_BROADCAST_BYTES, 0])
def test_gbk_file_with_quoted_newlines_loads_correctly_across_tasks(
    spark, tmp_path, small_splits, large_scale_plans, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(csv_splits, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    log = make_adversarial_log(600)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        loaded = exports.load_csv(
            spark,
            "access_log",
            write_table_csv(tmp_path / "log.csv", "access_log", log, "gbk"),
        )
    assert rows(loaded) == sort_rows(tuple(record.values()) for record in log)
    assert sum("/csv-records-" in file for file in loaded.inputFiles()) > 8
    assert any("/csv-crossing-records-" in file for file in loaded.inputFiles())


def test_only_multi_split_files_are_scanned_twice(spark, tmp_path, small_splits):
    def count_lines_read(directory: str, expected: list[dict]) -> int:
        with recorded_tasks(spark, tmp_path) as tasks:
            loaded = exports.load_csv(spark, "access_log", str(tmp_path / directory))
        assert rows(loaded) == sort_rows(tuple(record.values()) for record in expected)
        return sum(task.read for task in tasks)

    small_log = [make_visit(i) for i in range(60)]
    large_log = [make_visit(i) for i in range(600)]
    for i in range(5):
        for directory in ("small", "mixed"):
            write_table_csv(
                tmp_path / directory / f"{i}.csv", "access_log", small_log, "gbk"
            )
    for directory in ("large", "mixed"):
        write_table_csv(
            tmp_path / directory / "long.csv", "access_log", large_log, "gbk"
        )
    assert count_lines_read("small", 5 * small_log) == 5 * 61
    assert (
        count_lines_read("mixed", 5 * small_log + large_log)
        == count_lines_read("large", large_log) + 5 * 61
    )


@pytest.mark.parametrize("batch_lines", ["1", "7", "10000"])
def test_small_files_in_one_task_load_correctly(spark, tmp_path, batch_lines):
    log = [
        *make_adversarial_log(40),
        *[
            make_visit(
                class_id=None, class_name=None, activity_name=None, entered_ms=None
            )
        ]
        * 2,
    ]
    for name, records in {
        "a": log,
        "same": log,
        "header only": [],
        "b": log[-3:],
    }.items():
        write_table_csv(tmp_path / f"{name}.csv", "access_log", records, "gbk")
    (tmp_path / "empty.csv").touch()
    settings = {
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines,
    }
    with temporary_settings(spark, settings):
        loaded = exports.load_csv(spark, "access_log", str(tmp_path))
    assert rows(loaded) == sort_rows(
        tuple(record.values()) for record in [*log, *log, *log[-3:]]
    )
    assert len(loaded.inputFiles()) == 1


def test_mixed_size_load_does_not_split_small_file_and_restores_settings(
    spark, tmp_path
):
    small_log = make_adversarial_log(30)
    large_log = make_adversarial_log(1500)
    write_table_csv(tmp_path / "small.csv", "access_log", small_log, "gbk")
    write_table_csv(tmp_path / "large.csv", "access_log", large_log, "gbk")
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with temporary_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "1",
            "spark.sql.files.minPartitionNum": "4",
        },
    ):
        loaded = exports.load_csv(spark, "access_log", str(tmp_path))
        assert spark.conf.get("spark.sql.files.minPartitionNum") == "4"
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_bytes
    assert rows(loaded) == sort_rows(
        tuple(record.values()) for record in small_log + large_log
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert rows(exports.load_csv(spark, "roster", str(tmp_path))) == []


def test_encoding_is_detected_from_entire_file(spark, tmp_path, small_splits):
    lines = [
        "a,b,c,d,e,f,g",
        *[f"{i},user{i},,,,," for i in range(900)],
        "900,李雷,,,,,",
    ]
    (tmp_path / "gbk.csv").write_text("\n".join(lines), "gbk")
    (tmp_path / "utf8.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    loaded = exports.rows_of_csv_files(spark, "users_export", [str(tmp_path)])
    assert (
        rows(loaded.filter("user_id >= 899"), "user_name")
        == [("user899",)] * 2 + [("李雷",)] * 2
    )


def test_unmatched_quote_is_literal_unless_record_size_limit_is_exceeded(
    spark, tmp_path, small_splits, monkeypatch
):
    lines = [
        "class_id,学号/工号,姓名",
        '0,1,5" disk',
        *[f"{i},2,Ann" for i in range(1, 1500)],
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines))
    loaded = rows(exports.load_csv(spark, "roster", str(tmp_path)))
    assert loaded[0] == (0, "1", '5" disk') and len(loaded) == 1500

    monkeypatch.setattr(csv_splits, "MAX_RECORD_BYTES", 9000)
    with pytest.raises(Exception, match="list.csv: a record is too long"):
        exports.load_csv(spark, "roster", str(tmp_path))


def test_rejects_encoding_with_non_ascii_line_breaks(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot be split"):
        exports.load_csv(spark, "roster", str(tmp_path), "UTF-16")


@given(
    st.lists(st.tuples(*[st.text('a,"\r\n', max_size=6)] * 2), max_size=12),
    st.integers(1, 9),
    st.integers(1, 4),
)
def test_records_are_preserved_for_any_split_and_batch_size(
    records, split_lines, batch_lines
):
    def parse_csv(chunk: bytes) -> list[tuple]:
        return list(
            map(tuple, csv.reader(io.StringIO(chunk.decode(), newline=""), strict=True))
        )

    content = io.StringIO(newline="")
    csv.writer(content).writerows([("one", "other"), *records])
    lines = content.getvalue().encode().split(b"\n")[:-1]
    complete_records = []
    cross_split_chunks = []
    for offset in range(0, len(lines), split_lines):
        lines_in_split = lines[offset : offset + split_lines]
        split = {
            "offset": offset,
            "lines": len(lines_in_split),
            "is_last": offset + split_lines >= len(lines),
        }
        split["quotes_before"] = b"".join(lines[:offset]).count(b'"')
        batches = [
            pa.array(lines_in_split[start : start + batch_lines])
            for start in range(0, len(lines_in_split), batch_lines)
        ]
        for chunk, starts_record in csv_splits._split_at_record_boundaries(
            split, iter(batches)
        ):
            if starts_record is None:
                complete_records += parse_csv(chunk)
            else:
                cross_split_chunks.append(
                    chunk if starts_record else cross_split_chunks.pop() + chunk
                )
    assert sorted(
        complete_records
        + [record for chunk in cross_split_chunks for record in parse_csv(chunk)]
    ) == sorted(records)
