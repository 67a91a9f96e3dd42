"""Read multiline CSV files of any size in parallel by dividing Spark's input splits at record boundaries.

Spark splits text at newlines, but a newline inside a quoted field does not end a record. Quotes within a field are
escaped by doubling, so a line ends a record if and only if the file's cumulative quote count is even. The first scan
counts the quotes in each split, and a prefix sum of those counts determines whether a split starts inside a quoted
field. In the second scan, each task parses its own complete records. Only the fragments of the few records that span
split boundaries are shuffled for reassembly. A file that fits in one split skips the first scan, unless a full scan
is needed to detect its encoding.

This works for both UTF-8 and GBK, because their multibyte characters never contain a quote or newline byte.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursemill.session import temporary_settings
from coursemill.sources import files
from coursemill.sources.cells import SOURCE_FILE, apply_schema
from coursemill.sources.scratch import materialize, materialize_and_measure

# Without a limit, an unclosed quote would buffer the rest of the file in a single task.
MAX_RECORD_BYTES = 64 << 20
# Metadata takes a few hundred bytes per split. Above this total, use a shuffle join instead of broadcasting it.
MAX_BROADCAST_BYTES = 256 << 20
_RECORD_TOO_LONG_MESSAGE = "a record is too long; a quote may not be closed"
_FRAGMENT_FIELD = "piece struct<offset long, opens boolean, text binary>"
_SPLIT_COLUMNS = (
    "file",
    "offset",
    "lines",
    "quotes_before",
    "is_last",
    "header",
    "is_utf8",
)
_MIN_TASKS = "spark.sql.files.minPartitionNum"
_MAX_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_SETTING_LOCK = Lock()

# Parses complete records into named string columns, given split metadata with the file's `header` line and `is_utf8`.
RecordParser = Callable[[dict, bytes], dict[str, pa.Array]]
# Slices a task's batches into chunks of consecutive lines, each paired with its split metadata.
LineGrouper = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[dict, pa.Array]]]

# Pickle by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_records(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    parse: RecordParser,
    needs_is_utf8: bool = True,
) -> DataFrame:
    """Read the records after each file's header line, cast them to `schema` and add `source_file`.

    Files are read eagerly, so malformed input fails here. The result is materialized as Parquet and is cheap to rescan.
    """
    text = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
    if needs_is_utf8:
        return _read_in_two_scans(text, schema, parse)
    with _pin_min_partitions(spark) as min_partitions:
        split_bytes = files.compute_split_bytes(text, min_partitions)
    # Spark pushes this filter down to the file listing, so a scan with no matching files has no partitions.
    is_large = F.col("_metadata.file_size") > split_bytes
    large_files_df = text.where(is_large)
    small_files_df = text.where(~is_large)
    parsed_dfs = (
        [_read_in_two_scans(large_files_df, schema, parse)]
        if large_files_df.rdd.getNumPartitions()
        else []
    )
    if not parsed_dfs or small_files_df.rdd.getNumPartitions():
        parsed_dfs.append(_read_in_one_scan(small_files_df, split_bytes, schema, parse))
    return reduce(DataFrame.union, parsed_dfs)


def _read_in_one_scan(
    text: DataFrame, split_bytes: int, schema: StructType, parse: RecordParser
) -> DataFrame:
    """Read files of at most `split_bytes`, streaming each through one task that keeps a running quote count."""
    file_path = F.col("_metadata.file_path")
    is_whole_file = F.col("_metadata.file_block_length") == F.col("_metadata.file_size")
    split_error = F.raise_error(
        F.format_string(
            "cannot read %s: the split settings changed meanwhile", file_path
        )
    )
    lines = text.select(
        F.col("value").alias("line"),
        F.when(is_whole_file, file_path).otherwise(split_error).alias("file"),
    )
    # Pin the split size, or Spark would choose a smaller one for this subset than it did for the full input.
    with _SETTING_LOCK, temporary_settings(
        text.sparkSession, {_MAX_SPLIT_BYTES: str(split_bytes), _MIN_TASKS: "1"}
    ):
        return materialize(
            _parse_splits(lines, _group_lines_by_file, schema, parse).drop("piece"),
            "csv-records",
        )


def _read_in_two_scans(
    text: DataFrame, schema: StructType, parse: RecordParser
) -> DataFrame:
    with _pin_min_partitions(text.sparkSession):
        lines = text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("number"),
            F.col("value").alias("line"),
        )
        metadata_bytes = F.sum(F.octet_length("file") + F.octet_length("header") + 64)
        crossing_count = F.count_if(F.col("quotes_before") % 2 == 1)
        splits_df, metrics = materialize_and_measure(
            _compute_split_metadata(lines),
            "csv-splits",
            size=metadata_bytes,
            crossings=crossing_count,
        )
        annotated_df = _with_split_metadata(
            lines, splits_df, is_small=(metrics["size"] or 0) <= MAX_BROADCAST_BYTES
        )
        records_df = materialize(
            _parse_splits(annotated_df, _group_lines_by_split, schema, parse),
            "csv-records",
        )
    if metrics["crossings"]:
        reassembled_df = _reassemble_fragments(
            records_df.where("piece IS NOT NULL"), splits_df
        )
        records_df = records_df.union(
            materialize(
                _parse_splits(reassembled_df, _group_lines_by_split, schema, parse),
                "csv-crossing-records",
            )
        )
    return records_df.where("piece IS NULL").drop("piece")


@contextmanager
def _pin_min_partitions(spark: SparkSession) -> Iterator[int]:
    """Pin the minimum partition count. Its default depends on the core count, which can change between scans."""
    with _SETTING_LOCK:
        min_partitions = spark.conf.get(_MIN_TASKS, None) or str(
            spark.sparkContext.defaultParallelism
        )
        with temporary_settings(spark, {_MIN_TASKS: min_partitions}):
            yield int(min_partitions)


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Return one metadata row per split, keyed by the `number` of its first line."""
    quote_count = F.octet_length("line") - F.octet_length(F.replace("line", F.lit('"')))
    splits_df = lines.groupBy("file", "offset").agg(
        F.min("number").alias("number"),
        F.count("*").alias("lines"),
        F.sum(quote_count).alias("quotes"),
        F.min_by(F.col("line").cast("binary"), "number").alias("first_line"),
        # `collect_set` makes Spark use hash aggregation. Otherwise `first_line` would force sort-based aggregation.
        F.array_min(F.collect_set(F.is_valid_utf8("line"))).alias("is_utf8"),
    )
    file_window = Window.partitionBy("file")
    cumulative_window = file_window.orderBy("offset")
    window_columns = {
        "quotes_before": F.sum("quotes").over(cumulative_window) - F.col("quotes"),
        "is_last": F.lead("offset").over(cumulative_window).isNull(),
        "header": F.first("first_line").over(cumulative_window),
        "is_utf8": F.bool_and("is_utf8").over(file_window),
    }
    return splits_df.withColumns(window_columns).select("number", *_SPLIT_COLUMNS)


def _with_split_metadata(
    lines: DataFrame, splits_df: DataFrame, is_small: bool
) -> DataFrame:
    """Join each split's metadata to its first line as a `split` column, preserving line order."""
    metadata_df = splits_df.select("number", F.struct(*_SPLIT_COLUMNS).alias("split"))
    lines = lines.select("number", "line")
    if is_small:
        return lines.join(F.broadcast(metadata_df), "number", "left")
    # The upper bits of `number` hold the ID of the line's input partition.
    return (
        lines.join(metadata_df, "number", "left")
        .repartition(F.shiftright("number", 33))
        .sortWithinPartitions("number")
    )


def _reassemble_fragments(pieces: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Reassemble records that span splits, returning each as a synthetic single-line split."""
    record_id = F.count_if("opens").over(
        Window.partitionBy("file").orderBy("offset", "opens")
    )
    pieces = pieces.select(F.col(SOURCE_FILE).alias("file"), "piece.*").withColumn(
        "record", record_id
    )
    is_too_long = (
        F.sum(F.length("text")).over(Window.partitionBy("file", "record"))
        > MAX_RECORD_BYTES
    )
    length_error = F.raise_error(
        F.format_string(f"cannot read %s: {_RECORD_TOO_LONG_MESSAGE}", "file")
    )
    records_df = (
        pieces.withColumn(
            "text", F.when(is_too_long, length_error).otherwise(F.col("text"))
        )
        .groupBy("file", "record")
        .agg(
            F.expr("listagg(text) WITHIN GROUP (ORDER BY offset)").alias("line"),
            F.max("offset").alias("offset"),
        )
        .join(splits_df, ["file", "offset"])
        .withColumns(
            {"lines": F.lit(1), "quotes_before": F.lit(0), "is_last": F.lit(True)}
        )
    )
    return records_df.select("line", F.struct(*_SPLIT_COLUMNS).alias("split"))


def _parse_splits(
    annotated_df: DataFrame,
    group_lines: LineGrouper,
    schema: StructType,
    parse: RecordParser,
) -> DataFrame:
    """Return one row per complete record, plus one row per record fragment with `piece` set and null data columns."""
    raw_schema = StructType.fromDDL(
        ", ".join(
            [
                *[f"{name} string" for name in (*schema.names, SOURCE_FILE)],
                _FRAGMENT_FIELD,
            ]
        )
    )
    arrow_schema = to_arrow_schema(raw_schema)

    def build_batch(
        split: dict, text: bytes, starts_record: bool | None
    ) -> pa.RecordBatch:
        if starts_record is not None:
            fragment = {"offset": split["offset"], "opens": starts_record, "text": text}
            return pa.RecordBatch.from_pylist(
                [{SOURCE_FILE: split["file"], "piece": fragment}], arrow_schema
            )
        columns = parse(split, text)
        row_count = len(columns[schema.names[0]])
        columns |= {
            SOURCE_FILE: pa.repeat(split["file"], row_count),
            "piece": pa.nulls(row_count, arrow_schema[-1].type),
        }
        return pa.RecordBatch.from_pydict(columns, arrow_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in groupby(group_lines(batches), itemgetter(0)):
            try:
                yield from (
                    build_batch(split, *segment)
                    for segment in _split_at_record_boundaries(
                        split, map(itemgetter(1), chunks)
                    )
                )
            except ValueError as error:
                raise ValueError(f"cannot read {split['file']}: {error}") from error

    raw_df = (
        annotated_df.drop("number")
        .withColumn("line", F.col("line").cast("binary"))
        .mapInArrow(parse_partition, raw_schema)
    )
    return apply_schema(raw_df, schema, "piece")


def _group_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    split = None
    for batch in batches:
        for start, end in pairwise(
            sorted({0, *np.flatnonzero(batch["split"].is_valid()), len(batch)})
        ):
            split = batch["split"][start].as_py() or split
            yield split, batch["line"][start:end]


def _group_lines_by_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.Array]]:
    """Group lines by `file`, treating each file as a single split with an unknown line count."""
    split = {
        "file": None,
        "offset": 0,
        "lines": None,
        "quotes_before": 0,
        "is_last": True,
    }
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["file"]).run_ends.to_pylist()]
        ):
            if (file_path := batch["file"][start].as_py()) != split["file"]:
                split = split | {
                    "file": file_path,
                    "header": batch["line"][start].as_py(),
                }
            yield split, batch["line"][start:end]


def _split_at_record_boundaries(
    split: dict, chunks: Iterator[pa.Array]
) -> Iterator[tuple[bytes, bool | None]]:
    """Yield `(text, None)` for blocks of complete records and `(text, starts_record)` for record fragments."""
    quote_count = split["quotes_before"]
    lines_read = 0
    buffer = b""
    is_continuation = quote_count % 2 == 1
    for lines in chunks:
        cumulative_quotes = quote_count + np.cumsum(
            pc.count_substring(lines, '"').to_numpy(), dtype=np.int64
        )
        record_ends = np.flatnonzero(cumulative_quotes % 2 == 0) + 1
        start = 1 if split["offset"] == lines_read == 0 else 0
        quote_count = cumulative_quotes[-1]
        lines_read = lines_read + len(lines)
        if len(record_ends) and is_continuation:
            yield buffer + _join_lines(lines[: record_ends[0]]), False
            buffer = b""
            start = record_ends[0]
            is_continuation = False
        if len(record_ends):
            yield buffer + _join_lines(lines[start : record_ends[-1]]), None
            buffer, start = b"", record_ends[-1]
        buffer += _join_lines(lines[start:])
        if len(buffer) > MAX_RECORD_BYTES:
            raise ValueError(_RECORD_TOO_LONG_MESSAGE)
    if split["lines"] not in (None, lines_read):
        raise ValueError("the file or its splits changed between two scans")
    if buffer:
        yield buffer, False if is_continuation else None if split["is_last"] else True


def _join_lines(lines: pa.Array) -> bytes:
    return b"\n".join([*lines.to_numpy(zero_copy_only=False), b""])
