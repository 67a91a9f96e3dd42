"""The warehouse access log, partitioned by export and date. Newer exports supersede the days that they cover.

    access_log/load=3f2a.../export_no=2/entered_date=2021-03-01/part-...parquet
    access_log/exports/...      a small manifest table listing each load's exports and their date ranges

A load is committed once it appears in the manifest. Nothing is rewritten: a partition filter prunes superseded days,
so their files are never opened, and fully superseded loads are excluded from file listing.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from coursemill.functions.numbers import floor_div
from coursemill.functions.times import DAY_MS, date_to_epoch_ms
from coursemill.operators.unions import create_literal_df, create_empty_df
from coursemill.schemas import ACCESS_LOG
from coursemill.session import temporary_settings
from coursemill.sources.files import estimate_input_bytes
from coursemill.sources.stored import StoredTable

ENTERED_DATE = "entered_date"
STORED_LOG = StructType(
    [
        *ACCESS_LOG,
        StructField("export_no", IntegerType()),
        StructField(ENTERED_DATE, DateType()),
    ]
)

# Days since the Unix epoch. Null timestamps sort last, so only an export with no end date covers them.
_FIRST_DAY, _LAST_DAY = (
    date_to_epoch_ms(date_str) // DAY_MS for date_str in ("0001-1-1", "9999-12-31")
)
_NULL_DATE_DAY = _LAST_DAY + 1
_EPOCH_DAY_SQL = f"coalesce(unix_date({ENTERED_DATE}), {_NULL_DATE_DAY})"
# The export's declared date range, followed by the range of days actually present in the load.
_MANIFEST_INT_COLUMNS = ("export_no", "start_day", "end_day", "first_day", "last_day")
_MANIFEST_SCHEMA = StructType(
    [
        StructField("load", StringType()),
        *[StructField(name, IntegerType()) for name in _MANIFEST_INT_COLUMNS],
    ]
)
# Target Parquet input size per task, limited because each task sorts its output.
_BYTES_PER_TASK = 32 << 20
# File budget for writing without a shuffle: `_FILES_PER_DAY` per day, plus one per `_ROWS_PER_FILE` rows.
_FILES_PER_DAY, _ROWS_PER_FILE = 3, 10_000


class Export(NamedTuple):
    """An export covering rows entered in [`start`, `end`), with bounds at midnight UTC. None means unbounded."""

    number: int
    start: str | None = None
    end: str | None = None

    def days(self) -> tuple[int, int]:
        """Return the range bounds as epoch days. Raises ValueError for a malformed date."""
        bounds = [(self.start, _FIRST_DAY), (self.end, _NULL_DATE_DAY + 1)]
        return tuple(
            default if bound is None else date_to_epoch_ms(bound) // DAY_MS
            for bound, default in bounds
        )


@dataclass(frozen=True)
class StoredLog:
    """The access log of the warehouse at `root`. A row is superseded if a higher-numbered export covers its date."""

    spark: SparkSession
    root: str

    @property
    def exports(self) -> StoredTable:
        return StoredTable(self.spark, f"{self._folder}/exports", _MANIFEST_SCHEMA)

    def read(self) -> DataFrame:
        """Read the live rows with `export_no` and `entered_date` (UTC). Filtering on either prunes partitions."""
        manifest = self.exports.read().collect()
        intervals = _compute_coverage_intervals(manifest)
        paths = sorted(
            {
                f"{self._folder}/load={row.load}"
                for row in manifest
                if _may_have_live_rows(row, intervals)
            }
        )
        if not paths:
            return create_empty_df(self.spark, STORED_LOG)
        when_clauses = " ".join(
            f"WHEN {_EPOCH_DAY_SQL} < {end} THEN {export_no}"
            for _, end, export_no in intervals
        )
        reader = self.spark.read.schema(
            StructType([*STORED_LOG, _MANIFEST_SCHEMA["load"]])
        ).option("basePath", self._folder)
        return (
            reader.parquet(*paths)
            .filter(f"export_no >= CASE {when_clauses} END")
            .select(*STORED_LOG.names)
        )

    def add(self, df: DataFrame, export: Export) -> None:
        """Write and commit `df` as a complete export. Does nothing if the export number was already added."""
        if not self.exports.has(tag := f"export{export.number}"):
            self.exports.apply(
                self.write_load(
                    df.withColumn("export_no", F.lit(export.number)), [export]
                ),
                tag,
            )

    def next_number(self) -> int:
        return self.exports.read().agg(F.zeroifnull(F.max("export_no"))).first()[0] + 1

    def write_load(self, df: DataFrame, exports: Iterable[Export]) -> DataFrame:
        """Write `df` as a new load and return the manifest entries needed to commit it.

        Each row's `export_no` must belong to one of `exports`. An export supersedes its range even if it has no rows.
        """
        ranges = [(export.number, *export.days()) for export in exports]
        load_id = uuid.uuid4().hex
        observation = Observation()
        entered_ms = F.col("entered_ms")
        clamped_ms = F.least(
            F.greatest(entered_ms, F.lit(_FIRST_DAY * DAY_MS)),
            F.lit(_LAST_DAY * DAY_MS),
        )
        epoch_day = F.when(
            entered_ms.isNotNull(), floor_div(clamped_ms, DAY_MS).cast("int")
        )
        dated_df = df.withColumn(ENTERED_DATE, F.date_from_unix_date(epoch_day)).select(
            *STORED_LOG.names
        )

        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            estimate_input_bytes(df) // _BYTES_PER_TASK,
        )
        with temporary_settings(
            self.spark, {"spark.sql.files.minPartitionNum": str(num_partitions)}
        ):
            # Rebalancing writes a low-volume day to one file and splits a skewed day across many tasks.
            out_df = (
                dated_df
                if _is_clustered_by_day(dated_df)
                else dated_df.hint("rebalance", "export_no", ENTERED_DATE)
            )
            out_df = out_df.observe(
                observation,
                F.expr(f"min({_EPOCH_DAY_SQL}) AS min"),
                F.expr(f"max({_EPOCH_DAY_SQL}) AS max"),
            )
            out_df.write.partitionBy("export_no", ENTERED_DATE).parquet(
                f"{self._folder}/load={load_id}"
            )
        metrics = observation.get
        return create_literal_df(
            self.spark,
            [(load_id, *range_, metrics["min"], metrics["max"]) for range_ in ranges],
            _MANIFEST_SCHEMA,
        )

    @property
    def _folder(self) -> str:
        return f"{self.root}/access_log"


def _is_clustered_by_day(df: DataFrame) -> bool:
    """Return whether `df` can be written unshuffled without creating many small files, e.g. a time-ordered export."""
    counts_df = df.groupBy(F.spark_partition_id(), ENTERED_DATE).count()
    num_files, num_days, num_rows = counts_df.selectExpr(
        "count(*)", f"count(DISTINCT {_EPOCH_DAY_SQL})", "zeroifnull(sum(count))"
    ).first()
    return num_files < _FILES_PER_DAY * num_days + num_rows // _ROWS_PER_FILE


def _compute_coverage_intervals(manifest: list[Row]) -> list[tuple[int, int, int]]:
    """Split the timeline at every export boundary into (start, end, highest covering export number) intervals."""
    bounds = sorted(
        {
            _FIRST_DAY,
            _NULL_DATE_DAY + 1,
            *[day for row in manifest for day in (row.start_day, row.end_day)],
        }
    )
    return [
        (
            start,
            end,
            max(
                (
                    row.export_no
                    for row in manifest
                    if row.start_day <= start < row.end_day
                ),
                default=0,
            ),
        )
        for start, end in pairwise(bounds)
    ]


def _may_have_live_rows(entry: Row, intervals: list[tuple[int, int, int]]) -> bool:
    return entry.first_day is not None and any(
        entry.export_no >= latest
        for start, end, latest in intervals
        if start <= entry.last_day and entry.first_day < end
    )
