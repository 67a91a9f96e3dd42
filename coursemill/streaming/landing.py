"""Streaming readers for export files in the landing zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType

from coursemill import schemas
from coursemill.session import run_concurrently
from coursemill.sources import exports, files
from coursemill.sources.cells import SOURCE_FILE
from coursemill.sources.decoding import build_file_pattern
from coursemill.sources.parquet_files import read_validated_parquet
from coursemill.sources.scratch import materialize
from coursemill.sources.warehouse import Warehouse
from coursemill.streaming.runner import apply_stream_to_table

LANDING_FORMATS = ("parquet", "xlsx", "csv", "xlsx+csv")
EXPORT_NUMBER_PATTERN = r"/export_no=([0-9]+)/"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Landing:
    """A folder with one subfolder per table. Files are moved in once complete, at any depth, and are immutable.

    Stateless jobs stream file URIs from `new_files` and read each batch of files with `load`.
    """

    folder: str
    file_format: str = "parquet"
    max_files_per_batch: int = 10_000

    def __post_init__(self) -> None:
        if self.file_format not in LANDING_FORMATS:
            raise ValueError(f"file_format must be one of {', '.join(LANDING_FORMATS)}")

    def new_files(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream one `source_file` row per new file of `table`. Files are not opened, so they can be any size."""
        return self._binary_files(spark, table).select(
            F.col("_metadata.file_path").alias(SOURCE_FILE)
        )

    def load(
        self,
        spark: SparkSession,
        table: str,
        uris: Sequence[str],
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read the given files, optionally selecting `columns`, and add `source_file`. Each file is decoded once."""
        schema = exports.get_table_schema(table, columns)
        paths = list(map(files.as_pattern, uris))
        if self.file_format == "parquet" or not paths:
            return read_validated_parquet(
                spark.read.option("recursiveFileLookup", True), schema, *paths
            )

        def decode_workbooks(workbook_paths: list[str]) -> DataFrame:
            contents = spark.read.load(
                workbook_paths, "binaryFile", recursiveFileLookup=True
            )
            return materialize(
                exports.parse_workbook_rows(contents, table, columns), "workbook-rows"
            )

        csv_paths = [path for path in paths if path.lower().endswith(".csv")]
        decoders = [
            (
                partial(exports.rows_of_csv_files, spark, table, columns=columns),
                csv_paths,
            ),
            (decode_workbooks, sorted(set(paths) - set(csv_paths))),
        ]
        return reduce(
            DataFrame.union,
            run_concurrently(
                spark,
                [partial(decode, inputs) for decode, inputs in decoders if inputs],
            ),
        )

    def read(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Stream incoming rows with their `source_file`. Fails if a file is missing a required column."""
        if self.file_format == "parquet":
            return read_validated_parquet(
                self._reader(warehouse.spark),
                schemas.TABLES[table],
                self._subfolder(table),
            )
        if self.file_format == "xlsx":
            return exports.parse_workbook_rows(
                self._binary_files(warehouse.spark, table), table
            )
        return self._by_way_of_parquet(warehouse, table)

    def _by_way_of_parquet(self, warehouse: Warehouse, table: str) -> DataFrame:
        """Stream rows through a Parquet staging table shared by all jobs.

        Splitting a CSV file takes two scans, which a streaming plan does not support.
        """
        spark = warehouse.spark
        schema = StructType(
            [*schemas.TABLES[table], StructField(SOURCE_FILE, StringType())]
        )
        staging = warehouse.own_table(f"decoded_{table}", schema, max_change_sets=None)
        apply_stream_to_table(
            self.new_files(spark, table),
            staging,
            prepare=lambda batch: self.load(spark, table, collect_file_uris(batch)),
        )

        rows = self._reader(spark).schema(schema).parquet(f"{staging.path}/[0-9]*")
        version = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        return rows.filter(~version.isin(staging.versions.unfinished()))

    def _binary_files(self, spark: SparkSession, table: str) -> DataFrame:
        pattern = (
            "*"
            if self.file_format == "parquet"
            else build_file_pattern(*self.file_format.split("+"))
        )
        return self._reader(spark).load(
            self._subfolder(table),
            "binaryFile",
            _BINARY_FILE_SCHEMA,
            pathGlobFilter=pattern,
        )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.max_files_per_batch,
            recursiveFileLookup=True,
            # By default Spark ignores files a week older than the newest one, which could skip copied exports.
            maxFileAge="36500d",
        )

    def _subfolder(self, table: str) -> str:
        """Return the table's subfolder as a glob, so a missing folder matches nothing instead of failing."""
        return f"{self.folder}/{{{table}}}"


def collect_file_uris(batch: DataFrame) -> list[str]:
    """Collect the file URIs from a `new_files` batch, which has at most `max_files_per_batch` rows."""
    return [uri for (uri,) in batch.collect()]


def extract_export_number() -> Column:
    """Extract the export number from a source path segment such as `export_no=2`, or null if there is none."""
    return F.regexp_extract(SOURCE_FILE, EXPORT_NUMBER_PATTERN, 1).try_cast("int")
