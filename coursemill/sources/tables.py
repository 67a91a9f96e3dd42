"""Locate a job's input tables in any supported format and read them with their declared schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill import schemas
from coursemill.session import run_concurrently
from coursemill.sources import exports, files
from coursemill.sources.parquet_files import read_parquet
from coursemill.sources.scratch import materialize, new_scratch_path
from coursemill.sources.stored_log import ENTERED_DATE, StoredLog
from coursemill.sources.warehouse import Warehouse

FORMATS = ("parquet", "xlsx", "csv")
# These two tables use different file names in the data directory to distinguish them from exports.
FILE_NAMES = {"users": "stored_users", "activities": "stored_activities"}


@dataclass(frozen=True)
class Locations:
    """Table locations for a job. Every job also accepts a plain path as shorthand for `Locations(path)`.

    `folder` contains each table as a file or directory named `<table>.parquet`, `.xlsx` or `.csv`.
    `paths` overrides the location of individual tables; any other extension is read as Parquet. `encodings` overrides
    the default encoding of a table's CSV files. `warehouse` is where jobs write tables; once a table exists there,
    all jobs read it from the warehouse.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    encodings: Mapping[str, str] = field(default_factory=dict)
    warehouse: str | None = None

    def __post_init__(self) -> None:
        if unknown := sorted({*self.paths, *self.encodings} - set(schemas.TABLES)):
            raise ValueError(
                f"unknown tables {', '.join(unknown)}; choose from {', '.join(schemas.TABLES)}"
            )


DataLocation = str | Locations


def find_table(
    spark: SparkSession, data: DataLocation, name: str, days: Column | None = None
) -> DataFrame | None:
    """Read a table from the warehouse, falling back to its source files. Return None if neither exists.

    If the table is partitioned by `entered_date` (the UTC entry date), the `days` predicate prunes partitions.
    """
    locations = _to_locations(data)
    days = F.lit(True) if days is None else days
    if locations.warehouse and name == "access_log":
        access_log = StoredLog(spark, locations.warehouse)
        if access_log.exports.is_written():
            return access_log.read().filter(days).select(*schemas.ACCESS_LOG.names)
    elif locations.warehouse:
        table = Warehouse(spark, locations.warehouse).table(name)
        if table.is_written():
            return table.read()
    return _read_from_files(spark, locations, name, {ENTERED_DATE: days})


def read_table(
    spark: SparkSession, data: DataLocation, name: str, days: Column | None = None
) -> DataFrame:
    """Read a required table with `find_table`, raising FileNotFoundError if it does not exist."""
    df = find_table(spark, data, name, days)
    if df is None:
        raise FileNotFoundError(f"no table {FILE_NAMES.get(name, name)} in {data}")
    return df


def read_tables(
    spark: SparkSession, data: DataLocation, *names: str
) -> list[DataFrame]:
    """Read multiple tables, listing and validating their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data, name) for name in names]
    )


def with_warehouse(spark: SparkSession, data: DataLocation) -> Locations:
    """Return locations with a warehouse, defaulting to a new scratch directory so that the job acts as a dry run."""
    locations = _to_locations(data)
    return replace(
        locations, warehouse=locations.warehouse or new_scratch_path(spark, "warehouse")
    )


def open_warehouse(spark: SparkSession, data: DataLocation) -> Warehouse:
    """Open the warehouse resolved by `with_warehouse`, seeding its tables from source files where available."""
    locations = with_warehouse(spark, data)
    return Warehouse(
        spark, locations.warehouse, cache(partial(_read_from_files, spark, locations))
    )


def _to_locations(data: DataLocation) -> Locations:
    return data if isinstance(data, Locations) else Locations(str(data))


def _find_table_path(
    spark: SparkSession, locations: Locations, name: str
) -> str | None:
    if name in locations.paths or locations.folder is None:
        return locations.paths.get(name)
    stem = f"{locations.folder.rstrip('/')}/{FILE_NAMES.get(name, name)}"
    return next(
        (
            path
            for extension in FORMATS
            if files.exists(spark, path := f"{stem}.{extension}")
        ),
        None,
    )


def _read_from_files(
    spark: SparkSession,
    locations: Locations,
    name: str,
    folders: Mapping[str, Column] | None = None,
) -> DataFrame | None:
    path = _find_table_path(spark, locations, name)
    if path is None:
        return None
    # Parse once, as jobs may scan a table several times. This also surfaces malformed files before any write.
    match path.rstrip("/").rpartition(".")[2].lower():
        case "xlsx":
            return materialize(exports.load_workbooks(spark, name, path), name)
        case "csv":
            return exports.load_csv(spark, name, path, locations.encodings.get(name))
        case _:
            return read_parquet(spark, path, schemas.TABLES[name], folders)
