"""Entry points for the refresh jobs.

Tables are stored in the warehouse configured in `data`. If none is configured, the jobs write to a new directory
under `spark.checkpoint.dir`, which allows a safe dry run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.operators.unions import union_with_label
from coursemill.plans.refresh import (
    daily,
    date_range,
    dimensions,
    name_history,
    quality,
    submissions,
    transfer,
    users,
)
from coursemill.sources.database import Database
from coursemill.sources.scratch import new_scratch_path
from coursemill.sources.stored_log import ENTERED_DATE, Export, StoredLog
from coursemill.sources.tables import (
    DataLocation,
    open_warehouse,
    read_table,
    read_tables,
    with_warehouse,
)

EMPTY_MAPPING: Mapping[str, str] = MappingProxyType({})


def sync_all(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Run the daily refresh: merge the three exports into the six warehouse tables and return change counts."""
    exports = read_tables(
        spark, data, "users_export", "access_log", "submissions_export"
    )
    return daily.refresh_all(*exports, open_warehouse(spark, data))


def sync_users(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsert the user export into the users table and return each user with its merge action."""
    return users.refresh_users(
        read_table(spark, data, "users_export"), open_warehouse(spark, data)
    ).rows


def sync_dimensions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Refresh the course, activity, class and enrolment dimensions from the log and return their rows."""
    log = read_table(spark, data, "access_log")
    warehouse = open_warehouse(spark, data)
    return dimensions.union_dimensions(
        {
            name: warehouse.read(name)
            for name in dimensions.refresh_dimensions(log, warehouse)
        }
    )


def dimension_changes(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Refresh courses, activities, classes and enrolments, and return only changed rows with their previous names."""
    return dimensions.refresh_and_list_changes(
        read_table(spark, data, "access_log"), open_warehouse(spark, data)
    )


def sync_student_works(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsert valid submissions into `student_works`, quarantine invalid ones, and return the works."""
    export, log = read_tables(spark, data, "submissions_export", "access_log")
    warehouse = open_warehouse(spark, data)
    return submissions.refresh_student_works(
        export, dimensions.merge_dimensions(log, warehouse), warehouse
    ).rows


def rejected_submissions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Quarantine and return submissions with an unknown class, course, enrolment or activity."""
    export, log = read_tables(spark, data, "submissions_export", "access_log")
    warehouse = open_warehouse(spark, data)
    return submissions.quarantine(
        export, dimensions.merge_dimensions(log, warehouse), warehouse
    )


def changed_submissions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return exported submissions that are new or differ from the stored rows."""
    return submissions.changed_submissions(
        *read_tables(spark, data, "submissions_export", "student_works")
    )


def export_quality_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the rows in each export that the cleaning rules would drop or need to resolve."""
    exports = read_tables(
        spark, data, "access_log", "users_export", "submissions_export"
    )
    return quality.export_quality_report(*exports)


def broken_references(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return missing users and activities that are referenced by stored works, roles or solutions."""
    table_names = ("users", "activities", "student_works", "user_roles", "solutions")
    return quality.broken_references(*read_tables(spark, data, *table_names))


def withdrawn_records(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return stored users, activities and works that are no longer exported, with counts of affected works."""
    sources = {
        "users": "users_export",
        "activities": "access_log",
        "student_works": "submissions_export",
    }
    stored = read_tables(spark, data, *sources)
    exports = read_tables(spark, data, *sources.values())
    return quality.withdrawn_records(
        dict(zip(sources, stored)), dict(zip(sources, exports))
    )


def activity_name_history(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each activity's name history with the validity period of each version."""
    return name_history.activity_name_history(read_table(spark, data, "access_log"))


def sync_log(
    spark: SparkSession,
    data: DataLocation,
    *,
    export_no: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Store a log export partitioned by date, replacing dates in [`start`, `end`), and return daily record counts.

    By default, the export gets the next export number and replaces all dates. All subsequent jobs read the stored log.
    """
    data = with_warehouse(spark, data)
    log = StoredLog(spark, data.warehouse)
    export = Export(log.next_number() if export_no is None else export_no, start, end)
    log.add(read_table(spark, replace(data, warehouse=None), "access_log"), export)
    return (
        log.read().groupBy(ENTERED_DATE, "export_no").agg(F.count("*").alias("records"))
    )


def export_date_range(
    spark: SparkSession,
    data: DataLocation,
    *,
    start: str | None = "2021-1-1",
    end: str | None = "2021-11-12",
    export_dir: str | None = None,
) -> DataFrame:
    """Export and return the log rows in [`start`, `end`).

    For a date-partitioned log, such as the stored log, partition pruning limits the scan to those dates.
    """
    log = read_table(
        spark, data, "access_log", date_range.date_partition_filter(start, end)
    )
    filtered_log = date_range.filter_date_range(log, start, end)
    return date_range.write_export(
        filtered_log, export_dir or new_scratch_path(spark, "log-export")
    )


def import_tables(
    spark: SparkSession,
    data: DataLocation,
    *,
    url: str,
    properties: Mapping[str, str] = EMPTY_MAPPING,
    mapping: Mapping[str, str] = EMPTY_MAPPING,
    names: Sequence[str] = transfer.IMPORTED_TABLES,
) -> DataFrame:
    """Load tables into the warehouse from the SQL database at the JDBC `url`.

    `mapping` overrides table and column names in the database, e.g. {"users": "Users", "users.user_id": "UserID"}.
    """
    return transfer.import_tables(
        Database(spark, url, properties), names, mapping, open_warehouse(spark, data)
    )


def publish_tables(
    spark: SparkSession,
    data: DataLocation,
    *,
    url: str,
    properties: Mapping[str, str] = EMPTY_MAPPING,
    mapping: Mapping[str, str] = EMPTY_MAPPING,
    names: Sequence[str] = transfer.PUBLISHED_TABLES,
    site_columns: Sequence[str] = transfer.SITE_COLUMNS,
    list_keys: bool = False,
) -> DataFrame:
    """Sync the warehouse tables to a SQL database, sending only changed rows.

    See `import_tables` for `mapping`. Columns in `site_columns` are never written. Returns change counts per
    table, or one row per change if `list_keys` is set.
    """
    tables = {
        name: df.drop(*site_columns)
        for name, df in zip(names, read_tables(spark, data, *names))
    }
    changes = transfer.publish_tables(tables, Database(spark, url, properties), mapping)
    return (
        union_with_label(changes, "table_name")
        if list_keys
        else transfer.count_changes(changes)
    )
