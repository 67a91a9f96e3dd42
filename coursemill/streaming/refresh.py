"""Streaming refresh of the six stored tables from export files in the landing zone.

Maintain a warehouse with either these jobs or the batch refresh, not both: streaming state only covers the
rows that the streams have processed themselves.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StructField, StructType

from coursemill.operators.latest import greatest_per_key
from coursemill.plans.refresh.dimensions import (
    SIGHTING_KEY,
    Dimensions,
    get_latest_dimension_records,
    split_dimension_records,
)
from coursemill.plans.refresh.users import USER_DETAILS, named_users
from coursemill.schemas import USERS
from coursemill.session import run_concurrently
from coursemill.sources.layouts import Layout
from coursemill.sources.stored import StoredTable
from coursemill.sources.warehouse import Warehouse
from coursemill.streaming.landing import Landing, extract_export_number
from coursemill.streaming.runner import MicroBatch, apply_stream_to_table
from coursemill.streaming.submissions import LOG_TAG, sync_student_works

_USERS_WITH_EXPORT_NO = StructType([*USERS, StructField("export_no", IntegerType())])


def sync_users(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Upsert new user exports into `users` and return the table, including each row's source `export_no`.

    Files under `export_no=2` take precedence over those under `export_no=1`, regardless of ingestion order.
    Files without an export number have the lowest precedence.
    """
    exported = named_users(landing.read(warehouse, "users_export")).withColumn(
        "export_no", extract_export_number()
    )
    users = warehouse.table("users")
    users.store_initial()
    table = warehouse.own_table(
        "users", _USERS_WITH_EXPORT_NO, users.key, layout=users.layout
    )
    apply_stream_to_table(
        greatest_per_key(exported, table.key, ["export_no", *USER_DETAILS]), table
    )
    return table.read()


def sync_dimensions(
    landing: Landing, warehouse: Warehouse
) -> tuple[Dimensions, StoredTable]:
    """Upsert courses, activities, classes and enrolments from new log files.

    Returns the four dimensions and the combined dimension records table, which holds each batch's updates to them.
    """
    updates = get_latest_dimension_records(landing.read(warehouse, "access_log"))
    # The aggregation sorts rows by table, so small pages let each dimension skip most other rows in a batch.
    layout = Layout(index_by=SIGHTING_KEY[:1])
    dimension_records = warehouse.own_table(
        "log_sightings", updates.schema, SIGHTING_KEY, layout=layout
    )
    tables = {name: warehouse.table(name) for name in split_dimension_records(updates)}

    def upsert_dimensions(batch: MicroBatch) -> None:
        changes = split_dimension_records(batch.changes)
        tag = LOG_TAG + batch.tag
        run_concurrently(
            warehouse.spark,
            [partial(tables[name].apply, changes[name], tag) for name in tables],
        )

    run_concurrently(
        warehouse.spark, [table.store_initial for table in tables.values()]
    )
    apply_stream_to_table(updates, dimension_records, then=upsert_dimensions)
    return {name: table.read() for name, table in tables.items()}, dimension_records


def sync_all(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Ingest all new users, log rows and submissions from the landing zone, and return `student_works`."""
    upstream_steps = [
        partial(sync_users, landing, warehouse),
        partial(sync_dimensions, landing, warehouse),
    ]
    _, (dimensions, dimension_records) = run_concurrently(
        warehouse.spark, upstream_steps
    )
    return sync_student_works(landing, dimensions, dimension_records, warehouse)
