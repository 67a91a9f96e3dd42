"""Entry points for the course and assignment reports."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators.joins import filter_by_values
from coursemill.plans.courses import ad_hoc, assignments, catalog
from coursemill.plans.refresh.dimensions import find_or_derive, read_dimensions
from coursemill.schemas import TABLES
from coursemill.sources.tables import FILE_NAMES, DataLocation, read_table, read_tables

# Queries can reference a table by its table name or its file name.
_TABLE_NAMES_BY_ALIAS = {
    alias: name for name in TABLES for alias in (name, FILE_NAMES.get(name, name))
}


def course_overview(
    spark: SparkSession, data: DataLocation, *, user_name: str | None = None
) -> DataFrame:
    """List each user's classes with the full class name, activity count and completion rate."""
    users, works = read_tables(spark, data, "users", "student_works")
    dimensions = read_dimensions(
        spark, data, "courses", "activities", "classes", "enrollment"
    )
    return catalog.course_overview(
        filter_by_values(users, user_name=user_name), dimensions, works
    )


def course_catalog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each course with its assignment and solution counts."""
    courses = read_dimensions(spark, data, "courses")["courses"]
    return catalog.course_catalog(
        courses, *read_tables(spark, data, "activities", "solutions")
    )


def assignment_catalog(
    spark: SparkSession, data: DataLocation, *, course_id: int | None = None
) -> DataFrame:
    """List each course's assignments with their solution counts."""
    activities, solutions = read_tables(spark, data, "activities", "solutions")
    return catalog.assignment_catalog(
        filter_by_values(activities, course_id=course_id), solutions
    )


def student_works_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    class_id: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """List each submission with its rank by submit time and the activity's completion and solution counts."""
    tables = read_tables(spark, data, "student_works", "activities", "solutions")
    return assignments.student_works_report(*tables, class_id, user_id)


def missing_assignments(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the assignments each enrolled learner has not submitted."""
    dimensions = read_dimensions(spark, data, "activities", "classes", "enrollment")
    return assignments.missing_assignments(
        dimensions, read_table(spark, data, "student_works")
    )


def assignment_funnel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the learners who opened, submitted and self-checked each assignment, per class."""
    return assignments.assignment_funnel(
        *read_tables(spark, data, "access_log", "student_works")
    )


def bound_sql_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    sql: str = ad_hoc.COMPLETION_COUNTS_SQL,
    parameters: Mapping[str, object] = ad_hoc.COMPLETION_COUNTS_PARAMETERS,
) -> DataFrame:
    """Run SQL with named parameters over the stored tables; defaults to completion counts per assignment."""
    # Loading a large table requires listing its files, so load only the tables named in the query text.
    tokens = set(re.findall(r"\w+", sql.lower()))
    referenced = {
        alias: find_or_derive(spark, data, name)
        for alias, name in _TABLE_NAMES_BY_ALIAS.items()
        if alias in tokens
    }
    tables = {alias: df for alias, df in referenced.items() if df is not None}
    return ad_hoc.run_sql(spark, tables, sql, parameters)
