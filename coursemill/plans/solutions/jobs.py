"""Entry points for the solution and self-check jobs."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.plans.refresh.dimensions import read_dimensions
from coursemill.plans.solutions import audit, edits, published, self_checks
from coursemill.schemas import WORK_KEY
from coursemill.sources.tables import (
    DataLocation,
    open_warehouse,
    read_table,
    read_tables,
)


def apply_self_checks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Update stored works with the posted self-check answers and return every work's answer."""
    posts, users = read_tables(spark, data, "form_posts", "users")
    works = self_checks.store_self_checks(posts, users, open_warehouse(spark, data))
    return works.select(*WORK_KEY, "self_check", "self_check_time", "applied")


def upsert_solutions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Upsert the posted solution edits and return every solution with its merge action."""
    return edits.store_edits(
        read_table(spark, data, "form_posts"), open_warehouse(spark, data)
    )


def solution_details(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each activity with the solution text shown to learners."""
    return published.solution_details(
        *read_tables(spark, data, "activities", "solutions")
    )


def solution_editor_context(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each activity with its course name and the initial draft for the solution editor."""
    activities, solutions = read_tables(spark, data, "activities", "solutions")
    courses = read_dimensions(spark, data, "courses")["courses"]
    return published.solution_editor_context(activities, courses, solutions)


def solution_backlog(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return assignments with learners waiting for a solution, ranked by priority within each course."""
    tables = read_tables(spark, data, "activities", "solutions", "student_works")
    return published.solution_backlog(*tables)


def self_check_forms(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the self-check form's availability and preselected answer for each work."""
    table_names = ("student_works", "users", "activities", "solutions", "user_roles")
    return self_checks.self_check_forms(*read_tables(spark, data, *table_names))


def self_check_distribution(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count self-checks by activity and answer."""
    return self_checks.self_check_distribution(read_table(spark, data, "student_works"))


def form_post_audit(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each form post with its outcome or rejection reason, and whether an administrator sent it."""
    return audit.form_post_audit(
        *read_tables(spark, data, "form_posts", "users", "user_roles", "student_works")
    )
