"""Course and assignment catalogs, and per-learner course progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import divide_half_up
from coursemill.operators.joins import attach_counts, lookup
from coursemill.plans.refresh.dimensions import Dimensions
from coursemill.plans.visits import ASSIGNMENT, is_activity_type
from coursemill.schemas import ACTIVITY_KEY, CLASS_USER_KEY


def with_solution_count(activities: DataFrame, solutions: DataFrame) -> DataFrame:
    """Add a `solution_count` column. Solutions without text are included in the count."""
    return attach_counts(activities, solutions, "activity_id", "solution_count")


def assignment_catalog(activities: DataFrame, solutions: DataFrame) -> DataFrame:
    """Return each assignment with its solution count."""
    assignments = activities.filter(is_activity_type(ASSIGNMENT)).select(
        *ACTIVITY_KEY, "activity_name"
    )
    return with_solution_count(assignments, solutions)


def course_catalog(
    courses: DataFrame, activities: DataFrame, solutions: DataFrame
) -> DataFrame:
    """Return each course with its assignment count and its solution count across all activity types."""
    counts = (
        with_solution_count(activities, solutions)
        .groupBy("course_id")
        .agg(
            F.count_if(is_activity_type(ASSIGNMENT)).alias("assignment_count"),
            F.sum("solution_count").alias("solution_count"),
        )
    )
    return courses.join(counts, "course_id", "left").fillna(
        0, ["assignment_count", "solution_count"]
    )


def course_overview(
    users: DataFrame, dimensions: Dimensions, works: DataFrame
) -> DataFrame:
    """Return the full class name and completion rate for each enrollment with a matching user and course.

    The activity count and completion rate are null for courses with no activities.
    """
    activity_counts = (
        dimensions["activities"]
        .groupBy("course_id")
        .agg(F.count("*").alias("activity_count"))
    )
    courses = dimensions["courses"].join(activity_counts, "course_id", "left")
    classes = lookup(dimensions["classes"], courses, "course_id", "inner")

    enrollments = attach_counts(
        dimensions["enrollment"], works, CLASS_USER_KEY, "completed"
    )
    enrollments = lookup(
        enrollments, users.select("user_id", "user_name"), "user_id", "inner"
    )
    return lookup(enrollments, classes, "class_id", "inner").select(
        "user_id",
        "class_id",
        "user_name",
        "course_id",
        F.concat("course_name", F.lit("- "), "class_name").alias("full_class_name"),
        "activity_count",
        "completed",
        divide_half_up(100 * F.col("completed"), F.col("activity_count")).alias(
            "completion_rate"
        ),
    )
