"""Published solutions for each activity and the backlog of missing solutions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import has_text, is_not_blank
from coursemill.operators.joins import lookup
from coursemill.operators.ranking import number_rows
from coursemill.plans.visits import ASSIGNMENT, is_activity_type
from coursemill.schemas import ACTIVITY_KEY


def get_first_solutions(solutions: DataFrame) -> DataFrame:
    """Return each activity's published solution (the one with the lowest ID) with an `is_usable` flag.

    `is_usable` is aggregated separately so that queries needing only the flag avoid shuffling the text.
    """
    return solutions.groupBy("activity_id").agg(
        F.min("solution_id").alias("solution_id"),
        F.min_by("post_text", "solution_id").alias("post_text"),
        F.min_by(has_text(F.col("post_text")), "solution_id").alias("is_usable"),
    )


def solution_details(activities: DataFrame, solutions: DataFrame) -> DataFrame:
    """Return each activity with the solution text shown to learners, or an empty string if it has no solution."""
    return lookup(activities, get_first_solutions(solutions), "activity_id").select(
        *ACTIVITY_KEY,
        "activity_name",
        F.when(F.col("solution_id").isNull(), "")
        .otherwise(F.col("post_text"))
        .alias("post_text"),
        F.col("is_usable").eqNullSafe(True).alias("has_solution"),
    )


def solution_editor_context(
    activities: DataFrame, courses: DataFrame, solutions: DataFrame
) -> DataFrame:
    """Return the course name, activity name and initial solution draft for each activity in a known course."""
    course_activities = lookup(activities, courses, "course_id", "inner")
    return lookup(
        course_activities, get_first_solutions(solutions), "activity_id"
    ).select(
        *ACTIVITY_KEY,
        "course_name",
        "activity_name",
        "solution_id",
        F.col("post_text").alias("draft_text"),
    )


def solution_backlog(
    activities: DataFrame, solutions: DataFrame, works: DataFrame
) -> DataFrame:
    """Rank each course's assignments without a usable solution by the number of works awaiting a self-check."""
    assignments = activities.filter(is_activity_type(ASSIGNMENT))
    missing_solutions = (
        lookup(assignments, get_first_solutions(solutions), "activity_id")
        .filter(~F.col("is_usable").eqNullSafe(True))
        .select(
            *ACTIVITY_KEY,
            F.when(F.col("solution_id").isNull(), "missing")
            .otherwise("empty")
            .alias("reason"),
        )
    )
    pending_counts = (
        works.filter(~is_not_blank(F.col("self_check")))
        .groupBy("activity_id")
        .agg(F.count("*").alias("waiting"), F.min("submit_time").alias("waiting_since"))
    )
    backlog = lookup(missing_solutions, pending_counts, "activity_id", "inner")
    ranked = number_rows(
        backlog, ["course_id"], [F.desc("waiting"), "activity_id"], sized_by=assignments
    )
    return ranked.select(*backlog.columns, F.col("place").cast("int").alias("priority"))
