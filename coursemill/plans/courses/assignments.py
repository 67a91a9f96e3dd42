"""Reports on submission order, missing assignments and the assignment funnel."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import is_not_blank
from coursemill.operators.joins import attach_counts, lookup, filter_by_values
from coursemill.operators.ranking import number_rows
from coursemill.operators.skew import many_to_many_join
from coursemill.plans.courses.catalog import with_solution_count
from coursemill.plans.refresh.dimensions import Dimensions
from coursemill.plans.visits import ASSIGNMENT, is_activity_type, filter_visits
from coursemill.schemas import ACTIVITY_KEY, WORK_KEY

CLASS_ACTIVITY_KEY = ("class_id", "activity_id")


def student_works_report(
    works: DataFrame,
    activities: DataFrame,
    solutions: DataFrame,
    class_id: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return submissions for known activities with their submission rank in the class, sorted by learner and time.

    Null submit times rank first, and ties are broken by ascending `user_id`. The filters do not affect the ranks.
    """
    works = filter_by_values(works, class_id=class_id).select(
        *WORK_KEY, "submit_time", "self_check", "self_check_time"
    )
    ranked = filter_by_values(
        number_rows(works, CLASS_ACTIVITY_KEY, ["submit_time", "user_id"]),
        user_id=user_id,
    )
    return (
        lookup(
            ranked, with_solution_count(activities, solutions), "activity_id", "inner"
        )
        .select(
            "class_id",
            "user_id",
            "activity_id",
            "course_id",
            "activity_name",
            "submit_time",
            "self_check",
            "self_check_time",
            F.col("group_size").alias("person_completed"),
            F.col("place").alias("submit_rank"),
            "solution_count",
        )
        .orderBy("class_id", "user_id", "submit_time", "activity_id", "course_id")
    )


def missing_assignments(dimensions: Dimensions, works: DataFrame) -> DataFrame:
    """Return each enrolled learner's unsubmitted assignments, with the number of classmates who submitted each."""
    assignments = (
        dimensions["activities"]
        .filter(is_activity_type(ASSIGNMENT))
        .select(*ACTIVITY_KEY, "activity_name")
    )
    class_assignments = lookup(
        dimensions["classes"].select("class_id", "course_id"),
        assignments,
        "course_id",
        "inner",
    )
    class_assignments = attach_counts(
        class_assignments, works, CLASS_ACTIVITY_KEY, "classmates_done"
    )
    expected_submissions = many_to_many_join(
        dimensions["enrollment"], class_assignments, "class_id"
    )
    return expected_submissions.join(works, list(WORK_KEY), "left_anti").select(
        "class_id",
        "user_id",
        "activity_id",
        "course_id",
        "activity_name",
        "classmates_done",
    )


def assignment_funnel(log: DataFrame, works: DataFrame) -> DataFrame:
    """Count the learners who opened, submitted and self-checked each assignment, per class."""
    open_events = (
        filter_visits(log)
        .filter(is_activity_type(ASSIGNMENT))
        .select(*WORK_KEY, F.lit(True).alias("opening"))
    )
    submissions = works.select(
        *WORK_KEY, is_not_blank(F.col("self_check")).alias("checked")
    )
    per_user = (
        open_events.unionByName(submissions, allowMissingColumns=True)
        .groupBy(*WORK_KEY)
        .agg(F.count("opening").alias("openings"), F.max("checked").alias("checked"))
    )
    has_opened = F.col("openings") > 0
    has_submitted = F.col("checked").isNotNull()
    return per_user.groupBy(*CLASS_ACTIVITY_KEY).agg(
        F.sum("openings").alias("openings"),
        F.count_if(has_opened).alias("opened"),
        F.count_if(has_submitted).alias("submitted"),
        F.count_if(has_opened & ~has_submitted).alias("opened_only"),
        F.count_if(has_submitted & ~has_opened).alias("submitted_only"),
        F.count_if("checked").alias("self_checked"),
    )
