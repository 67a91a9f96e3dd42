"""Self-checks: how learners rate their own work against the model solution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import is_not_blank
from coursemill.functions.times import truncate_to_seconds
from coursemill.operators.joins import lookup
from coursemill.operators.latest import greatest_per_key
from coursemill.operators.merge import UNCHANGED, UPDATED
from coursemill.plans.people.accounts import admin_flags, get_user_ids_by_name
from coursemill.plans.solutions.published import solution_details
from coursemill.schemas import WORK_KEY
from coursemill.sources.warehouse import Warehouse, store_changes

SELF_CHECK_FORM = "self_check"
# Valid form choices; the first is preselected.
SELF_CHECK_CHOICES = ("same", "different", "better", "close", "none")


def get_latest_answers(posts: DataFrame) -> DataFrame:
    """Return the latest self-check with a valid choice per sender, class and activity. `posts` may be a stream."""
    answers = posts.filter(
        (F.col("form_name") == SELF_CHECK_FORM)
        & F.col("choice").isin(*SELF_CHECK_CHOICES)
    )
    return greatest_per_key(
        answers,
        ["user_name", "class_id", "activity_id"],
        ["posted_at", "post_id", "choice"],
    )


def with_sender_id(answers: DataFrame, users: DataFrame) -> DataFrame:
    """Add `user_id` to the `get_latest_answers` output, dropping unknown users. No two names map to the same ID."""
    return lookup(answers, get_user_ids_by_name(users), "user_name", "inner").select(
        *WORK_KEY, "choice", "posted_at"
    )


def apply_self_checks(works: DataFrame, answers: DataFrame) -> DataFrame:
    """Update works with the answers from `with_sender_id`, ignoring answers with no matching work.

    `applied` flags works that matched an answer, and `action` indicates whether their values changed.
    """
    has_answer = F.col("choice").isNotNull()
    updates = {
        "self_check": F.coalesce("choice", "self_check"),
        "self_check_time": F.when(
            has_answer, truncate_to_seconds(F.col("posted_at"))
        ).otherwise(F.col("self_check_time")),
    }
    action = F.when(
        F.struct(*updates.values()) == F.struct(*updates), UNCHANGED
    ).otherwise(UPDATED)
    joined = works.join(answers, list(WORK_KEY), "left")
    return joined.withColumns(
        {**updates, "applied": has_answer, "action": action}
    ).drop("choice", "posted_at")


def store_self_checks(
    posts: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write works whose self-check changed, and return the `apply_self_checks` result for all works."""
    works = warehouse.table("student_works")
    return store_changes(
        works,
        works.meet(with_sender_id(get_latest_answers(posts), users), apply_self_checks),
    ).rows


def filter_answered_works(works: DataFrame) -> DataFrame:
    """Return works with a non-blank self-check."""
    return works.filter(is_not_blank(F.col("self_check")))


def self_check_distribution(works: DataFrame) -> DataFrame:
    """Count self-checks by activity and answer across all classes."""
    return (
        filter_answered_works(works)
        .groupBy("activity_id", "self_check")
        .agg(F.count("*").alias("answers"))
    )


def self_check_forms(
    works: DataFrame,
    users: DataFrame,
    activities: DataFrame,
    solutions: DataFrame,
    user_roles: DataFrame,
) -> DataFrame:
    """Return the form's availability and preselected answer for each work with a known user and activity.

    Administrators can edit the solution and always see the form in its initial state.
    """
    enriched_works = lookup(works, admin_flags(users, user_roles), "user_id", "inner")
    enriched_works = lookup(
        enriched_works, solution_details(activities, solutions), "activity_id", "inner"
    )
    return enriched_works.select(
        "class_id",
        "user_id",
        "activity_id",
        "course_id",
        "user_name",
        "activity_name",
        F.col("is_admin").alias("editable"),
        F.col("has_solution").alias("form_offered"),
        F.when(F.col("is_admin"), SELF_CHECK_CHOICES[0])
        .otherwise(F.col("self_check"))
        .alias("preset_choice"),
    )
