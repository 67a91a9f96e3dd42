"""Incremental counts of submissions and self-checks, where an update can move a work to a different group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.plans.progress import attendance
from coursemill.plans.solutions import self_checks
from coursemill.schemas import CLASS_USER_KEY, WORK_KEY
from coursemill.sources.layouts import BY_LEARNER
from coursemill.sources.scratch import materialize
from coursemill.sources.warehouse import Warehouse
from coursemill.streaming.landing import Landing
from coursemill.streaming.runner import (
    apply_stream_to_table,
    update_counts_incrementally,
    tune_for_batch,
)

LEARNER_WEEK_KEY = (*CLASS_USER_KEY, "iso_year", "iso_week")
ACTIVITY_ANSWER_KEY = ("activity_id", "self_check")


def weekly_attendance(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Update and return each learner's work count per ISO week, based on each work's latest submission time."""
    latest_times = (
        landing.read(warehouse, "submissions_export")
        .dropna(subset=["class_id", "submit_time"])
        .groupBy(*WORK_KEY)
        .agg(F.max("submit_time").alias("submit_time"))
    )
    aggregate = attendance.weekly_attendance
    works = warehouse.own_table(
        "submit_times", latest_times.schema, WORK_KEY, layout=BY_LEARNER
    )
    counts = warehouse.own_table(
        "weekly_attendance",
        aggregate(latest_times).schema,
        LEARNER_WEEK_KEY,
        additive=True,
    )
    apply_stream_to_table(
        latest_times,
        works,
        then=lambda batch: update_counts_incrementally(batch, counts, aggregate),
    )
    return counts.read()


def self_check_distribution(
    landing: Landing, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update and return answer counts per activity, using each work's latest posted answer or else its stored one.

    Stored answers are seeded from `student_works` on the first run. After that, each batch reads only the works
    its posts refer to. A post is counted only if its user and work exist when it arrives.
    """
    works = warehouse.table("student_works")
    if works.initial is None and not works.is_written():
        raise FileNotFoundError(
            "no table student_works, so every post would be passed over for good"
        )

    def match_posts_to_works(posts: DataFrame) -> DataFrame:
        posts = materialize(posts, "posts")
        senders = lookup(
            users, posts.select("user_name").distinct(), "user_name", "left_semi"
        )
        posted = materialize(self_checks.with_sender_id(posts, senders), "answers")
        with tune_for_batch(posted, works):
            matched = posted.join(
                works.read(matching=posted.select(*WORK_KEY)),
                list(WORK_KEY),
                "left_semi",
            )
            return materialize(
                matched.select(*WORK_KEY, F.col("choice").alias("self_check")),
                "matched-answers",
            )

    aggregate = self_checks.self_check_distribution
    initial_answers = self_checks.filter_answered_works(works.read()).select(
        *WORK_KEY, "self_check"
    )
    answers = warehouse.own_table(
        "answers",
        initial_answers.schema,
        WORK_KEY,
        initial=initial_answers,
        layout=BY_LEARNER,
    )
    answers.store_initial()
    initial_counts = aggregate(answers.read())
    counts = warehouse.own_table(
        "self_check_distribution",
        initial_counts.schema,
        ACTIVITY_ANSWER_KEY,
        initial=initial_counts,
        additive=True,
    )
    counts.store_initial()

    latest = self_checks.get_latest_answers(landing.read(warehouse, "form_posts"))
    apply_stream_to_table(
        latest,
        answers,
        prepare=match_posts_to_works,
        then=lambda batch: update_counts_incrementally(batch, counts, aggregate),
    )
    return counts.read()
