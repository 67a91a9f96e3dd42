"""Entry points of the streaming jobs.

Each job ingests the new files in `landing`, updates its tables in the warehouse specified by `data`, and
returns its main table. Non-streaming tables are read from `data`.
"""

from pyspark.sql import DataFrame, SparkSession

from coursemill.functions.times import PLATFORM_ZONE
from coursemill.plans.badges.rules import DEFAULT_RULES, ScoringRules
from coursemill.plans.refresh.dimensions import union_dimensions
from coursemill.sources.tables import (
    DataLocation,
    open_warehouse,
    read_table,
    read_tables,
)
from coursemill.streaming import activity, badges, log, refresh, submissions, works
from coursemill.streaming.landing import Landing


def stream_sync_all(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Update the six stored tables, retrying early-arriving submissions, and return the student works."""
    return refresh.sync_all(landing, open_warehouse(spark, data))


def waiting_submissions(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return the submissions that `stream_sync_all` has rejected and will retry, with their rejection reasons."""
    return submissions.read_pending_submissions(open_warehouse(spark, data))


def stream_sync_users(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Upsert users from successive exports, with later exports taking precedence."""
    return refresh.sync_users(landing, open_warehouse(spark, data))


def stream_sync_dimensions(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Update courses, activities, classes and enrolments from the incoming access log."""
    dimensions, _ = refresh.sync_dimensions(landing, open_warehouse(spark, data))
    return union_dimensions(dimensions)


def stream_sync_log(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Update the stored log from exports of any size. Each newer export overwrites the date range it covers."""
    return log.sync_log(landing, open_warehouse(spark, data))


def stream_learner_features(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Update the nine engagement features for each learner."""
    return badges.learner_features(
        landing, read_table(spark, data, "video_lengths"), open_warehouse(spark, data)
    )


def stream_medal_awards(
    spark: SparkSession,
    data: DataLocation,
    *,
    landing: Landing,
    rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Record each medal award once, in the micro-batch in which it is earned."""
    video_lengths, syllabus = read_tables(spark, data, "video_lengths", "syllabus")
    return badges.medal_awards(
        landing, video_lengths, syllabus, open_warehouse(spark, data), rules
    )


def stream_badges_from_exports(
    spark: SparkSession,
    data: DataLocation,
    *,
    landing: Landing,
    rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Update points, levels and medals from overlapping log exports without double-counting visits."""
    video_lengths, syllabus = read_tables(spark, data, "video_lengths", "syllabus")
    return badges.badges_from_exports(
        landing, video_lengths, syllabus, open_warehouse(spark, data), rules
    )


def stream_self_check_distribution(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Update the self-check answer counts per activity as learners post and change their answers."""
    return works.self_check_distribution(
        landing, read_table(spark, data, "users"), open_warehouse(spark, data)
    )


def stream_weekly_attendance(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Update weekly attendance, moving a resubmitted work to its new week."""
    return works.weekly_attendance(landing, open_warehouse(spark, data))


def stream_distinct_visits(
    spark: SparkSession, data: DataLocation, *, landing: Landing
) -> DataFrame:
    """Deduplicate overlapping log exports into a table with one row per visit."""
    return activity.distinct_visits(landing, open_warehouse(spark, data))


def stream_daily_class_activity(
    spark: SparkSession,
    data: DataLocation,
    *,
    landing: Landing,
    zone: str = PLATFORM_ZONE
) -> DataFrame:
    """Update the daily visit count, learner count and online time for each class."""
    return activity.daily_class_activity(landing, open_warehouse(spark, data), zone)
