"""Entry points for the usage reports."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.functions.times import PLATFORM_ZONE
from coursemill.plans.usage import audience, durations, sittings, videos
from coursemill.sources.tables import DataLocation, read_table, read_tables


def corrected_visits(
    spark: SparkSession, data: DataLocation, *, zone: str = PLATFORM_ZONE
) -> DataFrame:
    """Return visits with recomputed leave times and formatted local timestamps, excluding short visits."""
    return durations.corrected_visits(read_table(spark, data, "access_log"), zone)


def duration_profile(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compute each learner's visit duration statistics for videos, assignments and discussions."""
    return durations.compute_duration_stats(read_table(spark, data, "access_log"))


def approx_duration_quartiles(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate visit duration quartiles per course and activity type."""
    return durations.estimate_duration_quartiles(read_table(spark, data, "access_log"))


def watch_ratio(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each video view with the ratio of its duration to the video length."""
    return videos.watch_ratio(*read_tables(spark, data, "access_log", "video_lengths"))


def video_engagement(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each video's viewers, repeat viewers and viewers who watched more than half of it."""
    return videos.video_engagement(
        *read_tables(spark, data, "access_log", "video_lengths")
    )


def study_sessions(
    spark: SparkSession, data: DataLocation, *, max_gap_ms: int = 1_800_000
) -> DataFrame:
    """Sessionize each learner's visits, using a 30-minute inactivity gap by default."""
    return sittings.sessionize_visits(read_table(spark, data, "access_log"), max_gap_ms)


def online_time_without_overlap(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Compare each learner's summed visit time with their non-overlapping online time, to audit online points."""
    return sittings.compute_online_time_without_overlap(
        read_table(spark, data, "access_log")
    )


def effort_before_submission(
    spark: SparkSession, data: DataLocation, *, zone: str = PLATFORM_ZONE
) -> DataFrame:
    """Return each work with the time spent on its assignment and the last video viewed before submission."""
    return sittings.compute_effort_before_submission(
        *read_tables(spark, data, "student_works", "access_log"), zone
    )


def usage_rollup(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Roll up visits, users and time by activity type at class, course and platform level."""
    return audience.usage_rollup(read_table(spark, data, "access_log"))


def weekly_retention(
    spark: SparkSession, data: DataLocation, *, zone: str = PLATFORM_ZONE
) -> DataFrame:
    """Compute weekly cohort retention for each course."""
    return audience.weekly_retention(read_table(spark, data, "access_log"), zone)


def approx_active_users(
    spark: SparkSession, data: DataLocation, *, zone: str = PLATFORM_ZONE
) -> DataFrame:
    """Estimate active users per course and month, with totals."""
    return audience.estimate_active_users(read_table(spark, data, "access_log"), zone)


def approx_platform_top_percent(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each user's platform-wide top-percent rank by online time."""
    return audience.estimate_platform_top_percent(read_table(spark, data, "access_log"))
