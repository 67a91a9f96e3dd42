"""Visit definitions shared by all jobs that compute learning metrics from the access log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup

VIDEO = "video"
ASSIGNMENT = "assignment"
DISCUSSION = "discussion"

# Log entries lasting five seconds or less are treated as accidental clicks.
SHORT_VISIT_S = 5
# A high-watch view lasts more than half the video's length. A video viewed at least twice counts as rewatched.
HIGH_WATCH_SHARE = 0.5
REWATCH_VIEWS = 2


def filter_visits(log_df: DataFrame) -> DataFrame:
    """Keep log rows that have a `class_id` and last longer than `SHORT_VISIT_S`. Rows are not deduplicated."""
    return log_df.filter(
        F.col("class_id").isNotNull() & (F.col("duration_s") > SHORT_VISIT_S)
    )


def filter_timed_visits(log_df: DataFrame) -> DataFrame:
    """Keep visits with a non-null entry timestamp."""
    return filter_visits(log_df).filter(F.col("entered_ms").isNotNull())


def is_activity_type(activity_type: str) -> Column:
    """Return a predicate for an exact match on `activity_type`."""
    return F.col("activity_type") == activity_type


def leave_time_ms() -> Column:
    """Compute a visit's end time in milliseconds from its entry time and duration."""
    return F.col("entered_ms") + 1000 * F.col("duration_s")


def with_video_length(df: DataFrame, video_lengths_df: DataFrame) -> DataFrame:
    """Add `length_s`, the maximum length listed for the row's activity, or null if there is no match."""
    max_lengths_df = video_lengths_df.groupBy("activity_id").agg(
        F.max("length_s").alias("length_s")
    )
    return lookup(df, max_lengths_df, "activity_id")


def with_length_for_video_visits(
    df: DataFrame, video_lengths_df: DataFrame
) -> DataFrame:
    """Add `length_s` to video visits. All other rows bypass the join and get null."""
    non_video_df = df.filter(~F.col("activity_type").eqNullSafe(VIDEO))
    return with_video_length(
        df.filter(is_activity_type(VIDEO)), video_lengths_df
    ).unionByName(non_video_df, allowMissingColumns=True)


def is_high_watch() -> Column:
    """Return whether a visit lasted over half of `length_s`. Always true for length 0 and false for a null length."""
    return F.coalesce(
        F.col("duration_s") > HIGH_WATCH_SHARE * F.col("length_s"), F.lit(False)
    )
