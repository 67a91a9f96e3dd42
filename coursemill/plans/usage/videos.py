"""Video watch ratio and engagement metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import sum_if
from coursemill.operators.quantiles import quantile, value_counts
from coursemill.plans.visits import (
    REWATCH_VIEWS,
    VIDEO,
    is_high_watch,
    is_activity_type,
    filter_visits,
    with_video_length,
)
from coursemill.schemas import ACTIVITY_KEY, LEARNER_KEY


def _filter_video_views(log_df: DataFrame) -> DataFrame:
    return filter_visits(log_df).filter(is_activity_type(VIDEO))


def watch_ratio(log_df: DataFrame, video_lengths_df: DataFrame) -> DataFrame:
    """Return each view with its ratio of watch duration to video length. The ratio can exceed 1."""
    return with_video_length(_filter_video_views(log_df), video_lengths_df).select(
        *LEARNER_KEY,
        "activity_id",
        "entered_ms",
        "duration_s",
        "length_s",
        F.try_divide("duration_s", "length_s").alias("ratio"),
        is_high_watch().alias("high_watch"),
    )


def video_engagement(log_df: DataFrame, video_lengths_df: DataFrame) -> DataFrame:
    """Aggregate viewer, rewatcher and watch duration metrics per video across all classes."""
    views_df = _filter_video_views(log_df)
    viewer_counts_df = (
        views_df.groupBy(*ACTIVITY_KEY, "user_id")
        .agg(F.count("*").alias("views"))
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("viewers"),
            F.count_if(F.col("views") >= REWATCH_VIEWS).alias("rewatchers"),
        )
    )
    watch_stats_df = (
        with_video_length(
            value_counts(views_df, ACTIVITY_KEY, "duration_s"), video_lengths_df
        )
        .groupBy(*ACTIVITY_KEY, "length_s")
        .agg(
            F.sum("frequency").alias("views"),
            F.sum(F.col("frequency") * F.col("duration_s")).alias("total_s"),
            sum_if(is_high_watch(), "frequency").alias("high_watch_views"),
            F.try_divide(quantile("duration_s", 0.5), "length_s").alias("median_ratio"),
        )
    )
    return watch_stats_df.join(viewer_counts_df, list(ACTIVITY_KEY)).select(
        *ACTIVITY_KEY,
        "views",
        "total_s",
        "viewers",
        "rewatchers",
        "length_s",
        "high_watch_views",
        "median_ratio",
    )
