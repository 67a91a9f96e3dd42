"""Visit interval analysis: sessionization, non-overlapping online time and effort before submission."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div
from coursemill.functions.times import PLATFORM_ZONE, timestamp_ntz_to_epoch_ms
from coursemill.operators.joins import lookup
from coursemill.operators.skew import apply_by_group_size
from coursemill.operators.timeline import with_running_aggregates
from coursemill.plans.badges.rules import DEFAULT_RULES, ScoringRules
from coursemill.plans.visits import (
    VIDEO,
    is_activity_type,
    leave_time_ms,
    filter_timed_visits,
)
from coursemill.schemas import CLASS_USER_KEY, LEARNER_KEY, WORK_KEY


def sessionize_visits(log: DataFrame, max_gap_ms: int = 1_800_000) -> DataFrame:
    """Return each learner's sessions. A visit starting over `max_gap_ms` after all prior visits end opens a new one."""
    if max_gap_ms <= 0:
        raise ValueError("max_gap_ms must be positive")

    def assign_sessions(visits: DataFrame) -> DataFrame:
        learner_window = Window.partitionBy(*LEARNER_KEY).orderBy("entered_ms")
        preceding_window = learner_window.rowsBetween(Window.unboundedPreceding, -1)
        running_window = learner_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        flagged = visits.withColumn(
            "after_break",
            F.col("entered_ms") - F.max("left_ms").over(preceding_window) > max_gap_ms,
        )
        return flagged.withColumn(
            "session_no", F.count_if("after_break").over(running_window) + 1
        )

    def assign_sessions_by_bucket(visits: DataFrame) -> DataFrame:
        # Visits starting in the same `max_gap_ms`-wide time bucket always share a session, so only the buckets
        # need session numbers. The bucket count per learner is bounded by the log's time range.
        visits = visits.withColumn("slot", floor_div(F.col("entered_ms"), max_gap_ms))
        buckets = visits.groupBy(*LEARNER_KEY, "slot").agg(
            F.min("entered_ms").alias("entered_ms"), F.max("left_ms").alias("left_ms")
        )
        return lookup(
            visits,
            assign_sessions(buckets).select(*LEARNER_KEY, "slot", "session_no"),
            [*LEARNER_KEY, "slot"],
        )

    def aggregate_sessions(sessionized: DataFrame) -> DataFrame:
        return sessionized.groupBy(*LEARNER_KEY, "session_no").agg(
            F.min("entered_ms").alias("start_ms"),
            F.max("left_ms").alias("end_ms"),
            F.count("*").alias("visits"),
            F.count_distinct("activity_id").alias("activities"),
            F.sum("duration_s").alias("total_s"),
        )

    return apply_by_group_size(
        filter_timed_visits(log).withColumn("left_ms", leave_time_ms()),
        LEARNER_KEY,
        whole=lambda visits: aggregate_sessions(assign_sessions(visits)),
        split=lambda visits: aggregate_sessions(assign_sessions_by_bucket(visits)),
        deal=True,
    )


def compute_online_time_without_overlap(
    log: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each learner's summed visit time and non-overlapping online time, with the online points for each."""
    visits = filter_timed_visits(log).withColumn("left_ms", leave_time_ms())
    running_stats = with_running_aggregates(
        visits, LEARNER_KEY, ["entered_ms"], {"left_ms": F.max, "duration_s": F.sum}
    )
    non_overlapping_ms = F.greatest(
        F.col("left_ms") - F.greatest("entered_ms", "left_ms_before"), F.lit(0)
    )
    totals = running_stats.groupBy(*LEARNER_KEY).agg(
        (1000 * F.sum("duration_s")).alias("summed_ms"),
        F.sum(non_overlapping_ms).alias("covered_ms"),
    )
    ms_per_point = 1000 * rules.online_seconds_per_point
    return totals.withColumns(
        {
            f"{metric}_points": F.floor(F.col(f"{metric}_ms") / ms_per_point)
            for metric in ("summed", "covered")
        }
    )


def compute_effort_before_submission(
    works: DataFrame, log: DataFrame, zone: str = PLATFORM_ZONE
) -> DataFrame:
    """Return activity visit totals and the last video opened as of submission, for each work with a `submit_time`."""
    visits = filter_timed_visits(log)
    submitted_ms = timestamp_ntz_to_epoch_ms(F.col("submit_time"), zone)
    submissions = works.filter(F.col("submit_time").isNotNull()).select(
        *WORK_KEY, submitted_ms.alias("at_ms")
    )
    effort = (
        lookup(visits, submissions, WORK_KEY, "inner")
        .filter(F.col("entered_ms") <= F.col("at_ms"))
        .groupBy(*WORK_KEY)
        .agg(
            F.count("*").alias("visits_before"),
            F.sum("duration_s").alias("seconds_before"),
        )
    )
    return (
        _asof_join_last_video(submissions, visits)
        .join(effort, list(WORK_KEY), "left")
        .fillna(0, ["visits_before", "seconds_before"])
        .select(*effort.columns, "last_video_id", "last_video_ms")
    )


def _asof_join_last_video(submissions: DataFrame, visits: DataFrame) -> DataFrame:
    """As-of join submissions to the latest video view, using a union and running max to avoid a many-to-many join."""
    views = visits.filter(is_activity_type(VIDEO)).select(
        *CLASS_USER_KEY,
        F.col("entered_ms").alias("at_ms"),
        F.struct("entered_ms", "activity_id").alias("video"),
    )
    # Only submissions have an activity_id here. Nulls sort first, so views precede submissions on timestamp ties.
    timeline = views.unionByName(submissions, allowMissingColumns=True)
    return (
        with_running_aggregates(
            timeline, CLASS_USER_KEY, ["at_ms", "activity_id"], {"video": F.max}
        )
        .filter(F.col("activity_id").isNotNull())
        .select(
            *WORK_KEY,
            F.col("video_before.activity_id").alias("last_video_id"),
            F.col("video_before.entered_ms").alias("last_video_ms"),
        )
    )
