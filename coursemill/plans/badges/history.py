"""Compute the time at which each learner reached each level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.timeline import with_running_aggregates
from coursemill.plans.badges.features import MEASURES, visit_contributions
from coursemill.plans.badges.rules import (
    CATEGORIES,
    DEFAULT_RULES,
    LEVEL_MEDALS,
    ScoringRules,
)
from coursemill.plans.visits import (
    REWATCH_VIEWS,
    VIDEO,
    is_activity_type,
    filter_timed_visits,
    with_length_for_video_visits,
)
from coursemill.schemas import LEARNER_KEY

LAST_MEDAL_LEVEL = LEVEL_MEDALS + 1


def _compute_measure_increments(
    visits: DataFrame, video_lengths: DataFrame
) -> DataFrame:
    """Return timestamped measure increments: one row per visit, plus one when a video hits the rewatch threshold."""
    visit_increments = with_length_for_video_visits(visits, video_lengths).select(
        *LEARNER_KEY,
        "entered_ms",
        *[increment.alias(name) for name, increment in visit_contributions().items()],
    )
    # Spark also applies the row_number limit before the shuffle, so each task emits at most two rows per key.
    view_number = F.row_number().over(
        Window.partitionBy(*LEARNER_KEY, "activity_id").orderBy("entered_ms")
    )
    rewatch_increments = (
        visits.filter(is_activity_type(VIDEO))
        .withColumn("view_no", view_number)
        .filter(F.col("view_no") == REWATCH_VIEWS)
        .select(*LEARNER_KEY, "entered_ms", F.lit(1).alias("rewatched_videos"))
    )
    return visit_increments.unionByName(
        rewatch_increments, allowMissingColumns=True
    ).fillna(0, list(MEASURES))


def level_up_times(
    log: DataFrame, video_lengths: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return the entry time of the visit that reached each level, per learner and category, up to `LAST_MEDAL_LEVEL`."""
    visits = filter_timed_visits(log)
    running_totals = (
        with_running_aggregates(
            _compute_measure_increments(visits, video_lengths),
            LEARNER_KEY,
            ["entered_ms"],
            dict.fromkeys(MEASURES, F.sum),
            visits,
        )
        .fillna(0, [f"{name}_before" for name in MEASURES])
        .withColumns(
            {
                f"{name}_after": F.col(f"{name}_before") + F.col(name)
                for name in MEASURES
            }
        )
    )
    scores_before = rules.scores("_before")
    scores_after = rules.scores("_after")
    level_ranges = [
        F.struct(
            F.lit(category).alias("category"),
            (scores_before[category].level + 1).alias("lowest"),
            F.least(scores_after[category].level, F.lit(LAST_MEDAL_LEVEL)).alias(
                "highest"
            ),
        )
        for category in CATEGORIES
    ]
    return (
        running_totals.select(
            *LEARNER_KEY, "entered_ms", F.inline(F.array(*level_ranges))
        )
        .filter(F.col("lowest") <= F.col("highest"))
        .select(
            *LEARNER_KEY,
            "category",
            F.explode(F.sequence("lowest", "highest")).alias("level"),
            F.col("entered_ms").alias("reached_ms"),
        )
    )
