"""Suggest the activities a learner is likely to open next, based on other learners' activity sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.operators.ranking import number_rows
from coursemill.plans.visits import filter_timed_visits
from coursemill.schemas import LEARNER_KEY
from coursemill.sources.scratch import materialize

# Weights for an activity opened one and two steps after another, respectively.
TRANSITION_WEIGHTS = (2, 1)


def suggest_next_activities(log: DataFrame, top_k: int = 3) -> DataFrame:
    """Hold out the last new activity of each learner with at least two, and suggest `top_k` based on the rest.

    `suggested_ids` lists what the course's learners opened after this learner's last known activity, padded
    with the course's most popular activities. `popular_ids` is the popularity-only baseline. Both exclude
    activities already in the learner's history, and held-out activities are never used for training.
    """
    sequences = materialize(_build_activity_sequences(log), "paths")
    history = sequences.filter(~F.col("is_last"))
    learners = sequences.filter("is_last").select(
        *LEARNER_KEY,
        F.col("activity_id").alias("hidden_id"),
        F.col("earlier_ids")[0].alias("last_known_id"),
        "known",
    )

    # At most `known` candidates per list are excluded as already visited, so fetching the top `known + top_k`
    # gives an exact result, and the cost scales with sequence length rather than course size.
    lookup_keys = learners.select(
        *LEARNER_KEY,
        "known",
        F.explode(F.array("last_known_id", F.lit(None))).alias("after_id"),
    )
    lookup_keys = lookup_keys.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.col("known") + top_k))
    )
    candidates = lookup(
        lookup_keys,
        _rank_candidates(history),
        ["course_id", "after_id", "place"],
        "inner",
        match_nulls=True,
    )

    rank = F.row_number().over(
        Window.partitionBy(*LEARNER_KEY, "after_id").orderBy("place")
    )
    is_popularity = F.col("after_id").isNull()
    suggestions = (
        candidates.join(history, [*LEARNER_KEY, "activity_id"], "left_anti")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= top_k)
        .groupBy(*LEARNER_KEY)
        .agg(
            _collect_ids_by_rank(~is_popularity).alias("follower_ids"),
            _collect_ids_by_rank(is_popularity).alias("popular_ids"),
        )
        .withColumn(
            "suggested_ids",
            F.slice(F.array_union("follower_ids", "popular_ids"), 1, top_k),
        )
    )
    empty_ids = F.array().cast("array<bigint>")
    return learners.join(suggestions, list(LEARNER_KEY), "left").select(
        *LEARNER_KEY,
        "hidden_id",
        *[
            F.coalesce(name, empty_ids).alias(name)
            for name in ("suggested_ids", "popular_ids")
        ],
    )


def compute_hit_rates(suggestions: DataFrame) -> DataFrame:
    """Return a single row with the hit rates of the model and the popularity baseline on held-out activities."""

    def hit_rate(ids_column: str) -> Column:
        return F.avg(F.array_contains(ids_column, F.col("hidden_id")).cast("double"))

    return suggestions.agg(
        F.count("*").alias("learners"),
        hit_rate("suggested_ids").alias("hit_rate"),
        hit_rate("popular_ids").alias("popularity_hit_rate"),
    )


def _build_activity_sequences(log: DataFrame) -> DataFrame:
    """Sequence each learner's distinct activities by first visit and attach the preceding activity IDs."""
    first_visits = (
        filter_timed_visits(log)
        .groupBy(*LEARNER_KEY, "activity_id")
        .agg(F.min("entered_ms").alias("first_ms"))
    )
    window = Window.partitionBy(*LEARNER_KEY).orderBy("first_ms", "activity_id")
    previous_ids = [
        F.lag("activity_id", offset + 1).over(window)
        for offset in range(len(TRANSITION_WEIGHTS))
    ]
    sequences = first_visits.select(
        *LEARNER_KEY,
        "activity_id",
        F.array(*previous_ids).alias("earlier_ids"),
        (F.row_number().over(window) - 1).cast("long").alias("known"),
        F.lead("activity_id").over(window).isNull().alias("is_last"),
    )
    return sequences.filter(~F.col("is_last") | (F.col("known") > 0))


def _rank_candidates(history: DataFrame) -> DataFrame:
    """Rank the successors of each `after_id` per course by transition weight; a null `after_id` ranks by popularity."""
    scores = (
        history.select(
            "course_id",
            "activity_id",
            F.posexplode(F.array_prepend("earlier_ids", F.lit(None))),
        )
        .toDF("course_id", "activity_id", "distance", "after_id")
        .filter((F.col("distance") == 0) | F.col("after_id").isNotNull())
        .groupBy("course_id", "after_id", "activity_id")
        .agg(F.sum(F.lit([1, *TRANSITION_WEIGHTS])[F.col("distance")]).alias("votes"))
    )
    ranked = number_rows(
        materialize(scores, "votes"),
        ["course_id", "after_id"],
        [F.desc("votes"), "activity_id"],
    )
    return ranked.select("course_id", "after_id", "place", "activity_id")


def _collect_ids_by_rank(condition: Column) -> Column:
    entry = F.when(condition, F.struct("rank", "activity_id"))
    return F.sort_array(F.collect_list(entry))["activity_id"]
