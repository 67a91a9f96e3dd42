"""Reports on points and levels, all computed from `learner_features`."""

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.operators.correlation import rank_correlation
from coursemill.operators.joins import attach_counts
from coursemill.operators.ranking import top_n_per_group
from coursemill.plans.badges.rules import (
    CATEGORIES,
    DEFAULT_MESSAGES,
    DEFAULT_RULES,
    PARTS,
    ScoringRules,
)
from coursemill.schemas import CLASS_KEY, CLASS_USER_KEY, LEARNER_KEY


def category_scores(
    features: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return points, level and score components per learner and category. Inapplicable components are null."""
    null_part = F.lit(None).cast("long")
    score_structs = [
        F.struct(
            F.lit(category).alias("category"),
            score.points.alias("points"),
            score.level.alias("level"),
            *[F.floor(score.parts.get(part, null_part)).alias(part) for part in PARTS],
        )
        for category, score in rules.scores().items()
    ]
    return features.select(*LEARNER_KEY, F.inline(F.array(*score_structs)))


def score_messages(
    features: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    templates: Mapping[str, str] = DEFAULT_MESSAGES,
) -> DataFrame:
    """Return `category_scores` with a `message` column rendered from each category's template.

    Templates use `{column}` placeholders. Categories missing from `templates` use the default template.
    """
    templates = {**DEFAULT_MESSAGES, **templates}
    messages = [
        F.when(F.col("category") == category, _render_template(templates[category]))
        for category in CATEGORIES
    ]
    return category_scores(features, rules).withColumn("message", F.coalesce(*messages))


def _render_template(template: str) -> Column:
    fragments = []
    for literal_text, column_name, _, _ in Formatter().parse(template):
        fragments.append(F.lit(literal_text))
        if column_name:
            fragments.append(F.col(column_name).cast("string"))
    return F.concat_ws("", *fragments)


def class_leaderboard(
    features: DataFrame, rules: ScoringRules = DEFAULT_RULES, places: int = 10
) -> DataFrame:
    """Return the top `places` learners in each class by total points, breaking ties by ascending `user_id`."""
    total_points = sum(score.points for score in rules.scores().values())
    learner_totals = features.select(*LEARNER_KEY, total_points.alias("total_points"))
    leaders = top_n_per_group(
        learner_totals,
        CLASS_KEY,
        [F.desc("total_points"), "user_id"],
        places,
        salt_by="user_id",
    )
    return leaders.select(
        *CLASS_KEY,
        "place",
        "user_id",
        "total_points",
        F.col("group_size").alias("class_learners"),
    )


def level_transitions(
    features: DataFrame, default_rules: ScoringRules, trial_rules: ScoringRules
) -> DataFrame:
    """Count learners by course, category and their level under each of the two rule sets."""
    default_scores = default_rules.scores()
    trial_scores = trial_rules.scores()
    level_pairs = [
        F.struct(
            F.lit(category).alias("category"),
            default_scores[category].level.alias("default_level"),
            trial_scores[category].level.alias("trial_level"),
        )
        for category in CATEGORIES
    ]
    return (
        features.select("course_id", F.inline(F.array(*level_pairs)))
        .groupBy("course_id", "category", "default_level", "trial_level")
        .agg(F.count("*").alias("learners"))
    )


def correlate_points_with_works(
    features: DataFrame, works: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the rank correlation between learners' points and submission counts, per class and category.

    Points are based only on visits, so a low `correlation` means the score is a poor proxy for submitted work.
    Learners with no submissions are included with a count of 0; submitters with no visits are excluded.
    """
    point_structs = [
        F.struct(F.lit(category).alias("category"), score.points.alias("points"))
        for category, score in rules.scores().items()
    ]
    learners = attach_counts(features, works, CLASS_USER_KEY, "completed")
    pairs = learners.select(*CLASS_KEY, F.inline(F.array(*point_structs)), "completed")
    return rank_correlation(
        pairs, [*CLASS_KEY, "category"], "points", "completed"
    ).withColumnRenamed("size", "learners")
