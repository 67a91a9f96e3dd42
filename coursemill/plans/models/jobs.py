"""Entry points for the model jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coursemill.plans.badges.jobs import learner_features
from coursemill.plans.models import difficulty, dropout, flow, segments, suggestions
from coursemill.sources.scratch import materialize
from coursemill.sources.tables import DataLocation, read_table, read_tables

logger = logging.getLogger(__name__)


def activity_flow_rank(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Score each course's activities by PageRank over learner transitions."""
    return flow.activity_flow_rank(read_table(spark, data, "access_log"))


def learner_segments(
    spark: SparkSession, data: DataLocation, *, count: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster learners into segments by their nine engagement measures."""
    return segments.learner_segments(learner_features(spark, data), count, seed)


def assignment_difficulty(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Estimate each assignment's difficulty, controlling for the ability of the learners who opened it."""
    attempts = difficulty.build_assignment_attempts(
        *read_tables(spark, data, "access_log", "submissions_export")
    )
    return difficulty.assignment_difficulty(attempts)


def dropout_risk(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Predict each learner's dropout risk from their first three weeks of activity."""
    predictions = dropout.dropout_risk(read_table(spark, data, "access_log"))
    logger.info(
        "dropout model on held-out learners: %s",
        dropout.evaluate_on_holdout(predictions).first().asDict(),
    )
    return predictions


def dropout_model_quality(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Evaluate the dropout model on the holdout set."""
    return dropout.evaluate_on_holdout(
        dropout.dropout_risk(read_table(spark, data, "access_log"))
    )


def next_activity_suggestions(
    spark: SparkSession, data: DataLocation, *, count: int = 3
) -> DataFrame:
    """List each learner's suggested next activities alongside the one they actually opened."""
    predictions = materialize(
        suggestions.suggest_next_activities(
            read_table(spark, data, "access_log"), count
        ),
        "suggestions",
    )
    logger.info(
        "suggestions against hidden activities: %s",
        suggestions.compute_hit_rates(predictions).first().asDict(),
    )
    return predictions.drop("popular_ids")


def suggestion_hit_rates(
    spark: SparkSession, data: DataLocation, *, count: int = 3
) -> DataFrame:
    """Compare the hit rate of next-activity suggestions with a popularity baseline."""
    return suggestions.compute_hit_rates(
        suggestions.suggest_next_activities(
            read_table(spark, data, "access_log"), count
        )
    )
