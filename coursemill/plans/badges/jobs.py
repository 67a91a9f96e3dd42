"""Entry points for the badge jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coursemill.operators.joins import filter_by_values
from coursemill.plans.badges import audit, features, history, medals, scores, units
from coursemill.plans.badges.rules import (
    DEFAULT_MEDAL_NAMES,
    DEFAULT_MESSAGES,
    DEFAULT_RULES,
    TRIAL_RULES,
    ScoringRules,
)
from coursemill.sources.tables import DataLocation, read_table, read_tables


def _compute_achievements(
    spark: SparkSession, data: DataLocation, rules: ScoringRules, **scope: int | None
) -> DataFrame:
    log, video_lengths, syllabus = read_tables(
        spark, data, "access_log", "video_lengths", "syllabus"
    )
    totals = features.activity_totals(filter_by_values(log, **scope), video_lengths)
    return medals.achievements(totals, units.unit_memberships(syllabus), rules)


def _load_visited_activities_and_syllabus(
    spark: SparkSession, data: DataLocation
) -> tuple[DataFrame, DataFrame]:
    log, syllabus = read_tables(spark, data, "access_log", "syllabus")
    return units.visited_activities(log), syllabus


def learner_features(
    spark: SparkSession,
    data: DataLocation,
    *,
    course_id: int | None = None,
    class_id: int | None = None,
    user_id: int | None = None,
    require_video: bool = False,
) -> DataFrame:
    """Compute nine engagement measures for each learner in each class."""
    log, video_lengths = read_tables(spark, data, "access_log", "video_lengths")
    log = filter_by_values(log, course_id=course_id, class_id=class_id, user_id=user_id)
    return features.learner_features(log, video_lengths, require_video)


def badge_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    rules: ScoringRules = DEFAULT_RULES,
    course_id: int | None = None,
    class_id: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Report each learner's points, levels, passed units and medal count."""
    achievements = _compute_achievements(
        spark, data, rules, course_id=course_id, class_id=class_id, user_id=user_id
    )
    return medals.badge_report(achievements, rules)


def earned_medals(
    spark: SparkSession,
    data: DataLocation,
    *,
    rules: ScoringRules = DEFAULT_RULES,
    medal_names: Mapping[str, Sequence[str]] = DEFAULT_MEDAL_NAMES,
    course_id: int | None = None,
    class_id: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """List the medals each learner has earned, with their display names."""
    achievements = _compute_achievements(
        spark, data, rules, course_id=course_id, class_id=class_id, user_id=user_id
    )
    return medals.with_medal_names(
        medals.earned_medals(achievements, rules), medal_names
    )


def score_messages(
    spark: SparkSession,
    data: DataLocation,
    *,
    rules: ScoringRules = DEFAULT_RULES,
    templates: Mapping[str, str] = DEFAULT_MESSAGES,
    course_id: int | None = None,
    class_id: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Report each learner's four category scores with their components and an explanatory message."""
    measures = learner_features(
        spark, data, course_id=course_id, class_id=class_id, user_id=user_id
    )
    return scores.score_messages(measures, rules, templates)


def class_leaderboard(
    spark: SparkSession,
    data: DataLocation,
    *,
    rules: ScoringRules = DEFAULT_RULES,
    places: int = 10,
) -> DataFrame:
    """Rank the top learners in each class by total points."""
    return scores.class_leaderboard(learner_features(spark, data), rules, places)


def badge_rule_change(
    spark: SparkSession,
    data: DataLocation,
    *,
    rules: ScoringRules = DEFAULT_RULES,
    trial: ScoringRules = TRIAL_RULES,
) -> DataFrame:
    """Count the learners who would move between each pair of levels under the trial rules."""
    return scores.level_transitions(learner_features(spark, data), rules, trial)


def points_against_work(
    spark: SparkSession, data: DataLocation, *, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Correlate each of the four category scores with learners' submission counts, per class."""
    return scores.correlate_points_with_works(
        learner_features(spark, data), read_table(spark, data, "student_works"), rules
    )


def level_up_times(
    spark: SparkSession, data: DataLocation, *, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Report when each learner reached each level."""
    return history.level_up_times(
        *read_tables(spark, data, "access_log", "video_lengths"), rules
    )


def units_passed(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the units each learner has passed."""
    return units.units_passed(*_load_visited_activities_and_syllabus(spark, data))


def open_unit_activities(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List each learner's remaining activities in the units they have started."""
    return units.open_unit_activities(
        *_load_visited_activities_and_syllabus(spark, data)
    )


def unit_funnel(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count the learners per class who started each unit, passed it, and passed all units up to it."""
    return units.unit_funnel(*_load_visited_activities_and_syllabus(spark, data))


def activity_sets(spark: SparkSession, data: DataLocation) -> DataFrame:
    """List the activities required by each unit and those visited by each learner."""
    return units.activity_sets(*_load_visited_activities_and_syllabus(spark, data))


def course_file_findings(
    spark: SparkSession, data: DataLocation, *, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Report data quality issues in the video lengths and syllabus that cost learners points or medals."""
    return audit.audit_course_files(
        *read_tables(spark, data, "access_log", "video_lengths", "syllabus"), rules
    )
