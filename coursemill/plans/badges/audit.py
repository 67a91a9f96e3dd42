"""Data quality checks for manually maintained course files, where errors silently cost learners points and medals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.operators.joins import lookup
from coursemill.plans.badges.rules import DEFAULT_RULES, ScoringRules
from coursemill.plans.badges.units import requirements
from coursemill.plans.visits import VIDEO, is_activity_type, filter_visits
from coursemill.schemas import ACTIVITY_KEY


def audit_course_files(
    access_log: DataFrame,
    video_lengths: DataFrame,
    syllabus: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per video or syllabus entry that needs fixing, with the number of affected `visits`.

    Findings for watched videos are `no_length` (no view is rated high), `zero_length` (every view is rated high) and
    `conflicting_lengths`. Findings for required activities are `never_visited` (no learner passes the unit) and
    `unit_without_medal`.
    """
    usage = (
        filter_visits(access_log)
        .groupBy(*ACTIVITY_KEY)
        .agg(
            F.count("*").alias("visits"),
            F.count_if(is_activity_type(VIDEO)).alias("views"),
        )
    )

    length_stats = video_lengths.groupBy("activity_id").agg(
        F.min("length_s").alias("shortest"), F.max("length_s").alias("longest")
    )
    length_finding = (
        F.when(F.col("longest").isNull(), "no_length")
        .when(F.col("longest") <= 0, "zero_length")
        .when(F.col("shortest") < F.col("longest"), "conflicting_lengths")
    )
    video_findings = lookup(
        usage.filter(F.col("views") > 0), length_stats, "activity_id"
    ).select(
        length_finding.alias("finding"), *ACTIVITY_KEY, F.col("views").alias("visits")
    )

    unit_finding = F.when(F.col("visits").isNull(), "never_visited").when(
        rules.unit_medal(F.col("unit")).isNull(), "unit_without_medal"
    )
    syllabus_findings = lookup(requirements(syllabus), usage, ACTIVITY_KEY).select(
        unit_finding.alias("finding"),
        *ACTIVITY_KEY,
        "unit",
        F.zeroifnull("visits").alias("visits")
    )
    return syllabus_findings.unionByName(
        video_findings, allowMissingColumns=True
    ).filter(F.col("finding").isNotNull())
