"""End-of-term reconciliation of the registrar's class rosters against submissions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.text import is_not_blank, tidy_name
from coursemill.functions.times import week_start
from coursemill.operators.joins import attach_counts, lookup
from coursemill.plans.visits import SHORT_VISIT_S
from coursemill.schemas import CLASS_USER_KEY

ROSTER_JOIN_KEY = ("class_id", "real_name")


def active_students(users: DataFrame, works: DataFrame) -> DataFrame:
    """Return the stored users with at least one submission, per class."""
    return lookup(works.select(*CLASS_USER_KEY).distinct(), users, "user_id", "inner")


def reconcile_roster(roster: DataFrame, active_students: DataFrame) -> DataFrame:
    """Return each distinct roster row with its status and count of exact name matches in the class's `active_students`."""
    status = F.when(F.col("matches") > 0, "both").otherwise("left_only")
    with_match_counts = attach_counts(
        roster.distinct(), active_students, ROSTER_JOIN_KEY, "matches"
    )
    return with_match_counts.select(*roster.columns, status.alias("status"), "matches")


def find_match_candidates(roster: DataFrame, active_students: DataFrame) -> DataFrame:
    """Find candidate accounts for roster rows with no exact name match, by student number or else by cleaned name.

    Both sides are exploded into the same three match keys, in priority order, so a single join covers them all.
    """
    match_types = ["exact", "student_no", "name"]

    def explode_match_keys(student_no_column: str) -> Column:
        fallback_keys = [
            F.nullif(key, F.lit(""))
            for key in (F.col(student_no_column), tidy_name(F.col("real_name")))
        ]
        return F.posexplode(F.array("real_name", *fallback_keys)).alias(
            "clue_no", "clue"
        )

    candidates = (
        active_students.select(*CLASS_USER_KEY, explode_match_keys("ssid"))
        .groupBy("class_id", "clue_no", "clue")
        .agg(
            F.struct(
                "clue_no",
                F.count("*").alias("candidates"),
                F.min("user_id").alias("user_id"),
            ).alias("offer")
        )
    )
    joined = lookup(
        roster.select("*", explode_match_keys("student_no")),
        candidates,
        ["class_id", "clue_no", "clue"],
    )
    best_matches = joined.groupBy(*roster.columns).agg(F.min("offer").alias("offer"))
    return best_matches.select(
        *roster.columns,
        F.coalesce(
            F.get(F.lit(match_types), F.col("offer.clue_no")), F.lit("none")
        ).alias("matched_by"),
        F.zeroifnull("offer.candidates").alias("candidates"),
        "offer.user_id",
    ).filter(F.col("matched_by") != "exact")


def term_gradebook(
    log: DataFrame, works: DataFrame, users: DataFrame, roster: DataFrame
) -> DataFrame:
    """Return identity, roster status, submission counts, active weeks and online time per class visitor or submitter."""
    qualifying_duration_s = F.when(
        F.col("duration_s") > SHORT_VISIT_S, F.col("duration_s")
    )
    online_time = (
        log.filter(F.col("class_id").isNotNull())
        .groupBy(*CLASS_USER_KEY)
        .agg(F.sum(qualifying_duration_s).alias("online_s"))
    )
    submission_stats = works.groupBy(*CLASS_USER_KEY).agg(
        F.count("*").alias("completed"),
        F.count_distinct(week_start(F.col("submit_time"))).alias("active_weeks"),
        F.count_if(is_not_blank(F.col("self_check"))).alias("self_checked"),
    )
    metric_columns = ["completed", "active_weeks", "self_checked", "online_s"]
    roster_flags = roster.select(
        *ROSTER_JOIN_KEY, F.lit(True).alias("on_roster")
    ).distinct()

    learners = online_time.join(
        submission_stats, list(CLASS_USER_KEY), "full_outer"
    ).fillna(0, metric_columns)
    with_identity = lookup(
        learners, users.select("user_id", "real_name", "ssid"), "user_id"
    )
    gradebook = lookup(with_identity, roster_flags, ROSTER_JOIN_KEY).fillna(
        False, ["on_roster"]
    )
    return gradebook.select(
        *CLASS_USER_KEY, "real_name", "ssid", "on_roster", *metric_columns
    )
