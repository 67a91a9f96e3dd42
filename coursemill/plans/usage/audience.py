"""Audience metrics: active users, online time and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.numbers import sum_if
from coursemill.functions.times import PLATFORM_ZONE, local_date, week_start
from coursemill.plans.visits import (
    ASSIGNMENT,
    DISCUSSION,
    VIDEO,
    is_activity_type,
    filter_timed_visits,
    filter_visits,
)
from coursemill.schemas import LEARNER_KEY


def usage_rollup(log: DataFrame) -> DataFrame:
    """Roll up visits, exact distinct users and time by activity type at class, course and platform level."""
    type_conditions = {
        f"{activity_type}_s": is_activity_type(activity_type)
        for activity_type in (VIDEO, ASSIGNMENT, DISCUSSION)
    }
    # Pre-aggregate to one row per learner because the rollup triples its input.
    learner_totals = (
        filter_visits(log)
        .groupBy(*LEARNER_KEY)
        .agg(
            F.count("*").alias("visits"),
            F.sum("duration_s").alias("online_s"),
            *[
                sum_if(condition, "duration_s").alias(name)
                for name, condition in type_conditions.items()
            ],
        )
    )
    totals = learner_totals.rollup("course_id", "class_id").agg(
        F.sum("visits").alias("visits"),
        F.count_distinct("user_id").alias("distinct_users"),
        *[F.sum(name).alias(name) for name in ("online_s", *type_conditions)],
    )
    scope = (
        F.when(F.col("course_id").isNull(), "all")
        .when(F.col("class_id").isNull(), "course")
        .otherwise("class")
    )
    other_s = F.col("online_s") - sum(F.col(name) for name in type_conditions)
    return totals.select(scope.alias("scope"), "*", other_s.alias("other_s"))


def weekly_retention(log: DataFrame, zone: str = PLATFORM_ZONE) -> DataFrame:
    """Compute weekly retention per course, with cohorts defined by the week of each user's first visit."""
    week = week_start(local_date(F.col("entered_ms"), zone))
    user_weeks = (
        filter_timed_visits(log)
        .select("course_id", "user_id", week.alias("week"))
        .distinct()
    )
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week",
            F.min("week").over(Window.partitionBy("course_id", "user_id")),
        )
        .groupBy("course_id", "cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        # The whole cohort is active in its first week, so the maximum equals the cohort size.
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("course_id", "cohort_week")),
        )
        .withColumn("retained_share", F.col("active_users") / F.col("cohort_users"))
    )


def estimate_active_users(
    log: DataFrame, zone: str = PLATFORM_ZONE, log2_sketch_size: int = 14
) -> DataFrame:
    """Return visit counts and approximate distinct users per course and month, with subtotals and a grand total.

    Totals are computed by merging the course-month sketches. A theta sketch is exact up to its size k, with a
    relative error of about 1/sqrt(k) beyond that. Row order and duplicates do not affect the estimate.
    """
    month = F.trunc(local_date(F.col("entered_ms"), zone), "month")
    monthly_sketches = (
        filter_timed_visits(log)
        .groupBy("course_id", month.alias("first_day"))
        .agg(
            F.count("*").alias("visits"),
            F.theta_sketch_agg("user_id", log2_sketch_size).alias("users"),
        )
        .withColumn(
            "visit_month", F.substring_index(F.col("first_day").cast("string"), "-", 2)
        )
    )
    return monthly_sketches.cube("course_id", "visit_month").agg(
        F.sum("visits").alias("visits"),
        F.theta_sketch_estimate(F.theta_union_agg("users", log2_sketch_size)).alias(
            "approx_users"
        ),
    )


def estimate_platform_top_percent(
    log: DataFrame, num_quantiles: int = 200
) -> DataFrame:
    """Return each user's online time and approximate top-percent rank across the platform.

    Counting the evenly spaced quantiles above a user's time avoids the global sort that an exact rank requires.
    The error is at most slightly over 50 / `num_quantiles` percentage points.
    """
    user_totals = (
        filter_visits(log).groupBy("user_id").agg(F.sum("duration_s").alias("online_s"))
    )
    probabilities = ", ".join(
        str((i + 0.5) / num_quantiles) for i in range(num_quantiles)
    )
    quantiles = F.percentile_approx(
        "online_s", F.expr(f"array({probabilities})"), accuracy=10 * num_quantiles
    )
    platform_stats = user_totals.agg(
        F.struct(F.count("*").alias("users"), quantiles.alias("cuts"))
    ).scalar()

    fraction_above = (
        F.size(F.filter("platform.cuts", lambda quantile: quantile > F.col("online_s")))
        / num_quantiles
    )
    top_percent = (
        100 * fraction_above * F.col("platform.users") / (F.col("platform.users") + 1)
    )
    return user_totals.withColumn("platform", platform_stats).select(
        "user_id", "online_s", top_percent.alias("top_percent")
    )
