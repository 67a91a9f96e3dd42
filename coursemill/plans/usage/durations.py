"""Visit timestamps and duration statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.times import PLATFORM_ZONE, format_local_iso
from coursemill.operators.quantiles import quantile, value_counts
from coursemill.plans.visits import (
    ASSIGNMENT,
    DISCUSSION,
    VIDEO,
    leave_time_ms,
    filter_visits,
)
from coursemill.schemas import LEARNER_KEY

QUARTILES = {"q1_s": 0.25, "median_s": 0.5, "q3_s": 0.75}


def corrected_visits(log: DataFrame, zone: str = PLATFORM_ZONE) -> DataFrame:
    """Recompute each visit's leave time from its duration, and add entry and leave times as ISO strings in `zone`."""
    return filter_visits(log).select(
        *LEARNER_KEY,
        "activity_id",
        "entered_ms",
        "duration_s",
        leave_time_ms().alias("left_ms"),
        format_local_iso(F.col("entered_ms"), zone).alias("entered_iso"),
        format_local_iso(leave_time_ms(), zone).alias("left_iso"),
    )


def compute_duration_stats(log: DataFrame) -> DataFrame:
    """Compute duration count, mean, sample stddev, exact quartiles, min and max per learner and activity type."""
    scored_visits = filter_visits(log).filter(
        F.col("activity_type").isin(VIDEO, ASSIGNMENT, DISCUSSION)
    )
    group_cols = (*LEARNER_KEY, "activity_type")
    frequency = F.col("frequency")
    mean = F.sum(F.col("duration_s") * frequency).over(
        Window.partitionBy(*group_cols)
    ) / F.col("group_size")
    counts = value_counts(scored_visits, group_cols, "duration_s").withColumn(
        "mean", mean
    )
    variance = F.try_divide(
        F.sum(frequency * (F.col("duration_s") - F.col("mean")) ** 2),
        F.sum(frequency) - 1,
    )
    return counts.groupBy(*group_cols).agg(
        F.sum(frequency).alias("visits"),
        F.max("mean").alias("mean_s"),
        F.sqrt(variance).alias("stddev_s"),
        F.min("duration_s").alias("min_s"),
        *[
            quantile("duration_s", probability).alias(name)
            for name, probability in QUARTILES.items()
        ],
        F.max("duration_s").alias("max_s"),
    )


def estimate_duration_quartiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate duration quartiles per course and activity type, with a relative rank error of at most 1/`accuracy`."""
    typed_visits = filter_visits(log).filter(F.col("activity_type").isNotNull())
    quartiles = F.percentile_approx("duration_s", list(QUARTILES.values()), accuracy)
    return typed_visits.groupBy("course_id", "activity_type").agg(
        F.count("*").alias("visits"),
        F.min("duration_s").alias("min_s"),
        *[quartiles[i].alias(name) for i, name in enumerate(QUARTILES)],
        F.max("duration_s").alias("max_s"),
    )
