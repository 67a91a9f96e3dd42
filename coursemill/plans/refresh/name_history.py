"""Activity name history (SCD Type 2). The refresh itself stores only the latest name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div
from coursemill.operators.joins import lookup
from coursemill.operators.timeline import HOUR_MS
from coursemill.plans.refresh.dimensions import ACTIVITY_PLACEHOLDER
from coursemill.schemas import ACTIVITY_KEY
from coursemill.sources.scratch import materialize


def activity_name_history(log: DataFrame) -> DataFrame:
    """Return one row per activity name version. Reverting to an earlier name starts a new version.

    Runs of consecutive identical names are computed per hourly bucket and then merged across buckets. This avoids
    skew from sending all rows of a high-volume activity to a single task.
    """
    runs = materialize(_find_hourly_runs(_find_version_candidates(log)), "name-runs")
    return (
        lookup(
            runs,
            _compute_hour_boundaries(runs),
            [*ACTIVITY_KEY, "hour"],
            "inner",
            match_nulls=True,
        )
        .filter(F.col("run_no") > F.col("continued"))
        .select(
            *ACTIVITY_KEY,
            (F.col("earlier_versions") + F.col("run_no") - F.col("continued")).alias(
                "version_no"
            ),
            "activity_name",
            F.col("entered_ms").alias("valid_from_ms"),
            F.coalesce("next_run_ms", "next_hours_start_ms").alias("valid_to_ms"),
        )
    )


def _find_version_candidates(log: DataFrame) -> DataFrame:
    """Return the rows that could start a new version.

    For most activities, the names' time ranges do not overlap, so the first occurrence of each name is sufficient.
    All rows are needed only for activities with overlapping ranges.
    """
    is_valid = F.col("entered_ms").isNotNull() & (
        F.col("activity_name") != ACTIVITY_PLACEHOLDER
    )
    events = log.filter(is_valid).select(*ACTIVITY_KEY, "activity_name", "entered_ms")

    spans = events.groupBy(*ACTIVITY_KEY, "activity_name").agg(
        F.min("entered_ms").alias("first_ms"), F.max("entered_ms").alias("last_ms")
    )
    previous_end = F.lag("last_ms").over(
        Window.partitionBy(*ACTIVITY_KEY).orderBy("first_ms")
    )
    spans = materialize(
        spans.withColumn("overlaps", previous_end >= F.col("first_ms")), "name-spans"
    )

    overlapping_keys = spans.filter("`overlaps`").select(*ACTIVITY_KEY).distinct()
    first_events = spans.select(
        *ACTIVITY_KEY, "activity_name", F.col("first_ms").alias("entered_ms")
    )
    return lookup(events, overlapping_keys, ACTIVITY_KEY, "left_semi").unionByName(
        first_events
    )


def _find_hourly_runs(events: DataFrame) -> DataFrame:
    """Return the start of each run of identical names per hour, breaking timestamp ties by the greatest name."""
    hour_window = Window.partitionBy(*ACTIVITY_KEY, "hour").orderBy("entered_ms")
    return (
        events.groupBy(*ACTIVITY_KEY, "entered_ms")
        .agg(F.max("activity_name").alias("activity_name"))
        .withColumn("hour", floor_div(F.col("entered_ms"), HOUR_MS))
        .withColumn(
            "is_repeat",
            F.lag("activity_name").over(hour_window).eqNullSafe(F.col("activity_name")),
        )
        .filter(~F.col("is_repeat"))
        .withColumns(
            {
                "run_no": F.row_number().over(hour_window),
                "next_run_ms": F.lead("entered_ms").over(hour_window),
            }
        )
    )


def _compute_hour_boundaries(runs: DataFrame) -> DataFrame:
    """Return, per activity and hour, the number of earlier versions and the next version start in a later hour.

    `continued` is 1 if the hour's first run continues the previous version, and 0 otherwise.
    """
    hours = runs.groupBy(*ACTIVITY_KEY, "hour").agg(
        F.count("*").alias("runs"),
        F.min(F.struct("entered_ms", "activity_name", "next_run_ms")).alias("first"),
        F.max_by("activity_name", "entered_ms").alias("last_name"),
    )
    activity_window = Window.partitionBy(*ACTIVITY_KEY).orderBy("hour")
    later_hours_window = (
        Window.partitionBy(*ACTIVITY_KEY)
        .orderBy(F.desc("hour"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    continued = (
        F.lag("last_name")
        .over(activity_window)
        .eqNullSafe(F.col("first.activity_name"))
        .cast("int")
    )
    version_count = F.col("runs") - F.col("continued")
    start_ms = F.when(F.col("continued") == 1, F.col("first.next_run_ms")).otherwise(
        F.col("first.entered_ms")
    )
    return hours.withColumn("continued", continued).select(
        *ACTIVITY_KEY,
        "hour",
        "continued",
        (F.sum(version_count).over(activity_window) - version_count).alias(
            "earlier_versions"
        ),
        F.min(start_ms).over(later_hours_window).alias("next_hours_start_ms"),
    )
