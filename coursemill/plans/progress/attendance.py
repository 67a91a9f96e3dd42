"""Attendance: the weeks (Monday to Sunday, local time) in which a learner submitted work."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.times import iso_week, week_start
from coursemill.schemas import CLASS_USER_KEY


def _filter_dated_works(works: DataFrame) -> DataFrame:
    return works.filter(F.col("submit_time").isNotNull())


def weekly_attendance(works: DataFrame) -> DataFrame:
    """Count each learner's submissions per ISO year and week."""
    return (
        _filter_dated_works(works)
        .groupBy(*CLASS_USER_KEY, *iso_week(F.col("submit_time")))
        .agg(F.count("*").alias("submissions"))
    )


def compute_attendance_streaks(works: DataFrame) -> DataFrame:
    """Summarize each learner's streaks of consecutive active weeks. Ties for the longest go to the earliest streak."""
    weeks = (
        _filter_dated_works(works)
        .select(*CLASS_USER_KEY, week_start(F.col("submit_time")).alias("week"))
        .distinct()
    )
    # Gaps and islands: subtracting the row number in weeks maps every week of a streak to the same Monday.
    row_number = F.row_number().over(
        Window.partitionBy(*CLASS_USER_KEY).orderBy("week")
    )
    streaks = (
        weeks.withColumn("anchor", F.date_sub("week", 7 * row_number))
        .groupBy(*CLASS_USER_KEY, "anchor")
        .agg(F.count("*").alias("weeks"), F.min("week").alias("start"))
    )
    return streaks.groupBy(*CLASS_USER_KEY).agg(
        F.sum("weeks").alias("active_weeks"),
        F.count("*").alias("streaks"),
        F.max("weeks").alias("longest_weeks"),
        F.min_by("start", F.struct(-F.col("weeks"), "start")).alias("longest_start"),
    )
