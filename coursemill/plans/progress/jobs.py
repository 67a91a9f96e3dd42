"""Entry points for the progress and attendance reports."""

from pyspark.sql import DataFrame, SparkSession

from coursemill.plans.progress import attendance, distributions, standing
from coursemill.plans.refresh.dimensions import read_dimensions
from coursemill.sources.tables import DataLocation, read_table


def _load_completion_counts(spark: SparkSession, data: DataLocation) -> DataFrame:
    return distributions.completion_counts(read_table(spark, data, "student_works"))


def class_progress(
    spark: SparkSession,
    data: DataLocation,
    *,
    class_id: int | None = None,
    user_id: int | None = None
) -> DataFrame:
    """Return each learner's completion count and top percent, with the peak density of their class."""
    enrollment = read_dimensions(spark, data, "enrollment")["enrollment"]
    return standing.compute_class_progress(
        read_table(spark, data, "student_works"), enrollment, class_id, user_id
    )


def completion_density(
    spark: SparkSession,
    data: DataLocation,
    *,
    grid: int = 200,
    cut: float = 3,
    bandwidth_factor: float = 1
) -> DataFrame:
    """Return a kernel density estimate of completion counts per class, with the peak flagged."""
    curves = distributions.compute_density_curves(
        _load_completion_counts(spark, data), grid, cut, bandwidth_factor
    )
    return distributions.with_peak_flag(curves)


def completion_box_summary(
    spark: SparkSession, data: DataLocation, *, whisker_factor: float = 1.5
) -> DataFrame:
    """Summarize each class's completion counts as quartiles, whiskers and an outlier count."""
    return distributions.compute_box_summary(
        _load_completion_counts(spark, data), whisker_factor
    )


def completion_outliers(
    spark: SparkSession, data: DataLocation, *, whisker_factor: float = 1.5
) -> DataFrame:
    """Find learners whose completion count is unusually low or high for their class."""
    return distributions.find_outliers(
        _load_completion_counts(spark, data), whisker_factor
    )


def completion_histogram(
    spark: SparkSession, data: DataLocation, *, bins: int = 20
) -> DataFrame:
    """Return an equal-width histogram of submitters' completion counts per class."""
    return distributions.compute_histogram(_load_completion_counts(spark, data), bins)


def weekly_attendance(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Count each learner's submissions per calendar week."""
    return attendance.weekly_attendance(read_table(spark, data, "student_works"))


def attendance_streaks(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Return each learner's longest streak of consecutive weeks with a submission."""
    return attendance.compute_attendance_streaks(
        read_table(spark, data, "student_works")
    )
