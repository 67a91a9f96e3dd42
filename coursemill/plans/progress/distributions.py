"""The distribution of completion counts in each class: density, box plot and histogram.

All statistics start from a frequency table of the counts. A class with w submissions has fewer than sqrt(2w)
distinct counts, so even the largest class is reduced to a few rows before any window function runs.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursemill.functions.numbers import floor_div, sum_if
from coursemill.operators.joins import lookup
from coursemill.operators.quantiles import quantile, value_counts
from coursemill.operators.skew import repartition_by_keys
from coursemill.schemas import CLASS_USER_KEY

# Densities within this relative tolerance of the maximum tie for the peak; those below the floor are rounding noise.
PEAK_TOLERANCE = 1e-9
DENSITY_FLOOR = 1e-300


def completion_counts(works: DataFrame) -> DataFrame:
    """Count submissions per class and submitter as `completed`."""
    return works.groupBy(*CLASS_USER_KEY).agg(F.count("*").alias("completed"))


def _count_frequencies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("class_id", "completed").agg(F.count("*").alias("frequency"))


def compute_density_curves(
    counts: DataFrame, grid: int = 200, cut: float = 3, bandwidth_factor: float = 1
) -> DataFrame:
    """Estimate each class's Gaussian kernel density at `grid` points, extending `cut` bandwidths beyond the data.

    The bandwidth is Scott's rule times `bandwidth_factor`. A class whose counts are all equal has no curve.
    """
    if grid < 2 or cut < 0 or bandwidth_factor <= 0:
        raise ValueError("a curve needs grid >= 2, cut >= 0 and bandwidth_factor > 0")
    class_window = Window.partitionBy("class_id")
    value = F.col("completed")
    frequency = F.col("frequency")
    n = F.col("n")
    bandwidth = F.col("bandwidth")
    variance = F.sum(frequency * (value - F.col("total") / n) ** 2).over(
        class_window
    ) / (n - 1)
    kernels = (
        repartition_by_keys(_count_frequencies(counts), "class_id")
        .withColumns(
            {
                "n": F.sum(frequency).over(class_window),
                "total": F.sum(frequency * value).over(class_window),
                "least": F.min(value).over(class_window),
                "most": F.max(value).over(class_window),
            }
        )
        .filter(F.col("least") < F.col("most"))
        .withColumn("bandwidth", F.sqrt(variance) * n**-0.2 * bandwidth_factor)
        .withColumns(
            {
                "start": F.col("least") - cut * bandwidth,
                "step": (F.col("most") - F.col("least") + 2 * cut * bandwidth)
                / (grid - 1),
                "height": frequency / (n * bandwidth * math.sqrt(2 * math.pi)),
            }
        )
    )
    distance = (F.col("x") - value) / bandwidth
    density = F.sum(F.col("height") * F.exp(-distance * distance / 2))
    return (
        kernels.withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(grid - 1))))
        .withColumn("x", F.col("start") + F.col("point_no") * F.col("step"))
        .groupBy("class_id", "point_no")
        .agg(
            F.max("x").alias("x"),
            F.when(density < DENSITY_FLOOR, 0.0).otherwise(density).alias("density"),
        )
    )


def with_peak_flag(curves: DataFrame) -> DataFrame:
    """Add `is_peak`, which is true at the first point of maximum density on each curve."""
    class_window = Window.partitionBy("class_id")
    is_near_max = F.col("density") >= F.max("density").over(class_window) * (
        1 - PEAK_TOLERANCE
    )
    first_peak_point = F.min(F.when(F.col("is_peak"), F.col("point_no"))).over(
        class_window
    )
    return curves.withColumn("is_peak", is_near_max).withColumn(
        "is_peak", F.col("point_no") == first_peak_point
    )


def _compute_box_stats(counts: DataFrame, whisker_factor: float) -> DataFrame:
    """Compute quartiles and whiskers per class. Whiskers are the minimum and maximum, clipped to the IQR fences."""
    if whisker_factor < 0:
        raise ValueError("whisker_factor must not be negative")
    box_stats = (
        value_counts(counts, ["class_id"], "completed")
        .groupBy("class_id")
        .agg(
            F.min("completed").cast("double").alias("whisker_low"),
            quantile("completed", 0.25).alias("q1"),
            quantile("completed", 0.5).alias("median"),
            quantile("completed", 0.75).alias("q3"),
            F.max("completed").cast("double").alias("whisker_high"),
        )
    )
    if whisker_factor == 0:
        return box_stats
    fence_offset = whisker_factor * (F.col("q3") - F.col("q1"))
    return box_stats.withColumns(
        {
            "whisker_low": F.greatest("whisker_low", F.col("q1") - fence_offset),
            "whisker_high": F.least("whisker_high", F.col("q3") + fence_offset),
        }
    )


def compute_box_summary(counts: DataFrame, whisker_factor: float = 1.5) -> DataFrame:
    """Compute box plot statistics per class. A `whisker_factor` of 0 puts the whiskers at the minimum and maximum."""
    box_columns = ["whisker_low", "q1", "median", "q3", "whisker_high"]
    is_outlier = ~F.col("completed").between(
        F.col("whisker_low"), F.col("whisker_high")
    )
    return (
        _count_frequencies(counts)
        .join(_compute_box_stats(counts, whisker_factor), "class_id")
        .groupBy("class_id", *box_columns)
        .agg(
            F.sum("frequency").alias("submitters"),
            sum_if(is_outlier, "frequency").alias("outliers"),
        )
        .select("class_id", "submitters", *box_columns, "outliers")
    )


def find_outliers(counts: DataFrame, whisker_factor: float = 1.5) -> DataFrame:
    """Return the submitters strictly outside their class's IQR fences, with the `side` and the `fence` they crossed."""
    is_low = F.col("completed") < F.col("whisker_low")
    is_high = F.col("completed") > F.col("whisker_high")
    return (
        lookup(
            counts,
            _compute_box_stats(counts, whisker_factor),
            "class_id",
            "inner",
            match_nulls=True,
        )
        .filter(is_low | is_high)
        .select(
            *counts.columns,
            F.when(is_low, "low").otherwise("high").alias("side"),
            F.when(is_low, F.col("whisker_low"))
            .otherwise(F.col("whisker_high"))
            .alias("fence"),
        )
    )


def compute_histogram(counts: DataFrame, bins: int = 20) -> DataFrame:
    """Count submitters in equal-width bins over each class's own range. A value on an edge falls in the upper bin."""
    if bins < 1:
        raise ValueError("bins must be positive")
    class_window = Window.partitionBy("class_id")
    min_value = F.col("least")
    value_range = F.col("most") - F.col("least")
    bin_no = F.col("bin_no")
    bin_index = floor_div(
        bins * (F.col("completed") - min_value), F.greatest(value_range, F.lit(1))
    )
    return (
        _count_frequencies(counts)
        .withColumns(
            {
                "least": F.min("completed").over(class_window),
                "most": F.max("completed").over(class_window),
            }
        )
        .groupBy(
            "class_id",
            "least",
            "most",
            F.least(bin_index + 1, F.lit(bins)).cast("int").alias("bin_no"),
        )
        .agg(F.sum("frequency").alias("submitters"))
        .select(
            "class_id",
            "bin_no",
            (min_value + (bin_no - 1) * value_range / bins).alias("bin_low"),
            (min_value + bin_no * value_range / bins).alias("bin_high"),
            "submitters",
        )
    )
