"""Learner rankings within each class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import divide_half_even
from coursemill.operators.joins import lookup, filter_by_values
from coursemill.operators.ranking import number_rows
from coursemill.plans.progress.distributions import (
    completion_counts,
    compute_density_curves,
)
from coursemill.schemas import CLASS_USER_KEY

# Captions shown to learners under their class's density curve.
TOP_LABEL = "You are in top %d%%!"
NO_PROGRESS_LABEL = "You haven't accomplished anything yet!"


def top_percent(counts: DataFrame) -> DataFrame:
    """Add each submitter's `top_percent` within the class, where 0 is best. Ties are broken by lowest user id."""
    ranked = number_rows(counts, ["class_id"], [F.desc("completed"), "user_id"])
    percent = divide_half_even(100 * (F.col("place") - 1), F.col("group_size") + 1)
    return ranked.select(*counts.columns, percent.alias("top_percent"))


def compute_class_progress(
    works: DataFrame,
    enrollment: DataFrame,
    class_id: int | None = None,
    user_id: int | None = None,
) -> DataFrame:
    """Return the completion count, top percent, label and class peak density for each enrolled learner or submitter.

    Only submitters are ranked. The `class_id` and `user_id` filters do not affect ranks or densities.
    """
    counts = completion_counts(filter_by_values(works, class_id=class_id))
    peaks = (
        compute_density_curves(counts)
        .groupBy("class_id")
        .agg(F.max("density").alias("peak_density"))
    )
    learners = filter_by_values(enrollment, class_id=class_id).join(
        top_percent(counts), list(CLASS_USER_KEY), "full_outer"
    )
    return with_progress_labels(filter_by_values(learners, user_id=user_id), peaks)


def with_progress_labels(learners: DataFrame, peaks: DataFrame) -> DataFrame:
    """Build the `compute_class_progress` output. Expects null `completed` and `top_percent` for non-submitters."""
    label = F.when(F.col("completed").isNull(), NO_PROGRESS_LABEL).otherwise(
        F.format_string(TOP_LABEL, "top_percent")
    )
    return lookup(learners, peaks, "class_id", match_nulls=True).select(
        *CLASS_USER_KEY,
        F.zeroifnull("completed").alias("completed"),
        "top_percent",
        label.alias("label"),
        "peak_density"
    )
