"""Data quality checks for the refresh: export profiling, referential integrity and withdrawn records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.functions.numbers import sum_if
from coursemill.functions.text import is_not_blank
from coursemill.operators.joins import lookup
from coursemill.operators.skew import apply_by_group_size
from coursemill.operators.unions import union_with_label
from coursemill.plans.refresh.dimensions import ACTIVITY_PLACEHOLDER, COURSE_PLACEHOLDER
from coursemill.plans.visits import SHORT_VISIT_S
from coursemill.schemas import KEYS, WORK_KEY


def export_quality_report(
    log: DataFrame, users: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return one row per export and check, with the affected count and the export's total row count."""
    is_missing_class = F.col("class_id").isNull()
    log_checks = {
        "placeholder_course": F.col("course_name") == COURSE_PLACEHOLDER,
        "placeholder_activity": F.col("activity_name") == ACTIVITY_PLACEHOLDER,
        "short_visit": F.col("duration_s").isNull()
        | (F.col("duration_s") <= SHORT_VISIT_S),
        "no_class": is_missing_class,
        "no_time": F.col("entered_ms").isNull(),
    }
    user_checks = {"no_user_name": F.col("user_name").isNull()}
    submission_checks = {
        "no_class": is_missing_class,
        "no_time": F.col("submit_time").isNull(),
    }
    profiles = {
        "access_log": _profile_export(log, log_checks),
        "users_export": _profile_export(users, user_checks, key=["user_id"]),
        "submissions_export": _profile_export(
            submissions, submission_checks, key=WORK_KEY
        ),
    }
    return union_with_label(profiles, "table_name")


def broken_references(
    users: DataFrame,
    activities: DataFrame,
    works: DataFrame,
    user_roles: DataFrame,
    solutions: DataFrame,
) -> DataFrame:
    """Return each referenced user or activity ID missing from its parent table, with the `affected` row count.

    These foreign keys are not enforced, and the reports exclude orphaned rows.
    """

    def find_missing_ids(
        column: str, parent_df: DataFrame, **child_tables: DataFrame
    ) -> DataFrame:
        references = union_with_label(
            {name: df.select(column) for name, df in child_tables.items()}, "table_name"
        )
        counts = references.groupBy("table_name", column).agg(
            F.count("*").alias("affected")
        )
        return counts.join(
            parent_df.select(column).distinct(), column, "left_anti"
        ).withColumnRenamed(column, "missing_id")

    missing_by_column = {
        "user_id": find_missing_ids(
            "user_id", users, student_works=works, user_roles=user_roles
        ),
        "activity_id": find_missing_ids(
            "activity_id", activities, student_works=works, solutions=solutions
        ),
    }
    return union_with_label(missing_by_column, "column_name").select(
        "table_name", "column_name", "missing_id", "affected"
    )


def withdrawn_records(
    stored: Mapping[str, DataFrame], exports: Mapping[str, DataFrame]
) -> DataFrame:
    """Return stored users, activities and works whose keys are absent from the corresponding export.

    The refresh never deletes rows, so the reports still count these records. Each has the number of affected
    `works` and how many of those are `self_checked`. Both arguments are keyed by warehouse table name.
    """
    is_checked = is_not_blank(F.col("self_check"))
    works = stored["student_works"].select(
        *WORK_KEY, F.lit(1).alias("works"), is_checked.cast("int").alias("self_checked")
    )

    def filter_withdrawn(table: str, df: DataFrame) -> DataFrame:
        return df.join(
            exports[table].select(*KEYS[table]).distinct(),
            list(KEYS[table]),
            "left_anti",
        )

    def count_affected_works(table: str, join_key: str) -> DataFrame:
        counts = works.groupBy(join_key).agg(
            *[F.sum(name).alias(name) for name in ("works", "self_checked")]
        )
        return lookup(
            filter_withdrawn(table, stored[table].select(*KEYS[table])),
            counts,
            join_key,
        )

    withdrawn = {
        "users": count_affected_works("users", "user_id"),
        "activities": count_affected_works("activities", "activity_id"),
        "student_works": filter_withdrawn("student_works", works),
    }
    counts = [F.zeroifnull(name).alias(name) for name in ("works", "self_checked")]
    return union_with_label(withdrawn, "table_name").select(
        "table_name", "course_id", "class_id", "activity_id", "user_id", *counts
    )


def _profile_export(
    df: DataFrame, row_checks: Mapping[str, Column], key: Sequence[str] = ()
) -> DataFrame:
    """Count row-level check failures, duplicate rows and, if `key` is given, conflicting keys in one shuffle."""

    def count_occurrences(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    # Map-side aggregation holds all distinct rows of a file split in memory, so use it only for skewed user IDs.
    counts = apply_by_group_size(
        df, ["user_id"], whole=count_occurrences, split=count_occurrences, deal=True
    )
    checks = {
        name: sum_if(condition, "copies") for name, condition in row_checks.items()
    }
    checks["repeated_rows"] = F.sum(F.col("copies") - 1)
    if key:
        checks["conflicting_keys"] = (F.count("*") > 1).cast("long")
        per_key_aggs = [affected.alias(name) for name, affected in checks.items()]
        counts = counts.groupBy(*key).agg(
            *per_key_aggs, F.sum("copies").alias("copies")
        )
        checks = {name: F.sum(name) for name in checks}

    results = [
        F.struct(
            F.lit(name).alias("check_name"), F.zeroifnull(affected).alias("affected")
        )
        for name, affected in checks.items()
    ]
    totals = counts.agg(
        F.array(*results).alias("results"),
        F.zeroifnull(F.sum("copies")).alias("total_rows"),
    )
    return totals.select(F.inline("results"), "total_rows")
