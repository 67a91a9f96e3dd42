"""Resolve requests by login name and class, and build their responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.operators.joins import lookup
from coursemill.operators.unions import create_empty_df, union_with_label
from coursemill.plans.people.accounts import get_user_ids_by_name
from coursemill.schemas import CLASS_USER_KEY, LEARNER_KEY

REQUEST_KEY = ("user_name", "class_id")
# Columns present in every response, regardless of which reports it contains.
_RESPONSE_SCHEMA = """
    report string, user_name string, class_id long, user_id long, class_name string, course_id long,
    activity_id long, activity_name string, submit_time timestamp_ntz, self_check string,
    self_check_time timestamp_ntz, person_completed long, submit_rank long, solution_count long,
    completed long, top_percent long, label string, peak_density double,
    category string, medal_no int, medal_name string,
    points long, level long, time_part long, visit_part long, rewatch_part long, message string
"""


def resolve_requests(
    requests: DataFrame, users: DataFrame, classes: DataFrame
) -> DataFrame:
    """Deduplicate requests, drop those with null keys, and add `user_id`, `course_id` and `class_name`.

    `course_id` and `class_name` are null for an unknown class and are withheld from an unknown user.
    """
    with_user_ids = lookup(
        requests.select(*REQUEST_KEY).dropna().distinct(),
        get_user_ids_by_name(users),
        "user_name",
    )
    class_columns = [
        F.when(F.col("user_id").isNotNull(), F.col(name)).alias(name)
        for name in ("course_id", "class_name")
    ]
    return lookup(with_user_ids, classes, "class_id").select(
        *REQUEST_KEY, "user_id", *class_columns
    )


def build_responses(
    resolved: DataFrame,
    reports: Mapping[str, DataFrame],
    keys: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Join each report to the requests on its `keys`, union the results and sort by request key."""

    def join_to_requests(name: str) -> DataFrame:
        requests_df = resolved.select("user_name", "class_name", *keys[name])
        return lookup(reports[name].drop("user_name"), requests_df, keys[name], "inner")

    responses = union_with_label(
        {name: join_to_requests(name) for name in reports}, "report"
    )
    responses = create_empty_df(
        resolved.sparkSession, StructType.fromDDL(_RESPONSE_SCHEMA)
    ).unionByName(responses, allowMissingColumns=True)
    return responses.orderBy(
        *REQUEST_KEY,
        "report",
        "submit_time",
        "activity_id",
        "course_id",
        "category",
        "medal_no",
    )


def compute_page_metrics(
    resolved: DataFrame, works: DataFrame, standing: DataFrame, badges: DataFrame
) -> DataFrame:
    """Return one row of metrics per request from the works report, class standings and badge report of all learners."""
    sorted_works = F.sort_array(
        F.collect_set(F.struct("submit_time", "activity_id", "submit_rank"))
    )
    works_by_learner = works.groupBy(*CLASS_USER_KEY).agg(sorted_works.alias("works"))
    metrics = lookup(
        lookup(
            lookup(resolved, works_by_learner, CLASS_USER_KEY), standing, CLASS_USER_KEY
        ),
        badges,
        LEARNER_KEY,
    )

    def coalesce_for_known_user(
        column: str, default: object, alias: str | None = None
    ) -> Column:
        return F.when(
            F.col("user_id").isNotNull(), F.coalesce(column, F.lit(default))
        ).alias(alias or column)

    return metrics.select(
        *resolved.columns,
        coalesce_for_known_user("works.activity_id", [], "work_ids"),
        coalesce_for_known_user("works.submit_rank", [], "work_ranks"),
        coalesce_for_known_user("completed", 0),
        "top_percent",
        *[
            coalesce_for_known_user(name, 0)
            for name in badges.columns
            if name not in (*LEARNER_KEY, "units_passed")
        ],
    )
