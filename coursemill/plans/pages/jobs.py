"""Entry points for the learner reports by login name and the daily job that persists them.

Each report serves either a single request, given by `user_name` and `class_id`, or every request in the Parquet table
`requests`, which has those two columns. If neither is given, it covers everyone who has posted a form in a class.
Ranks and percentages are always computed over the whole class. An unknown name or class does not raise an error.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.operators.joins import filter_by_values
from coursemill.plans.badges import jobs as badges
from coursemill.plans.badges.rules import (
    DEFAULT_MEDAL_NAMES,
    DEFAULT_MESSAGES,
    DEFAULT_RULES,
    ScoringRules,
)
from coursemill.plans.courses import jobs as courses
from coursemill.plans.pages.reports import (
    REPORT_KEYS,
    LiveReports,
    StoredReports,
    build_site_summary,
)
from coursemill.plans.pages.requests import (
    REQUEST_KEY,
    build_responses,
    compute_page_metrics,
    resolve_requests,
)
from coursemill.plans.progress.distributions import completion_counts
from coursemill.plans.progress.standing import top_percent
from coursemill.plans.refresh import jobs as refresh
from coursemill.plans.refresh.dimensions import find_or_derive
from coursemill.plans.solutions.edits import store_edits
from coursemill.plans.solutions.self_checks import store_self_checks
from coursemill.schemas import FORM_POSTS
from coursemill.session import run_concurrently
from coursemill.sources.parquet_files import read_parquet
from coursemill.sources.scratch import materialize, scratch_scope
from coursemill.sources.tables import (
    DataLocation,
    open_warehouse,
    read_table,
    with_warehouse,
)

FULL_REPORTS = ("works", "progress", "medals", "messages")


def refresh_site(
    spark: SparkSession,
    data: DataLocation,
    *,
    rules: ScoringRules = DEFAULT_RULES,
    medal_names: Mapping[str, Sequence[str]] = DEFAULT_MEDAL_NAMES,
    templates: Mapping[str, str] = DEFAULT_MESSAGES,
) -> DataFrame:
    """Run the daily pipeline: refresh tables, apply form posts, persist all reports and summarize them per learner.

    Posts are matched against the refreshed user names and the submissions inserted by this run. Every step is
    idempotent, so a failed run can simply be retried. `stored_learner_report` reads the reports written here.
    """
    data = with_warehouse(spark, data)
    warehouse = open_warehouse(spark, data)
    with scratch_scope(spark):
        posts = read_table(spark, data, "form_posts")
        refresh.sync_all(spark, data)
        self_checks_task = partial(
            store_self_checks, posts, warehouse.read("users"), warehouse
        )
        run_concurrently(
            spark, [self_checks_task, partial(store_edits, posts, warehouse)]
        )
        return build_site_summary(
            StoredReports(warehouse).replace(
                LiveReports(spark, data, rules, medal_names, templates)
            )
        )


def learner_pages(
    spark: SparkSession,
    data: DataLocation,
    *,
    user_name: str | None = None,
    class_id: int | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Return the metrics for a learner's works, progress and badge pages, by login name and class."""
    works = filter_by_values(
        read_table(spark, data, "student_works"), class_id=class_id
    )
    return compute_page_metrics(
        _resolve_page_requests(
            spark, data, read_table(spark, data, "users"), user_name, class_id, requests
        ),
        courses.student_works_report(spark, data, class_id=class_id),
        top_percent(completion_counts(works)),
        badges.badge_report(spark, data, class_id=class_id),
    )


def learner_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    reports: Sequence[str] = FULL_REPORTS,
    user_name: str | None = None,
    class_id: int | None = None,
    requests: str | None = None,
    rules: ScoringRules = DEFAULT_RULES,
    medal_names: Mapping[str, Sequence[str]] = DEFAULT_MEDAL_NAMES,
    templates: Mapping[str, str] = DEFAULT_MESSAGES,
) -> DataFrame:
    """Compute the full works, progress, medal and message reports from the current tables, by login name and class.

    The selected `reports` are unioned into one DataFrame, with each learner's works ordered by submission time.
    """
    _validate_report_names(reports)
    resolved = _resolve_page_requests(
        spark, data, read_table(spark, data, "users"), user_name, class_id, requests
    )
    matched = materialize(resolved.filter(F.col("user_id").isNotNull()), "requests")
    user_id = None if user_name is None else matched.agg(F.max("user_id")).first()[0]
    live = LiveReports(spark, data, rules, medal_names, templates, class_id, user_id)
    report_dfs = {
        name: live.progress(matched) if name == "progress" else getattr(live, name)()
        for name in reports
    }
    return build_responses(matched, report_dfs, REPORT_KEYS)


def stored_learner_report(
    spark: SparkSession,
    data: DataLocation,
    *,
    reports: Sequence[str] = FULL_REPORTS,
    user_name: str | None = None,
    class_id: int | None = None,
    requests: str | None = None,
) -> DataFrame:
    """Return `learner_report` as of the last `refresh_site`, reading only a few warehouse data pages and no exports."""
    _validate_report_names(reports)
    stored = StoredReports(open_warehouse(spark, data))
    resolved = _resolve_page_requests(
        spark, data, stored.read("logins"), user_name, class_id, requests
    )
    matched = materialize(resolved.filter(F.col("user_id").isNotNull()), "requests")
    report_dfs = run_concurrently(
        spark, [partial(stored.rows_for, name, matched) for name in reports]
    )
    return build_responses(matched, dict(zip(reports, report_dfs)), REPORT_KEYS)


def _validate_report_names(reports: Sequence[str]) -> None:
    if not reports or not set(reports) <= set(REPORT_KEYS):
        raise ValueError(f"choose one or more reports from {', '.join(REPORT_KEYS)}")


def _resolve_page_requests(
    spark: SparkSession,
    data: DataLocation,
    users: DataFrame,
    user_name: str | None,
    class_id: int | None,
    path: str | None,
) -> DataFrame:
    if path:
        requests_df = read_parquet(
            spark, path, StructType([FORM_POSTS[name] for name in REQUEST_KEY])
        )
    elif user_name is not None and class_id is not None:
        requests_df = (
            spark.range(1)
            .select(F.lit(user_name), F.lit(class_id).cast("long"))
            .toDF(*REQUEST_KEY)
        )
    else:
        requests_df = read_table(spark, data, "form_posts")
    classes = filter_by_values(
        find_or_derive(spark, data, "classes"), class_id=class_id
    )
    requests_df = filter_by_values(requests_df, user_name=user_name, class_id=class_id)
    return resolve_requests(
        requests_df, filter_by_values(users, user_name=user_name), classes
    )
