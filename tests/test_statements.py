"""Tests that every deterministic job matches its reference SQL statement and has a scalable query plan."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from coursemill.cli import JOBS
from coursemill.session import temporary_settings
from coursemill.statements import load_statement
from tests.comparison import assert_matches_sql
from tests.conftest import LARGE_SCALE_SETTINGS

STATEMENT_NAME_OVERRIDES = {
    "sync_all": "refresh_counts",
    "sync_users": "merged_users",
    "sync_dimensions": "stacked_dimensions",
    "sync_student_works": "merged_works",
    "sync_log": "log_days",
    "refresh_site": "refreshed_site",
    "apply_self_checks": "applied_self_checks",
    "bound_sql_report": "completion_counts",
    "resolve_user_ids": "resolved_user_ids",
    "reconcile_roster": "reconciled_roster",
}
SAME_NAME_STATEMENTS = """
    rejected_submissions changed_submissions export_quality_report broken_references activity_name_history
    export_date_range solution_details solution_editor_context solution_backlog self_check_forms
    self_check_distribution course_overview course_catalog assignment_catalog student_works_report
    missing_assignments assignment_funnel class_progress completion_density completion_box_summary
    completion_outliers completion_histogram weekly_attendance attendance_streaks admin_flags linked_accounts
    active_students term_gradebook learner_features badge_report earned_medals score_messages class_leaderboard
    badge_rule_change level_up_times units_passed open_unit_activities unit_funnel activity_sets
    course_file_findings corrected_visits duration_profile watch_ratio video_engagement study_sessions
    online_time_without_overlap effort_before_submission usage_rollup weekly_retention withdrawn_records
    form_post_audit learner_pages learner_report points_against_work
""".split()
STATEMENTS = {
    **STATEMENT_NAME_OVERRIDES,
    **{name: name for name in SAME_NAME_STATEMENTS},
}

SLOW_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython"
)


def check(spark: SparkSession, job: str, folder: str, needs_rows: bool) -> None:
    result_df = JOBS[job](spark, folder)
    assert not SLOW_OPERATOR_PATTERN.search(
        result_df._jdf.queryExecution().sparkPlan().toString()
    )
    row_count = assert_matches_sql(result_df, load_statement(STATEMENTS[job]), folder)
    assert row_count > 0 or not needs_rows


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def checks(spark, request) -> dict[str, Future]:
    """Check the selected jobs concurrently on one dataset, since each mostly waits on Spark query planning.

    The edge-case dataset (awkward_dir) runs with the query plans that large inputs would get.
    """
    data_dir = request.getfixturevalue(request.param)
    needs_rows = request.param != "empty_dir"
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "checks" in item.fixturenames
    }
    settings = LARGE_SCALE_SETTINGS if request.param == "awkward_dir" else {}
    with temporary_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(check, spark, job, data_dir, needs_rows)
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", ["learner_features", "badge_report", "earned_medals"])
def test_badge_jobs_use_disjoint_log_scans_and_prune_name_columns(
    spark, sample_dir, capsys, job
):
    JOBS[job](spark, sample_dir, class_id=7).explain("formatted")
    video_scan, non_video_scan = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "access_log.parquet" in node
    ]
    assert (
        "EqualTo(activity_type,video)" in video_scan
        and "Not(EqualNullSafe(activity_type,video))" in non_video_scan
    )
    for scan in (video_scan, non_video_scan):
        assert "EqualTo(class_id,7)" in scan and "GreaterThan(duration_s,5)" in scan
        assert "_name" not in scan


def test_video_length_join_shuffles_only_video_visits(
    spark, sample_dir, large_scale_plans
):
    plan = (
        JOBS["badge_report"](spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (shuffle_subplan,) = re.findall(
        r"Exchange hashpartitioning\(coalesce\(activity_id.*?FileScan", plan, re.DOTALL
    )
    assert re.search(r"Filter .*activity_type#\d+ = video", shuffle_subplan)
