"""Tests for badge rules against hand-calculated results."""

import pytest

from coursemill.plans.badges import jobs
from tests.comparison import rows
from tests.tables import make_visit


@pytest.fixture
def three_learners(make_data):
    video_views = [(1, 300), (1, 301), (1, 5), (2, 600), (3, 599)]
    log = [
        *[make_visit(video_id, seconds, "video") for video_id, seconds in video_views],
        make_visit(5, 900, "assignment"),
        make_visit(5, 300, "assignment"),
        make_visit(6, 450, "discussion"),
        make_visit(7, 150),
        make_visit(5, 600, "assignment", user_id=2),
        make_visit(4, 6, "video", user_id=3, class_id=11),
        make_visit(4, 9000, "video", user_id=4, class_id=None),
    ]
    return make_data(
        access_log=log, video_lengths=[(1, 600), (2, 1000), (2, 10), (4, 0)]
    )


def test_computes_all_nine_learner_features(spark, three_learners):
    assert rows(jobs.learner_features(spark, three_learners)) == [
        (1, 10, 1, 4, 1800, 1, 2, 3600, 2, 1200, 1, 450),
        (1, 10, 2, 0, 0, 0, 0, 600, 1, 600, 0, 0),
        (1, 11, 3, 1, 6, 0, 1, 6, 0, 0, 0, 0),
    ]


def test_filters_features_by_class_and_video_activity(spark, three_learners):
    assert rows(
        jobs.learner_features(spark, three_learners, class_id=10, require_video=True),
        "user_id",
    ) == [(1,)]


def test_reports_points_and_levels_for_single_user(spark, three_learners):
    assert rows(jobs.badge_report(spark, three_learners, user_id=1)) == [
        (1, 10, 1, 2, 7, 8, 2, 0, 0, 0, 1, 0, 0)
    ]


@pytest.fixture
def shared_activity(make_data):
    """Activity 2 belongs to three units. Unit 1 also requires activity 3, whose visits are too short or in another class."""
    return make_data(
        access_log=[
            make_visit(1, 10),
            make_visit(2, 1790),
            make_visit(3, 5),
            make_visit(3, 60, class_id=11),
        ],
        syllabus=[
            (1, 0, 1),
            (1, 0, 2),
            (1, 0, 2),
            (1, 0, None),
            (1, 1, 2),
            (1, 1, 3),
            (1, 11, 2),
            (2, 5, 1),
        ],
    )


def test_passing_unit_requires_all_activities_in_same_class(spark, shared_activity):
    assert rows(jobs.units_passed(spark, shared_activity)) == [
        (1, 10, 1, 0, 2),
        (1, 10, 1, 11, 1),
    ]
    incomplete_units = jobs.open_unit_activities(spark, shared_activity)
    assert rows(incomplete_units) == [
        (1, 10, 1, 1, 2, 1, [3]),
        (1, 11, 1, 1, 2, 1, [2]),
    ]


def test_activity_in_multiple_units_is_scored_once(spark, shared_activity):
    report = jobs.badge_report(spark, shared_activity, class_id=10)
    assert rows(report, "online_points", "units_passed", "medal_count") == [(1, 2, 1)]


def test_score_messages_use_custom_templates(spark, three_learners):
    messages = jobs.score_messages(
        spark,
        three_learners,
        templates={"problem": "{user_id}: {visit_part}+{time_part}%"},
    )
    assert rows(messages.filter("category = 'problem'"), "message") == [
        ("1: 6+2%",),
        ("2: 3+1%",),
        ("3: 0+0%",),
    ]


def test_leaderboard_breaks_ties_by_lowest_user_id(spark, make_data):
    log = [
        make_visit(duration_s=1800 * points, user_id=user_id)
        for user_id, points in {1: 2, 2: 5, 3: 5, 4: 1}.items()
    ]
    leaderboard = jobs.class_leaderboard(spark, make_data(access_log=log), places=2)
    assert rows(leaderboard) == [(1, 10, 1, 2, 5, 4), (1, 10, 2, 3, 5, 4)]


def test_single_visit_can_trigger_multiple_level_ups(spark, make_data):
    log = [
        make_visit(duration_s=1800 * points, entered_ms=entered_ms)
        for entered_ms, points in [(3, 29), (1, 5), (2, 1), (None, 99)]
    ]
    level_ups = jobs.level_up_times(spark, make_data(access_log=log))
    assert rows(level_ups, "level", "reached_ms") == [(1, 2), (2, 3), (3, 3), (4, 3)]


def test_audit_reports_data_quality_issues_in_course_files(spark, make_data):
    data = make_data(
        access_log=[
            make_visit(video_id, activity_type="video") for video_id in (1, 2, 3, 4, 4)
        ],
        video_lengths=[(1, 60), (1, 60), (2, 0), (3, 60), (3, 90), (4, None)],
        syllabus=[(1, 0, 1), (1, 0, 9), (1, 11, 1)],
    )
    assert rows(jobs.course_file_findings(spark, data)) == [
        ("conflicting_lengths", 1, 3, None, 1),
        ("never_visited", 1, 9, 0, 0),
        ("no_length", 1, 4, None, 2),
        ("unit_without_medal", 1, 1, 11, 1),
        ("zero_length", 1, 2, None, 1),
    ]
