"""Test jobs on small inputs, including edge cases, against results computed by hand from each job's rules."""

from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date

import pytest

from coursemill.cli import JOBS
from coursemill.functions.times import DAY_MS
from tests.comparison import assert_same_rows, rows
from tests.tables import parse_timestamp, make_visit, make_submission, write_tables

EARLY = parse_timestamp("2021-03-01 10:00")
LATE = parse_timestamp("2021-03-02 10:00")
# Monday 2021-01-04 00:00 UTC+8, in epoch milliseconds.
MONDAY_MS = 1_609_689_600_000


def make_post(
    post_id: int, user_name: str | None, form_name: str = "self_check", **overrides
) -> dict:
    defaults = {
        "class_id": 10,
        "activity_id": 100,
        "choice": "same",
        "posted_at": EARLY,
    }
    return {
        "post_id": post_id,
        "form_name": form_name,
        "user_name": user_name,
        **defaults,
        **overrides,
    }


def make_case(expected: list[tuple], **tables: list) -> tuple[list[tuple], dict]:
    return expected, tables


CASES = {
    "changed_submissions": make_case(
        [(1, 10, 100, "", None, "changed", None, None)] * 2
        + [
            (2, 10, 100, "a", EARLY, "changed", "a", LATE),
            (1, None, 100, None, None, "new", None, None),
        ],
        student_works=[
            make_submission(1),
            make_submission(2, attachment="a", submit_time=LATE),
            make_submission(3),
        ],
        submissions_export=[
            make_submission(1),
            make_submission(1, class_id=None),
            make_submission(2, attachment="a", submit_time=EARLY),
        ]
        + [make_submission(1, attachment="")] * 2,
    ),
    "export_quality_report": make_case(
        [
            ("access_log", "repeated_rows", 1, 4),
            ("access_log", "placeholder_course", 2, 4),
            ("access_log", "placeholder_activity", 0, 4),
            ("access_log", "short_visit", 3, 4),
            ("access_log", "no_class", 1, 4),
            ("access_log", "no_time", 1, 4),
            ("users_export", "repeated_rows", 1, 4),
            ("users_export", "no_user_name", 2, 4),
            ("users_export", "conflicting_keys", 1, 4),
            ("submissions_export", "repeated_rows", 0, 2),
            ("submissions_export", "no_class", 2, 2),
            ("submissions_export", "no_time", 1, 2),
            ("submissions_export", "conflicting_keys", 1, 2),
        ],
        access_log=[make_visit(1, 5, course_name="undefined")] * 2
        + [
            make_visit(1, None, class_id=None),
            make_visit(1, 6, entered_ms=None, course_name="Undefined"),
        ],
        users_export=[(1, "a"), (1, "A"), (2, None), (2, None)],
        submissions_export=[
            make_submission(class_id=None),
            make_submission(class_id=None, submit_time=EARLY),
        ],
    ),
    "broken_references": make_case(
        [
            ("student_works", "user_id", 2, 2),
            ("student_works", "activity_id", 101, 1),
            ("user_roles", "user_id", 3, 1),
        ]
        + [("solutions", "activity_id", None, 1)],
        users=[(1,)],
        activities=[(1, 100), (2, 100)],
        student_works=[make_submission(1), make_submission(2), make_submission(2, 101)],
        user_roles=[(1, "Admin"), (3, None)],
        solutions=[(1, 100), (2, None)],
    ),
    "withdrawn_records": make_case(
        [("users", None, None, None, 2, 2, 1), ("users", None, None, None, 3, 0, 0)]
        + [
            ("activities", 2, None, 100, None, 2, 0),
            ("student_works", None, 10, 101, 2, 1, 1),
        ],
        users=[(1, "a"), (2, "b"), (3, "c")],
        activities=[(1, 100), (2, 100)],
        student_works=[
            make_submission(1),
            make_submission(2, self_check=" "),
            make_submission(2, 101, self_check="none"),
        ],
        users_export=[(1, None)],
        access_log=[make_visit(100, 0, activity_name="[object Object]")],
        submissions_export=[
            make_submission(1),
            make_submission(2),
            make_submission(2, 101, class_id=None),
        ],
    ),
    "activity_name_history": make_case(
        [(1, 100, 1, "A", 1, 3), (1, 100, 2, "a", 3, 6), (1, 100, 3, "A", 6, None)],
        access_log=[
            make_visit(activity_name=name, entered_ms=entered_ms)
            for name, entered_ms in [
                ("A", 1),
                ("A", 2),
                ("B", 3),
                ("a", 3),
                (None, 4),
                ("[object Object]", 5),
                ("A", 6),
            ]
        ]
        + [
            make_visit(activity_name="Z", entered_ms=None),
            make_visit(101, activity_name=None),
        ],
    ),
    "solution_editor_context": make_case(
        [(1, 100, "New", "Loops", 4, None), (1, 101, "New", None, None, None)],
        access_log=[
            make_visit(),
            make_visit(course_name="New", entered_ms=1),
            make_visit(course_id=2, course_name="undefined"),
        ],
        activities=[(1, 100, "Loops"), (1, 101), (2, 200)],
        solutions=[(5, 100, "later"), (4, 100, None), (6, 200, "unseen")],
    ),
    "solution_backlog": make_case(
        [(1, 101, "empty", 2, EARLY, 1), (1, 100, "missing", 1, None, 2)],
        activities=[
            (1, activity_id, None, "assignment") for activity_id in (100, 101, 102, 103)
        ]
        + [(1, 104, None, "video")],
        solutions=[(1, 101, ""), (2, 101, "hidden by the first"), (3, 102, " ")],
        student_works=[
            make_submission(1, 100),
            make_submission(1, 102),
            make_submission(1, 103, self_check="none"),
            make_submission(1, 104),
        ]
        + [
            make_submission(1, 101, submit_time=LATE),
            make_submission(2, 101, class_id=20, submit_time=EARLY, self_check="  "),
        ],
    ),
    "self_check_forms": make_case(
        [
            (10, 1, 100, 1, "ann", "Loops", True, True, "same"),
            (10, 2, 101, 1, "bo", None, False, False, "close "),
        ],
        users=[(1, "ann"), (2, "bo")],
        user_roles=[(1, "Admin"), (1, "Admin"), (2, "admin")],
        activities=[(1, 100, "Loops"), (1, 101)],
        solutions=[(1, 100, " "), (2, 101, ""), (3, 101, "second")],
        student_works=[
            make_submission(1, self_check="better"),
            make_submission(2, 101, self_check="close "),
            make_submission(3),
            make_submission(1, 999),
        ],
    ),
    "form_post_audit": make_case(
        [
            (1, "self_check", 100, 1, False, "applied", None),
            (2, "self_check", 100, 1, False, "superseded", 1),
            (3, "self_check", 100, None, False, "invalid_choice", None),
            (4, "self_check", 100, None, False, "unknown_user", None),
            (5, "self_check", 100, 2, True, "unknown_work", None),
            (6, "solution", 100, 2, True, "superseded", 7),
            (7, "solution", 100, None, False, "applied", None),
            (8, "solution", None, 2, True, "no_activity", None),
            (9, "feedback", 100, 1, False, "unknown_form", None),
        ],
        users=[(1, "ann"), (2, "bo"), (3, "ann")],
        user_roles=[(2, "Admin"), (2, "Admin"), (3, "Admin")],
        student_works=[make_submission(1)],
        form_posts=[
            make_post(1, "ann", posted_at=LATE),
            make_post(2, "ann"),
            make_post(2, "ann"),
            make_post(3, None, choice=None),
        ]
        + [
            make_post(4, "Ann"),
            make_post(5, "bo"),
            make_post(6, "bo", "solution"),
            make_post(7, None, "solution"),
        ]
        + [
            make_post(8, "bo", "solution", activity_id=None),
            make_post(9, "ann", "feedback"),
        ],
    ),
    "course_catalog": make_case(
        [(1, "Course", 1, 3), (2, None, 0, 2), (3, "Course", 0, 0)],
        access_log=[
            make_visit(),
            make_visit(course_id=2, course_name=None),
            make_visit(course_id=3),
        ],
        activities=[
            (1, 100, None, "assignment"),
            (1, 101, None, "assignment "),
            (2, 100, None, "video"),
            (4, 400),
        ],
        solutions=[(1, 100, ""), (2, 100, None), (3, 101, "x"), (4, 400, "x")],
    ),
    "missing_assignments": make_case(
        [
            (10, 2, 100, 1, "Loops", 2),
            (10, 1, 101, 1, None, 0),
            (10, 2, 101, 1, None, 0),
        ],
        access_log=[
            make_visit(course_id=2, entered_ms=None),
            make_visit(duration_s=0, user_id=2),
        ],
        activities=[
            (1, 100, "Loops", "assignment"),
            (1, 101, None, "assignment"),
            (2, 200, None, "assignment"),
        ],
        student_works=[
            make_submission(1),
            make_submission(9),
            make_submission(2, class_id=20),
        ],
    ),
    "assignment_funnel": make_case(
        [(10, 100, 3, 2, 2, 1, 1, 1), (10, 101, 0, 0, 1, 0, 1, 0)],
        access_log=[
            make_visit(100, 6, "assignment", user_id=user_id) for user_id in (1, 1, 2)
        ]
        + [
            make_visit(100, 5, "assignment", user_id=3),
            make_visit(101, 60, "Assignment"),
        ],
        student_works=[
            make_submission(1, self_check="none"),
            make_submission(3, self_check=" "),
            make_submission(1, 101),
        ],
    ),
    "resolve_user_ids": make_case(
        [("ann", 2, 2, 1), ("ANN  ", None, 0, 1), (" ann", None, 0, None)],
        users=[(1, "Ann "), (2, "ann"), (3, "ann"), (0, None)],
        form_posts=[
            make_post(post_id, name)
            for post_id, name in enumerate(["ann", "ann", "ANN  ", " ann", None])
        ],
    ),
    "active_students": make_case(
        [
            (10, 1, "ann", "nan", None, None, None, None),
            (20, 1, "ann", "nan", None, None, None, None),
        ],
        users=[(1, "ann", "nan"), (2, "idle")],
        student_works=[
            make_submission(1),
            make_submission(1, 101),
            make_submission(1, class_id=20),
            make_submission(3),
        ],
    ),
    "reconcile_roster": make_case(
        [
            (10, "01", "李雷", "both", 2),
            (10, None, "", "both", 1),
            (10, "02", "李雷 ", "left_only", 0),
        ]
        + [(10, None, None, "left_only", 0), (20, "01", "李雷", "left_only", 0)],
        users=[
            {"user_id": user_id, "real_name": name}
            for user_id, name in enumerate(["李雷", "李雷", "", None])
        ],
        student_works=[make_submission(user_id) for user_id in range(4)]
        + [make_submission(0, 101)],
        roster=[
            (10, "01", "李雷"),
            (10, None, ""),
            (10, "02", "李雷 "),
            (10,),
            (10,),
            (20, "01", "李雷"),
        ],
    ),
    "term_gradebook": make_case(
        [
            (10, 1, "Ann", "007", True, 4, 2, 1, 126),
            (10, 2, None, None, False, 0, 0, 0, 0),
        ]
        + [(20, 1, "Ann", "007", False, 1, 0, 0, 0)],
        users=[{"user_id": 1, "real_name": "Ann", "ssid": "007"}],
        roster=[(10, "x", "Ann"), (10, "y", "Ann"), (10,), (20, "007", "ann")],
        access_log=[
            make_visit(),
            make_visit(),
            make_visit(duration_s=6, course_id=2),
            make_visit(duration_s=5, user_id=2),
        ],
        student_works=[
            make_submission(1, 4, self_check="none"),
            make_submission(class_id=20, self_check=" "),
        ]
        + [
            make_submission(
                1, day, submit_time=parse_timestamp(f"2021-01-0{day + 1} 23:00")
            )
            for day in (1, 2, 3)
        ],
    ),
    "learner_pages": make_case(
        [
            (
                "bo",
                10,
                2,
                1,
                "Class",
                [101, 100],
                [1, 2],
                2,
                33,
                20,
                0,
                0,
                0,
                2,
                0,
                0,
                0,
                1,
            ),
            ("bo", 99, 2, None, None, [], [], 0, None, *[0] * 9),
            ("Bo", 10, *[None] * 16),
        ],
        form_posts=[
            make_post(1, "bo"),
            make_post(2, "bo"),
            make_post(3, "bo", class_id=99),
            make_post(4, "Bo"),
            make_post(5, None),
        ],
        users=[(2, "bo"), (3, "bo")],
        activities=[(1, 100), (2, 100), (1, 101)],
        student_works=[
            make_submission(1, 100),
            make_submission(1, 102),
            make_submission(1, 103),
            make_submission(2, 100, submit_time=LATE),
            make_submission(2, 101),
        ],
        access_log=[
            make_visit(duration_s=36_000, user_id=2),
            make_visit(user_id=2, course_id=2, entered_ms=-1),
        ],
    ),
    "badge_rule_change": make_case(
        # Under the two rule sets, 18,000 s yields 10 vs. 15 online points and 61 vs. 32 social points.
        [
            (1, "online", 1, 2, 2),
            (1, "engagement", 0, 0, 2),
            (1, "problem", 0, 0, 2),
            (1, "social", 20, 3, 2),
        ],
        access_log=[
            make_visit(100, 18_000, "discussion", class_id=class_id)
            for class_id in (10, 20)
        ],
    ),
    "unit_funnel": make_case(
        [(1, 10, 0, 3, 2, 1, 1), (1, 10, 5, 3, 2, 2, 1), (1, 10, 7, 3, 0, 0, 0)],
        syllabus=[
            (1, 0, 100),
            (1, 0, 100),
            (1, 0, 101),
            (1, 5, 101),
            (1, 7, 102),
            (1, None, 100),
            (1, 9),
            (2, 0, 100),
        ],
        access_log=[
            make_visit(100),
            make_visit(101),
            make_visit(101, user_id=2),
            make_visit(100, 5, user_id=2),
            make_visit(999, user_id=3),
        ],
    ),
    "activity_sets": make_case(
        [
            ("required", 1, 0, None, None, [100, 101], 2),
            ("visited", 1, None, 10, 1, [7, 100], 2),
        ],
        syllabus=[(1, 0, 101), (1, 0, 100), (1, 0, 101), (1, 1), (1, None, 102)],
        access_log=[
            make_visit(100),
            make_visit(7),
            make_visit(100),
            make_visit(8, 5),
            make_visit(9, class_id=None),
        ],
    ),
    "corrected_visits": make_case(
        [
            (
                1,
                10,
                1,
                100,
                MONDAY_MS - 1,
                6,
                MONDAY_MS + 5_999,
                "2021-01-03T23:59:59",
                "2021-01-04T00:00:05",
            )
        ]
        * 2
        + [(1, 10, 1, 100, None, 60, None, None, None)],
        access_log=[make_visit(100, 6, entered_ms=MONDAY_MS - 1)] * 2
        + [
            make_visit(entered_ms=None),
            make_visit(100, 5),
            make_visit(100, -9),
            make_visit(100, None),
            make_visit(class_id=None),
        ],
    ),
    "watch_ratio": make_case(
        [(1, 10, 1, 1, 0, 60, 120, 0.5, False), (1, 10, 1, 2, 0, 60, 40, 1.5, True)]
        + [
            (1, 10, 1, 3, 0, 60, 0, None, True),
            (1, 10, 1, 4, 0, 60, None, None, False),
        ],
        access_log=[make_visit(video_id, 60, "video") for video_id in (1, 2, 3, 4)]
        + [make_visit(1, 60, "Video")],
        video_lengths=[(1, 100), (1, 120), (2, 40), (3, 0), (4, None), (None, 9)],
    ),
    "video_engagement": make_case(
        [
            (1, 1, 4, 200, 3, 1, 100, 1, 0.4),
            (1, 2, 1, 60, 1, 0, 0, 1, None),
            (1, 3, 1, 60, 1, 0, None, 0, None),
        ],
        access_log=[
            make_visit(1, duration_s, "video", user_id=user_id)
            for user_id, duration_s in [(1, 10), (2, 30), (3, 50)]
        ]
        + [
            make_visit(1, 110, "video", class_id=20),
            make_visit(2, 60, "video"),
            make_visit(3, 60, "video"),
            make_visit(3, 5, "video"),
        ],
        video_lengths=[(1, 100), (2, 0)],
    ),
    "usage_rollup": make_case(
        [
            ("class", 1, 10, 2, 1, 30, 10, 0, 0, 20),
            ("class", 1, 20, 1, 1, 40, 0, 40, 0, 0),
        ]
        + [
            ("class", 2, 30, 1, 1, 80, 0, 0, 80, 0),
            ("course", 1, None, 3, 1, 70, 10, 40, 0, 20),
        ]
        + [
            ("course", 2, None, 1, 1, 80, 0, 0, 80, 0),
            ("all", None, None, 4, 2, 150, 10, 40, 80, 20),
        ],
        access_log=[
            make_visit(1, 10, "video"),
            make_visit(1, 20, None),
            make_visit(1, 40, "assignment", class_id=20),
        ]
        + [
            make_visit(1, 80, "discussion", course_id=2, class_id=30, user_id=2),
            make_visit(class_id=None),
        ],
    ),
    "weekly_retention": make_case(
        [(1, date(2020, 12, 28), 0, 2, 2, 1.0), (1, date(2020, 12, 28), 1, 1, 2, 0.5)]
        + [(1, date(2020, 12, 28), 3, 1, 2, 0.5), (1, date(2021, 1, 4), 0, 1, 1, 1.0)],
        access_log=[
            make_visit(
                user_id=user_id, class_id=class_id, entered_ms=MONDAY_MS + offset_ms
            )
            for class_id, (user_id, offset_ms) in enumerate(
                [(1, -1), (2, -1), (1, 0), (1, 1), (2, 14 * DAY_MS), (3, 0)]
            )
        ]
        + [
            make_visit(100, 5, user_id=3, entered_ms=0),
            make_visit(user_id=4, entered_ms=None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory) -> dict[str, Future]:
    """Run the selected cases concurrently, since each spends most of its time waiting on Spark query planning."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if "results" in item.fixturenames
    }
    data_dirs = {
        job: write_tables(tmp_path_factory.mktemp(job), **CASES[job][1])
        for job in selected_jobs
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: rows(JOBS[job](spark, data_dirs[job])), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", CASES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job][0])
