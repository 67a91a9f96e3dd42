"""Tests for the course, progress and solution reports against hand-computed results."""

from datetime import date

import pytest

from coursemill.plans.courses import jobs as courses
from coursemill.plans.pages import jobs as pages
from coursemill.plans.progress import jobs as progress
from coursemill.plans.solutions import jobs as solutions
from tests.comparison import rows
from tests.tables import (
    parse_timestamp,
    make_visit,
    make_submission,
    make_completed_submissions,
)


@pytest.fixture
def three_submitters(make_data):
    submit_times = {1: "2021-03-01 10:00", 2: "2021-03-01 09:00", 3: "2021-03-01 10:00"}
    submissions = [
        make_submission(user_id, submit_time=parse_timestamp(time))
        for user_id, time in submit_times.items()
    ]
    return make_data(
        student_works=[
            *submissions,
            make_submission(
                1,
                101,
                submit_time=parse_timestamp("2021-02-01 08:00"),
                self_check="it's",
            ),
            make_submission(1, 102),
        ],
        activities=[
            (1, 100, "Loops", "assignment"),
            (1, 101, "Lists", "assignment"),
            (2, 102, "Maps", "assignment"),
        ],
        solutions=[(1, 101, None), (2, 101, "text")],
    )


def test_submit_rank_orders_by_submit_time_then_user_id(spark, three_submitters):
    report_df = courses.student_works_report(spark, three_submitters).filter(
        "activity_id = 100"
    )
    assert rows(report_df, "user_id", "submit_rank") == [(1, 2), (2, 1), (3, 3)]


def test_single_learner_report_is_sorted_by_time_with_class_wide_ranks(
    spark, three_submitters
):
    report_rows = courses.student_works_report(
        spark, three_submitters, class_id=10, user_id=1
    ).collect()
    actual = [
        (row.activity_id, row.submit_rank, row.person_completed, row.solution_count)
        for row in report_rows
    ]
    assert actual == [(102, 1, 1, 0), (101, 1, 1, 2), (100, 2, 3, 0)]


def test_assignment_catalog_filters_by_course(spark, three_submitters):
    catalog_df = courses.assignment_catalog(spark, three_submitters, course_id=1)
    assert rows(catalog_df) == [(1, 100, "Loops", 0), (1, 101, "Lists", 2)]


def test_solution_details_uses_first_solution_even_if_text_is_null(
    spark, three_submitters
):
    details_df = solutions.solution_details(spark, three_submitters).filter(
        "course_id = 1"
    )
    assert rows(details_df, "activity_id", "post_text", "has_solution") == [
        (100, "", False),
        (101, None, False),
    ]


@pytest.mark.parametrize(("answer", "matches"), [("it's", 1), ("' OR '1' = '1", 0)])
def test_sql_parameters_are_bound_as_literals(spark, three_submitters, answer, matches):
    # The second answer is a synthetic SQL injection attempt.
    sql = "SELECT count(*) FROM Student_Works JOIN activities USING (activity_id) WHERE self_check = :answer"
    report_df = courses.bound_sql_report(
        spark, three_submitters, sql=sql, parameters={"answer": answer}
    )
    assert rows(report_df) == [(matches,)]


def test_sql_resolves_derived_tables_and_file_names_without_leaking_views(
    spark, make_data, tmp_path
):
    data_dir = make_data(
        access_log=[make_visit(), make_visit(user_id=2)], activities=[(1, 100)]
    )
    sql = """
        WITH enrolled AS (SELECT * FROM enrollment JOIN classes USING (class_id) JOIN courses USING (course_id))
        SELECT user_id, '{' || course_name || '}' FROM enrolled JOIN stored_activities USING (course_id)
        ORDER BY user_id DESC;
    """
    assert courses.bound_sql_report(spark, data_dir, sql=sql).collect() == [
        (2, "{Course}"),
        (1, "{Course}"),
    ]
    assert spark.catalog.listTables() == []
    with pytest.raises(FileNotFoundError):
        courses.bound_sql_report(spark, str(tmp_path), sql="FROM stored_activities")


def test_learner_reports_filter_by_user_name(spark, make_data):
    data_dir = make_data(
        users=[(1, "ann"), (2, "bo")],
        activities=[(1, 100)],
        student_works=[
            {"user_id": user_id, "class_id": 10, "activity_id": 100}
            for user_id in (1, 2)
        ],
        access_log=[
            make_visit(duration_s=36_000, user_id=user_id) for user_id in (1, 2)
        ],
    )

    def run_report(name: str, *columns: str, user_name: str = "bo") -> list[tuple]:
        return rows(
            pages.learner_report(
                spark, data_dir, reports=[name], user_name=user_name, class_id=10
            ),
            *columns,
        )

    assert run_report("works", "user_name", "submit_rank", "person_completed") == [
        ("bo", 2, 2)
    ]
    assert run_report("progress", "user_id", "top_percent") == [(2, 33)]
    assert run_report("medals", "user_id", "category", "medal_no") == [(2, "online", 1)]
    assert run_report("messages", "user_id") == [(2,)] * 4
    assert run_report("works", user_name="nobody") == []
    assert rows(
        pages.learner_pages(spark, data_dir, user_name="bo", class_id=10), "work_ranks"
    ) == [([2],)]


def test_course_overview_rate_rounds_half_up_and_is_null_without_activities(
    spark, make_data
):
    data_dir = make_data(
        access_log=[
            make_visit(),
            make_visit(course_id=2, class_id=20, class_name=None),
            make_visit(user_id=2),
        ],
        users=[(1, "ann"), (2, "bo")],
        activities=[(1, activity_id) for activity_id in range(8)],
        student_works=[make_submission()],
    )
    assert rows(courses.course_overview(spark, data_dir, user_name="ann")) == [
        (1, 10, "ann", 1, "Course- Class", 8, 1, 13),
        (1, 20, "ann", 2, None, None, 0, None),
    ]


def test_top_percent_counts_only_submitters(spark, make_data):
    data_dir = make_data(
        student_works=make_completed_submissions(2, 5, 5, 1),
        access_log=[make_visit(user_id=5, duration_s=0)],
    )
    all_rows = rows(progress.class_progress(spark, data_dir))
    assert [row[1:5] for row in all_rows] == [
        (1, 2, 40, "You are in top 40%!"),
        (2, 5, 0, "You are in top 0%!"),
        (3, 5, 20, "You are in top 20%!"),
        (4, 1, 60, "You are in top 60%!"),
        (5, 0, None, "You haven't accomplished anything yet!"),
    ]
    assert rows(progress.class_progress(spark, data_dir, class_id=10, user_id=4)) == [
        pytest.approx(all_rows[3])
    ]


def test_density_skips_zero_variance_classes_and_flags_first_maximum_as_peak(
    spark, make_data
):
    data_dir = make_data(
        student_works=make_completed_submissions(1, 2, 3)
        + make_completed_submissions(3, 3, class_id=11)
    )
    curve = rows(progress.completion_density(spark, data_dir))
    assert [row[:2] for row in curve] == [(10, point) for point in range(200)]
    assert (curve[0][2], curve[-1][2]) == pytest.approx((-1.408225, 5.408225))
    assert [point for _, point, _, _, is_peak in curve if is_peak] == [99]
    assert sum(row[3] for row in curve) * (curve[1][2] - curve[0][2]) == pytest.approx(
        1, abs=0.002
    )


def test_density_grid_cut_and_bandwidth_are_configurable(spark, make_data):
    data_dir = make_data(student_works=make_completed_submissions(1, 2, 3))
    density_df = progress.completion_density(
        spark, data_dir, grid=3, cut=0, bandwidth_factor=3**0.2
    )
    expected = [(0, 1, 0.231635), (1, 2, 0.294295), (2, 3, 0.231635)]
    assert rows(density_df, "point_no", "x", "density") == [
        pytest.approx(point, abs=1e-6) for point in expected
    ]


def test_box_plot_whiskers_are_clamped_to_fences_unless_factor_is_zero(
    spark, make_data
):
    data_dir = make_data(student_works=make_completed_submissions(1, 2, 3, 4, 100))
    assert rows(progress.completion_box_summary(spark, data_dir)) == [
        (10, 5, 1, 2, 3, 4, 7, 1)
    ]
    assert rows(progress.completion_box_summary(spark, data_dir, whisker_factor=0)) == [
        (10, 5, 1, 2, 3, 4, 100, 0)
    ]
    assert rows(progress.completion_outliers(spark, data_dir)) == [
        (10, 5, 100, "high", 7)
    ]


def test_histogram_bins_are_left_closed_and_last_bin_includes_maximum(spark, make_data):
    data_dir = make_data(
        student_works=make_completed_submissions(1, 2, 3, 5)
        + make_completed_submissions(4, 4, class_id=11)
    )
    assert rows(progress.completion_histogram(spark, data_dir, bins=2)) == [
        (10, 1, 1, 3, 2),
        (10, 2, 3, 5, 2),
        (11, 1, 4, 4, 2),
    ]


def test_attendance_streaks_span_year_boundary_and_break_ties_by_earliest_start(
    spark, make_data
):
    days = [
        "2020-12-31",
        "2021-01-03",
        "2021-01-04",
        "2021-02-01",
        "2021-02-14",
        "2022-01-03",
    ]
    data_dir = make_data(
        student_works=[
            make_submission(1, i, submit_time=parse_timestamp(day))
            for i, day in enumerate(days)
        ]
    )
    assert rows(progress.attendance_streaks(spark, data_dir)) == [
        (10, 1, 5, 3, 2, date(2020, 12, 28))
    ]
    weeks = rows(
        progress.weekly_attendance(spark, data_dir),
        "iso_year",
        "iso_week",
        "submissions",
    )
    assert weeks == [
        (2020, 53, 2),
        (2021, 1, 1),
        (2021, 5, 1),
        (2021, 6, 1),
        (2022, 1, 1),
    ]
