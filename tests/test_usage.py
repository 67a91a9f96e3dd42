"""Test usage reports on hand-computed boundary cases and compare estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursemill.plans.usage import audience, jobs
from coursemill.statements import load_statement
from tests.comparison import rows, run_sql, to_tuples
from tests.tables import parse_timestamp, make_visit, make_submission

DATASET_FIXTURES = ["large_sample_dir", "awkward_dir", "empty_dir"]


def get_exact_rows(statement_name: str, data_dir: str) -> list[tuple]:
    return to_tuples(run_sql(load_statement(statement_name), data_dir))


def make_one_visit_per_user(spark: SparkSession, num_users: int) -> DataFrame:
    columns = {
        "course_id": F.lit(1),
        "class_id": F.lit(10),
        "entered_ms": F.lit(0),
        "duration_s": F.col("user_id") + 6,
    }
    return spark.range(num_users).toDF("user_id").withColumns(columns)


def test_gap_of_exactly_30_minutes_continues_session(spark, make_data):
    visits = [(1, 0, 7200), (2, 1000, 10), (1, 9_000_000, 10), (3, 10_810_001, 10)]
    data = make_data(
        access_log=[
            make_visit(activity_id, duration_s, entered_ms=entered_ms)
            for activity_id, entered_ms, duration_s in visits
        ]
    )
    assert [row[3:] for row in rows(jobs.study_sessions(spark, data))] == [
        (1, 0, 9_010_000, 3, 2, 7220),
        (2, 10_810_001, 10_820_001, 1, 1, 10),
    ]


def test_online_time_counts_nested_overlapping_and_duplicate_visits_once(
    spark, make_data
):
    visits = [(0, 1000), (0, 1000), (100_000, 100), (900_000, 200), (5_000_000, 1400)]
    data = make_data(
        access_log=[
            make_visit(duration_s=duration_s, entered_ms=entered_ms)
            for entered_ms, duration_s in visits
        ]
    )
    assert rows(jobs.online_time_without_overlap(spark, data)) == [
        (1, 10, 1, 3_700_000, 2_500_000, 2, 1)
    ]


def test_effort_before_submission_includes_visit_at_submit_time(spark, make_data):
    visits = [
        make_visit(100, 60, entered_ms=entered_ms) for entered_ms in (0, 1000, 1001)
    ]
    visits += [
        make_visit(video_id, 60, "video", entered_ms=entered_ms)
        for video_id, entered_ms in [(7, 1000), (8, 1000), (9, 1001)]
    ]
    data = make_data(
        access_log=visits,
        student_works=[
            make_submission(submit_time=parse_timestamp("1970-01-01 08:00:01.000999")),
            make_submission(1, 101),
        ],
    )
    assert rows(jobs.effort_before_submission(spark, data)) == [
        (1, 10, 100, 2, 120, 8, 1000)
    ]


def test_duration_profile_interpolates_quartiles(spark, make_data):
    data = make_data(
        access_log=[
            make_visit(1, duration_s, "video") for duration_s in (10, 20, 40, 100)
        ]
    )
    (stats,) = rows(jobs.duration_profile(spark, data))
    assert stats[4:] == pytest.approx((4, 42.5, 40.311289, 10, 17.5, 30, 55, 100))


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_active_user_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {row[:3]: row[3] for row in get_exact_rows("exact_active_users", data_dir)}
    estimates = {
        row[:3]: row[3] for row in rows(jobs.approx_active_users(spark, data_dir))
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_duplicates_do_not_change_high_cardinality_user_estimate(spark):
    visits_df = make_one_visit_per_user(spark, 150_000)
    baseline = rows(audience.estimate_active_users(visits_df), "approx_users")
    assert [estimate for (estimate,) in baseline] == pytest.approx(
        [150_000] * 4, rel=0.05
    )
    assert (
        rows(
            audience.estimate_active_users(visits_df.union(visits_df).repartition(5)),
            "approx_users",
        )
        == baseline
    )


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_estimated_quartiles_are_within_one_percent_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    durations_by_group = {
        (course_id, activity_type): durations
        for course_id, activity_type, durations in get_exact_rows(
            "sorted_durations", data_dir
        )
    }
    estimates = rows(jobs.approx_duration_quartiles(spark, data_dir))
    assert len(estimates) == len(durations_by_group)
    for (
        course_id,
        activity_type,
        count,
        min_duration,
        *quartiles,
        max_duration,
    ) in estimates:
        durations = durations_by_group[course_id, activity_type]
        assert (count, min_duration, max_duration) == (
            len(durations),
            durations[0],
            durations[-1],
        )
        assert [min_duration, *quartiles, max_duration] == sorted(
            [min_duration, *quartiles, max_duration]
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert bisect_left(durations, estimate) <= (quantile + 0.01) * count + 1
            assert bisect_right(durations, estimate) >= (quantile - 0.01) * count - 1


@pytest.mark.parametrize("tables", DATASET_FIXTURES)
def test_platform_top_percent_is_within_tolerance_and_non_increasing_with_online_time(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = sorted(get_exact_rows("exact_platform_top_percent", data_dir))
    estimates = rows(jobs.approx_platform_top_percent(spark, data_dir))
    tolerance = max(1, 100 / (len(exact) + 1))
    assert [row[:2] for row in estimates] == [row[:2] for row in exact]
    assert [row[2] for row in estimates] == pytest.approx(
        [row[2] for row in exact], abs=tolerance
    )

    time_percent_pairs = sorted({row[1:] for row in estimates})
    assert all(
        prev[0] < curr[0] and prev[1] >= curr[1]
        for prev, curr in zip(time_percent_pairs, time_percent_pairs[1:])
    )
