"""Test that streaming jobs match their batch results across multiple runs and after a mid-batch failure."""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coursemill.plans.refresh.jobs import sync_users
from coursemill.plans.solutions.jobs import apply_self_checks
from coursemill.session import temporary_settings
from coursemill.sources.stored import StoredTable
from coursemill.sources.tables import Locations, read_table
from coursemill.statements import load_statement
from coursemill.streaming import jobs
from coursemill.streaming.landing import Landing
from tests.comparison import assert_matches_sql, rows
from tests.export_files import write_table_csv, write_table_workbook
from tests.sites import LocalDeployment
from tests.tables import parse_timestamp, read_records, make_visit, make_submission


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def site(spark, tmp_path, awkward_dir):
    return LocalDeployment(spark, tmp_path, awkward_dir)


def test_sync_all_matches_batch(spark, site, awkward_dir):
    exports = ("users_export", "access_log", "submissions_export")
    submissions_df = site.replay(
        jobs.stream_sync_all, *exports, stop_at="student_works"
    )
    assert_matches_sql(submissions_df, load_statement("streamed_works"), awkward_dir)
    assert rows(read_table(spark, site.data, "users")) == rows(
        sync_users(spark, awkward_dir).drop("action")
    )
    for table_name in ("courses", "activities", "classes", "enrollment"):
        assert_matches_sql(
            read_table(spark, site.data, table_name),
            load_statement(table_name),
            awkward_dir,
        )


def test_sync_dimensions_matches_batch(site, awkward_dir):
    dimensions_df = site.replay(
        jobs.stream_sync_dimensions, "access_log", stop_at="classes"
    )
    assert_matches_sql(dimensions_df, load_statement("stacked_dimensions"), awkward_dir)


def test_submission_is_pending_until_class_arrives_and_reverted_when_class_changes_course(
    spark, tmp_path, make_data
):
    site = LocalDeployment(
        spark,
        tmp_path,
        make_data(
            student_works=[make_submission(attachment="original", self_check="same")]
        ),
    )
    columns = ("activity_id", "attachment", "self_check")

    site.land(
        "submissions_export",
        [
            make_submission(attachment="sent"),
            make_submission(1, 101, attachment="sent"),
        ],
    )
    assert rows(site.run(jobs.stream_sync_all), *columns) == [(100, "original", "same")]
    assert (
        rows(jobs.waiting_submissions(spark, site.data), "reason")
        == [("unknown_class",)] * 2
    )

    site.land("access_log", [make_visit(100), make_visit(101)])
    site.land(
        "submissions_export",
        [
            make_submission(
                attachment="sent again", submit_time=parse_timestamp("2021-03-01")
            )
        ],
    )
    assert rows(site.run(jobs.stream_sync_all), *columns) == [
        (100, "sent again", "same"),
        (101, "sent", None),
    ]

    site.land("access_log", [make_visit(200, course_id=2, entered_ms=1)])
    site.run_until(jobs.stream_sync_all, "student_works")
    assert rows(site.run(jobs.stream_sync_all), *columns) == [(100, "original", "same")]


def test_submission_is_pending_until_all_references_resolve_regardless_of_ingesting_job(
    spark, tmp_path, empty_dir
):
    site = LocalDeployment(spark, tmp_path, empty_dir)
    site.land("access_log", [make_visit(user_id=2, course_name="undefined")])
    site.land("submissions_export", [make_submission(1, 101)])
    for reason, resolving_visit in {
        "unknown_course": make_visit(user_id=2),
        "not_enrolled": make_visit(101),
    }.items():
        assert rows(site.run(jobs.stream_sync_all)) == []
        assert rows(jobs.waiting_submissions(spark, site.data), "reason") == [(reason,)]
        site.land("access_log", [resolving_visit])
    site.run(jobs.stream_sync_dimensions)
    site.run_until(jobs.stream_sync_all, "waiting_works")
    assert rows(site.run(jobs.stream_sync_all), "activity_id") == [(101,)]
    assert rows(jobs.waiting_submissions(spark, site.data)) == []

    # Re-ingesting the previously missing references must not restore the submission's first version.
    site.land(
        "submissions_export",
        [
            make_submission(
                1, 101, attachment="second", submit_time=parse_timestamp("2021-03-01")
            )
        ],
    )
    site.run(jobs.stream_sync_all)
    site.land("access_log", [make_visit(101, entered_ms=1)])
    assert rows(site.run(jobs.stream_sync_all), "attachment") == [("second",)]


def test_self_check_is_preserved_when_class_changes_course_and_reverts(
    spark, tmp_path, make_data
):
    self_check_post = (
        1,
        "self_check",
        "ann",
        10,
        100,
        "same",
        None,
        parse_timestamp("2021-03-01"),
    )
    site = LocalDeployment(
        spark, tmp_path, make_data(users=[(1, "ann")], form_posts=[self_check_post])
    )
    site.land("access_log", [make_visit()])
    site.land("submissions_export", [make_submission(attachment="sent")])
    site.run(jobs.stream_sync_all)
    apply_self_checks(spark, site.data)

    site.land("access_log", [make_visit(200, course_id=2, entered_ms=1)])
    assert rows(site.run(jobs.stream_sync_all)) == []
    site.land("access_log", [make_visit(entered_ms=2)])
    assert rows(site.run(jobs.stream_sync_all)) == [
        (1, 10, 100, "sent", None, None, "same", parse_timestamp("2021-03-01"))
    ]


def test_missing_required_column_is_named_in_error_and_leaves_table_unchanged(
    spark, tmp_path, make_data
):
    site = LocalDeployment(
        spark, tmp_path, make_data(student_works=[make_submission(attachment="stored")])
    )
    site.land("access_log", [make_visit()])
    path = site.land("submissions_export", [make_submission()])
    pq.write_table(pq.read_table(path).drop_columns("attachment"), path)
    with pytest.raises(
        StreamingQueryException, match="2.parquet lacks the column attachment"
    ):
        site.run(jobs.stream_sync_all)
    assert rows(read_table(spark, site.data, "student_works"), "attachment") == [
        ("stored",)
    ]


def test_latest_user_export_takes_precedence_when_exports_arrive_out_of_order(
    spark, tmp_path, empty_dir
):
    site = LocalDeployment(spark, tmp_path, empty_dir)
    site.land("users_export", [(1, "a", None), (2, None, "unnamed")], "export_no=2")
    site.run(jobs.stream_sync_users)
    older_export_path = site.land(
        "users_export",
        [(1, "z", "010"), (2, "b", None), (2, "b", "020")],
        "export_no=1",
    )
    os.utime(older_export_path, (0, 0))
    users_df = site.run(jobs.stream_sync_users)
    assert rows(users_df, "user_id", "user_name", "phone", "export_no") == [
        (1, "a", None, 2),
        (2, "b", "020", 1),
    ]


def test_snapshot_compaction_preserves_export_numbers(spark, tmp_path, empty_dir):
    site = LocalDeployment(spark, tmp_path, empty_dir)
    export_numbers = range(StoredTable.max_change_sets)
    for export_no in export_numbers:
        site.land("users_export", [(export_no, "a")], f"export_no={export_no}")
    assert rows(site.run(jobs.stream_sync_users), "user_id", "export_no") == list(
        zip(export_numbers, export_numbers)
    )


def test_resume_fails_when_checkpoint_is_missing(site):
    site.land("users_export", [(1, "a")])
    site.run(jobs.stream_sync_users)
    warehouse_copy = f"{site.data.warehouse}-copy"
    shutil.copytree(
        site.data.warehouse,
        warehouse_copy,
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    site.data = Locations(warehouse=warehouse_copy)
    with pytest.raises(FileNotFoundError, match="_checkpoint is gone"):
        site.run(jobs.stream_sync_users)


def test_ingests_xlsx_exports(spark, tmp_path):
    export = [{"user_id": 1, "user_name": "a"}]
    write_table_workbook(
        tmp_path / "users_export/export_no=3/a.xlsx", "users_export", export
    )
    users_df = jobs.stream_sync_users(
        spark, Locations(), landing=Landing(str(tmp_path), "xlsx")
    )
    assert rows(users_df, "user_id", "user_name", "export_no") == [(1, "a", 3)]


def test_stateful_stream_counts_csv_file_exactly_once_after_interrupted_decoding(
    site, monkeypatch
):
    site.file_format = "csv"
    write_table_csv(
        site.landing_dir / "access_log/a b.csv",
        "access_log",
        [make_visit(class_name="一\n班")] * 2,
        "gbk",
    )
    original_apply = StoredTable.apply

    def fail_before_success_marker(table, changes, tag):
        original_apply(table, changes, tag)
        next(Path(table.path).glob("*/_SUCCESS")).unlink()
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(StoredTable, "apply", fail_before_success_marker)
        site.run(jobs.stream_daily_class_activity)
    assert rows(site.run(jobs.stream_daily_class_activity), "visits", "learners") == [
        (2, 1)
    ]


def test_learner_features_match_batch(site, awkward_dir):
    features_df = site.replay(
        jobs.stream_learner_features, "access_log", stop_at="learner_features"
    )
    assert_matches_sql(features_df, load_statement("learner_features"), awkward_dir)


def test_self_check_distribution_matches_batch(site, awkward_dir):
    distribution_df = site.replay(
        jobs.stream_self_check_distribution,
        "form_posts",
        stop_at="self_check_distribution",
    )
    assert_matches_sql(
        distribution_df, load_statement("answers_after_posts"), awkward_dir
    )


def test_post_ingestion_fails_when_student_works_table_is_missing(site, awkward_dir):
    site.data = Locations(
        paths={"users": f"{awkward_dir}/stored_users.parquet"},
        warehouse=site.data.warehouse,
    )
    with pytest.raises(FileNotFoundError, match="no table student_works"):
        site.run(jobs.stream_self_check_distribution)


def test_weekly_attendance_matches_batch(site, awkward_dir):
    attendance_df = site.replay(
        jobs.stream_weekly_attendance, "submissions_export", stop_at="weekly_attendance"
    )
    assert_matches_sql(
        attendance_df, load_statement("attendance_by_last_submission"), awkward_dir
    )


def test_reingested_visits_are_deduplicated(site, awkward_dir):
    site.replay(jobs.stream_distinct_visits, "access_log", stop_at="distinct_visits")
    site.land(
        "access_log",
        [
            {**row, "activity_name": "renamed"}
            for row in read_records(awkward_dir, "access_log")
        ],
    )
    assert_matches_sql(
        site.run(jobs.stream_distinct_visits),
        load_statement("distinct_visits"),
        awkward_dir,
    )


def test_daily_class_activity_matches_batch(site, awkward_dir):
    daily_activity_df = site.replay(
        jobs.stream_daily_class_activity, "access_log", stop_at="daily_class_activity"
    )
    assert_matches_sql(
        daily_activity_df, load_statement("daily_class_activity"), awkward_dir
    )


def test_batches_without_valid_rows_leave_state_unchanged(site):
    site.land("access_log", [make_visit(duration_s=1)])
    assert rows(site.run(jobs.stream_daily_class_activity)) == []
    for records in ([make_visit()], [], [make_visit()]):
        site.land("access_log", records)
    assert rows(
        site.run(jobs.stream_daily_class_activity), "visits", "learners", "online_s"
    ) == [(2, 1, 120)]
