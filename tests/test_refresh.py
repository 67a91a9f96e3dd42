"""Tests for jobs that modify stored tables: output, idempotency and recovery after a failure."""

import pyarrow.parquet as pq
import pytest

from coursemill.plans.courses import jobs as courses
from coursemill.plans.refresh import jobs
from coursemill.plans.solutions import jobs as forms
from coursemill.sources.stored import StoredTable
from coursemill.sources.tables import Locations, read_table
from coursemill.statements import load_statement
from tests.comparison import assert_matches_sql, sort_rows, rows, to_tuples
from tests.tables import (
    parse_timestamp,
    read_records,
    make_visit,
    make_submission,
    write_rows,
)

REFRESHED_TABLES = (
    "users",
    "courses",
    "activities",
    "classes",
    "enrollment",
    "student_works",
    "rejected_submissions",
)


def snapshot_tables(spark, locations: Locations) -> dict[str, list[tuple]]:
    return {name: rows(read_table(spark, locations, name)) for name in REFRESHED_TABLES}


def test_sync_all_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline = Locations(awkward_dir, warehouse=str(tmp_path / "undisturbed"))
    jobs.sync_all(spark, baseline)

    interrupted = Locations(awkward_dir, warehouse=str(tmp_path / "stopped"))
    original_replace = StoredTable.replace

    def fail_during_classes_write(table, new_rows):
        if not table.path.endswith("classes"):
            return original_replace(table, new_rows)
        original_replace(table, new_rows.limit(1))
        (tmp_path / table.snapshot_path() / "_SUCCESS").unlink()
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StoredTable, "replace", fail_during_classes_write)
        jobs.sync_all(spark, interrupted)
    jobs.sync_all(spark, interrupted)
    assert snapshot_tables(spark, interrupted) == snapshot_tables(spark, baseline)

    existing_dirs = set(tmp_path.glob("stopped/*/*"))
    assert (
        rows(jobs.sync_all(spark, interrupted), "inserted", "updated") == [(0, 0)] * 6
    )
    assert [
        path.parent.name for path in set(tmp_path.glob("stopped/*/*")) - existing_dirs
    ] == ["rejected_submissions"]


def test_missing_required_column_fails_before_any_write(spark, make_data, tmp_path):
    data_dir = make_data(submissions_export=[make_submission()])
    path = f"{data_dir}/submissions_export.parquet"
    pq.write_table(pq.read_table(path).drop_columns("submit_time"), path)
    with pytest.raises(ValueError, match="lacks the columns submit_time"):
        jobs.sync_all(spark, Locations(data_dir, warehouse=str(tmp_path / "warehouse")))
    assert not (tmp_path / "warehouse").exists()


@pytest.mark.parametrize("column", ["attachment", "class_id", "submit_time"])
def test_missing_column_in_one_file_fails_with_file_name(
    spark, make_data, tmp_path, column
):
    for name in "abc":
        write_rows(
            tmp_path / f"export/{name}.parquet",
            "submissions_export",
            [make_submission()],
        )
    pq.write_table(
        pq.read_table(tmp_path / "export/b.parquet").drop_columns(column),
        tmp_path / "export/b.parquet",
    )
    locations = Locations(
        make_data(),
        {"submissions_export": str(tmp_path / "export")},
        warehouse=str(tmp_path / "tables"),
    )
    with pytest.raises(ValueError, match=f"b.parquet lacks the columns {column}"):
        jobs.sync_all(spark, locations)
    assert not (tmp_path / "tables").exists()


def test_sync_dimensions_keeps_latest_non_placeholder_name(spark, make_data):
    name_histories = {
        1: ["A", "B"],
        2: ["A", "undefined"],
        3: ["undefined"],
        4: ["B", "A", "undefined"],
        5: ["A", None],
    }
    log = [
        make_visit(course_id=course_id, course_name=name, entered_ms=time)
        for course_id, names in name_histories.items()
        for time, name in enumerate(names)
    ]
    log += [
        make_visit(course_id=6, course_name=name, entered_ms=time)
        for name, time in [("B", 1), ("A", 1), ("C", None)]
    ]
    courses_df = jobs.sync_dimensions(spark, make_data(access_log=log)).filter(
        "table_name = 'courses'"
    )
    assert rows(courses_df, "course_id", "name") == [
        (1, "B"),
        (2, "A"),
        (4, "A"),
        (5, None),
        (6, "B"),
    ]


def test_dimension_changes_lists_only_inserted_and_updated_rows(
    spark, make_data, tmp_path
):
    first_log = [make_visit(100), make_visit(101)]
    second_log = [
        *first_log,
        make_visit(101, activity_name="Renamed", user_id=2, entered_ms=1),
    ]
    first, second = (
        Locations(make_data(access_log=log), warehouse=str(tmp_path))
        for log in (first_log, second_log)
    )
    jobs.sync_dimensions(spark, first)
    assert rows(jobs.dimension_changes(spark, second)) == [
        ("activities", 1, None, 101, None, "Renamed", "page", "Activity", "updated"),
        ("enrollment", None, 10, None, 2, None, None, None, "inserted"),
    ]
    assert rows(jobs.dimension_changes(spark, second)) == []
    first_load, appended = map(pq.read_table, sorted(tmp_path.glob("enrollment/*")))
    assert (
        to_tuples(first_load),
        to_tuples(appended.select(first_load.column_names)),
    ) == ([(10, 1)], [(10, 2)])


def test_upserts_valid_submissions_and_preserves_self_checks(
    spark, make_data, tmp_path
):
    early = parse_timestamp("2021-03-01 10:00")
    late = parse_timestamp("2021-03-02 10:00")
    data_dir = make_data(
        access_log=[
            make_visit(100),
            make_visit(101),
            make_visit(200, course_id=2, class_id=20, course_name="undefined"),
        ],
        student_works=[
            make_submission(
                attachment="a",
                content_text="typed",
                submit_time=early,
                self_check="same",
            )
        ],
        submissions_export=[
            make_submission(attachment=None, submit_time=late),
            make_submission(attachment="older", submit_time=early),
            make_submission(1, 101, attachment="new"),
            make_submission(2, 100),
            make_submission(1, 200),
            make_submission(1, 200, class_id=20),
            make_submission(class_id=None),
        ],
    )
    locations = Locations(data_dir, warehouse=str(tmp_path))
    assert rows(jobs.sync_student_works(spark, locations)) == [
        (1, 10, 100, None, "typed", late, "same", None, "updated"),
        (1, 10, 101, "new", None, None, None, None, "inserted"),
    ]
    assert rows(
        read_table(spark, locations, "rejected_submissions"),
        "user_id",
        "class_id",
        "activity_id",
        "reason",
    ) == [
        (1, None, 100, "unknown_class"),
        (1, 10, 200, "foreign_activity"),
        (1, 20, 200, "unknown_course"),
        (2, 10, 100, "not_enrolled"),
    ]


def test_rejected_rows_can_be_reprocessed_and_reports_read_from_warehouse(
    spark, make_data, tmp_path
):
    first_day_dir = make_data(
        access_log=[make_visit()],
        users_export=[(2, "bo")],
        submissions_export=[make_submission(2)],
    )
    jobs.sync_all(spark, Locations(first_day_dir, warehouse=str(tmp_path)))

    (rejected_dir,) = (tmp_path / "rejected_submissions").iterdir()
    second_day_dir = make_data(access_log=[make_visit(101, user_id=2)])
    jobs.sync_all(
        spark,
        Locations(
            second_day_dir,
            {"submissions_export": str(rejected_dir)},
            warehouse=str(tmp_path),
        ),
    )

    overview_df = courses.course_overview(spark, Locations(warehouse=str(tmp_path)))
    assert rows(overview_df) == [(2, 10, "bo", 1, "Course- Class", 2, 1, 50)]


def test_export_date_range_is_half_open_and_overwrites_on_rerun(
    spark, make_data, tmp_path
):
    start, end = 1_609_459_200_000, 1_609_545_600_000
    data_dir = make_data(
        access_log=[
            make_visit(entered_ms=time)
            for time in (None, start - 1, start, start, end - 1, end)
        ]
    )
    assert (
        jobs.export_date_range(
            spark, data_dir, start=None, export_dir=str(tmp_path)
        ).count()
        == 6
    )

    export_df = jobs.export_date_range(
        spark, data_dir, start="2021-1-1", end="2021-01-02", export_dir=str(tmp_path)
    )
    assert rows(export_df, "entered_ms") == [(start,), (start,), (end - 1,)]
    assert (
        rows(spark.read.parquet(str(tmp_path)))
        == rows(export_df)
        == sort_rows(to_tuples(pq.read_table(tmp_path)))
    )
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).count()
        == 3
    )
    with pytest.raises(FileExistsError, match="no part of an export"):
        jobs.export_date_range(spark, data_dir, export_dir=data_dir)
    with pytest.raises(ValueError):
        jobs.export_date_range(spark, data_dir, start="2021-13-1", end=None)


def test_apply_self_checks_is_idempotent_and_preserves_other_columns(
    spark, awkward_dir, tmp_path
):
    locations = Locations(awkward_dir, warehouse=str(tmp_path))
    preserved_columns = (
        "user_id",
        "class_id",
        "activity_id",
        "attachment",
        "content_text",
        "submit_time",
    )
    original_rows = rows(
        read_table(spark, locations, "student_works"), *preserved_columns
    )
    first_run = rows(forms.apply_self_checks(spark, locations))
    assert rows(forms.apply_self_checks(spark, locations)) == first_run
    assert (
        rows(read_table(spark, locations, "student_works"), *preserved_columns)
        == original_rows
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_upsert_solutions_preserves_existing_ids_and_assigns_higher_new_ids(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    locations = Locations(data_dir, warehouse=str(tmp_path))
    upserted_df = forms.upsert_solutions(spark, locations)
    assert_matches_sql(
        upserted_df.drop("solution_id"), load_statement("edited_solutions"), data_dir
    )

    ids = rows(upserted_df, "solution_id", "previous_id")
    max_existing_id = max(
        (record["solution_id"] for record in read_records(data_dir, "solutions")),
        default=0,
    )
    assert len({new_id for new_id, _ in ids}) == len(ids)
    assert all(
        new_id > max_existing_id if old_id is None else new_id == old_id
        for new_id, old_id in ids
    )

    stable_columns = ("solution_id", "activity_id", "post_text")
    assert rows(forms.upsert_solutions(spark, locations), *stable_columns) == rows(
        upserted_df, *stable_columns
    )


def test_upsert_solutions_assigns_unique_ids_in_empty_table(spark, make_data):
    posts = [
        (i, "solution", "ann", None, i, None, "text", parse_timestamp("2021-03-01"))
        for i in range(1000)
    ]
    ids = rows(
        forms.upsert_solutions(spark, make_data(form_posts=posts)), "solution_id"
    )
    assert len(set(ids)) == 1000 and ids[0][0] > 0
