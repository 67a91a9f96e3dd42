"""Tests that job cost scales with the size of the change rather than the size of the stored data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coursemill.operators import hybrid
from coursemill.plans.models import difficulty
from coursemill.plans.refresh import jobs as refresh
from coursemill.plans.solutions import jobs as forms
from coursemill.session import temporary_settings
from coursemill.sources.buckets import MIN_BUCKET_BYTES_SETTING
from coursemill.sources.layouts import Layout
from coursemill.sources.scratch import materialize
from coursemill.sources.tables import Locations, open_warehouse, read_table
from coursemill.streaming import jobs as streams
from coursemill.streaming import submissions
from tests.comparison import sort_rows, rows
from tests.costs import recorded_tasks, count_shuffles_per_scan, traffic, unreadable
from tests.sites import LocalDeployment
from tests.tables import parse_timestamp, make_visit, make_submission


def test_single_learner_batch_cost_is_stable_when_history_grows_tenfold(
    spark, tmp_path, empty_dir
):
    def measure_batch_cost(num_learners: int):
        deployment = LocalDeployment(spark, tmp_path / str(num_learners), empty_dir)
        history = spark.range(10 * num_learners).selectExpr(
            "id div 10 AS user_id",
            "1L AS course_id",
            "id div 10 % 997 AS class_id",
            "id % 10 AS activity_id",
        )
        history = history.withColumns(
            {"activity_type": F.lit("video"), "duration_s": 60 + F.col("user_id") % 7}
        )
        history.coalesce(1).write.parquet(
            str(deployment.landing_dir / "access_log/history")
        )
        with temporary_settings(spark, {MIN_BUCKET_BYTES_SETTING: "50000"}):
            deployment.run(streams.stream_learner_features)

        deployment.land(
            "access_log", [make_visit(3, 100, "video", user_id=7, class_id=7)]
        )
        with traffic(spark, Path(deployment.data.warehouse)) as cost:
            features = deployment.run(streams.stream_learner_features)
        assert rows(
            features.filter("user_id = 7"),
            "video_views",
            "online_s",
            "rewatched_videos",
        ) == [(11, 700, 1)]
        return cost

    small_cost = measure_batch_cost(10_000)
    large_cost = measure_batch_cost(100_000)
    assert small_cost.rows_written == large_cost.rows_written == 2
    assert large_cost.bytes_read < 2 * small_cost.bytes_read


def test_sync_skips_accepted_submissions_and_reads_only_pending_with_new_references(
    spark, tmp_path, empty_dir
):
    deployment = LocalDeployment(spark, tmp_path, empty_dir)
    warehouse = tmp_path / "warehouse"
    deployment.land("access_log", [make_visit(100), make_visit(100, user_id=3)])
    deployment.land(
        "submissions_export",
        [
            make_submission(1),
            make_submission(2),
            make_submission(3, 101),
            make_submission(4, class_id=3),
        ],
    )
    with temporary_settings(
        spark, {MIN_BUCKET_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "4"}
    ):
        deployment.run(streams.stream_sync_all)
        pending = (
            spark.read.parquet(f"{warehouse}/waiting_works/*")
            .select("user_id", "_metadata.file_name")
            .collect()
        )
        (other_bucket,) = {file for user, file in pending if user == 4} - {
            file for user, file in pending if user != 4
        }

        deployment.land("access_log", [make_visit(100, user_id=2, entered_ms=1)])
        unreadable_patterns = (
            "submission_verdicts/*/*.parquet",
            "latest_submissions/*/*.parquet",
            f"*/*/{other_bucket}",
        )
        with unreadable(
            file for pattern in unreadable_patterns for file in warehouse.glob(pattern)
        ):
            assert rows(deployment.run(streams.stream_sync_all), "user_id") == [
                (1,),
                (2,),
            ]
    still_pending = rows(
        streams.waiting_submissions(spark, deployment.data), "user_id", "reason"
    )
    assert still_pending == [(3, "foreign_activity"), (4, "unknown_class")]


def test_rejected_submissions_are_excluded_from_student_works_lookup(
    spark, tmp_path, make_data, monkeypatch
):
    deployment = LocalDeployment(
        spark,
        tmp_path,
        make_data(
            student_works=[make_submission(attachment="stored", self_check="same")]
        ),
    )
    deployment.land("access_log", [make_visit()])
    rejected = [make_submission(2, class_id=None), make_submission(3, class_id=999)]
    deployment.land(
        "submissions_export",
        [
            make_submission(attachment="sent"),
            make_submission(attachment="sent"),
            *rejected,
        ],
    )
    may_match, captured_keys = Layout.may_match, []
    monkeypatch.setattr(
        Layout,
        "may_match",
        lambda layout, keys_df: captured_keys.append(keys_df)
        or may_match(layout, keys_df),
    )
    assert rows(
        deployment.run(streams.stream_sync_all), "attachment", "self_check"
    ) == [("sent", "same")]
    pending = rows(
        streams.waiting_submissions(spark, deployment.data), "user_id", "reason"
    )
    assert pending == [(2, "unknown_class"), (3, "unknown_class")]
    assert rows(captured_keys[-1], "class_id", "user_id") == [(10, 1)]


def test_pending_inserts_and_deletes_scan_validation_results_once(spark, tmp_path):
    def make_validation_result(
        user_id: int, reason: str | None, *pending_reference, class_id: int | None = 10
    ) -> dict:
        reference = dict(
            zip(("table_name", "first_id", "second_id"), pending_reference)
        )
        return {
            "user_id": user_id,
            "class_id": class_id,
            "activity_id": 100,
            "reason": reason,
            **reference,
        }

    records = [
        make_validation_result(1, None),
        make_validation_result(2, None, "enrollment", 10, 2),
        make_validation_result(3, "not_enrolled", "classes", 10),
        make_validation_result(4, "unknown_class", "classes", 10),
        *[make_validation_result(5, "unknown_class", class_id=None)] * 2,
    ]
    validation_df = materialize(
        spark.createDataFrame(records, submissions._VALIDATION_SCHEMA), "verdicts"
    )
    columns = ("user_id", "table_name", "first_id", "second_id", "removed")
    with recorded_tasks(spark, tmp_path) as tasks:
        changes = rows(submissions._build_pending_changes(validation_df), *columns)
    expected = [
        (2, "enrollment", 10, 2, True),
        (3, "classes", 10, None, True),
        (3, "enrollment", 10, 3, False),
        (4, "classes", 10, None, False),
        *[(5, "classes", None, None, False)] * 2,
    ]
    assert changes == sort_rows(expected)
    assert sum(task.read for task in tasks) <= len(records)


def test_each_dimension_reads_only_its_own_rows_from_log_batch(
    spark, tmp_path, empty_dir
):
    deployment = LocalDeployment(spark, tmp_path, empty_dir)
    count = 9000
    log = [make_visit(i, user_id=i) for i in range(count)]
    deployment.land(
        "access_log",
        [
            *log,
            log[0],
            make_visit(0, user_id=0, class_id=None, course_name=None, entered_ms=None),
        ],
    )
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "1"}
    ), recorded_tasks(spark, tmp_path) as tasks:
        dimensions_df = deployment.run(streams.stream_sync_dimensions)
    row_counts = rows(dimensions_df.groupBy("table_name").count())
    assert row_counts == [
        ("activities", count),
        ("classes", 1),
        ("courses", 1),
        ("enrollment", count),
    ]
    # Allow for the log scan, one read of each extracted dimension row, and Parquet pages shared by two tables.
    assert sum(task.read for task in tasks) < 4 * count


@pytest.mark.parametrize("min_bucket_bytes", ["1", "2000", "1000000"])
def test_merge_does_not_shuffle_snapshot_and_writes_each_row_once(
    spark, make_data, tmp_path, min_bucket_bytes
):
    def sync(*export_rows: tuple):
        locations = Locations(
            make_data(users=[(0, "old")], users_export=export_rows),
            warehouse=str(tmp_path / "warehouse"),
        )
        with traffic(spark, tmp_path) as cost:
            merged = refresh.sync_users(spark, locations)
        return merged, cost.rows_written

    settings = {
        MIN_BUCKET_BYTES_SETTING: min_bucket_bytes,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with temporary_settings(spark, settings), traffic(
        spark, scratch_dir
    ) as scratch_cost:
        assert sync(*[(i, "a") for i in range(1, 50)])[1] == 50
        for name in ("b", "c"):
            merged, rows_written = sync((1, "a"), (2, name), (ord(name), name))
            assert (
                count_shuffles_per_scan(merged, "-snapshot") == [0]
                and rows_written == 2
            )
        actions = rows(merged.filter("user_name <> 'a'"), "user_id", "action")
        assert actions == [
            (0, "unchanged"),
            (2, "updated"),
            (98, "unchanged"),
            (99, "inserted"),
        ]
    assert scratch_cost.rows_written == 0 and spark.catalog.listTables() == []


def test_each_new_form_post_writes_one_row(
    spark, make_data, tmp_path, large_scale_plans
):
    tables = {
        "users": [(1, "ann")],
        "student_works": [make_submission(1, i) for i in range(20)],
        "solutions": [(i, i, "text") for i in range(20)],
    }
    posts = []
    for i, expected in enumerate([40, 2]):
        posts += [
            (
                2 * i + offset,
                form,
                "ann",
                10,
                i,
                "same",
                "new",
                parse_timestamp("2021-03-01"),
            )
            for offset, form in enumerate(["self_check", "solution"])
        ]
        locations = Locations(
            make_data(**tables, form_posts=posts), warehouse=str(tmp_path)
        )
        with traffic(spark, tmp_path) as cost:
            student_works, _ = forms.apply_self_checks(
                spark, locations
            ), forms.upsert_solutions(spark, locations)
        assert cost.rows_written == expected
    assert count_shuffles_per_scan(student_works, "-snapshot") == [0]
    assert (
        read_table(spark, locations, "student_works")
        .filter("self_check = 'same'")
        .count()
        == 2
    )
    assert (
        read_table(spark, locations, "solutions").filter("post_text = 'new'").count()
        == 2
    )


def test_streamed_post_cost_is_stable_when_student_works_grows_tenfold(
    spark, make_data, tmp_path
):
    def measure_post_cost(num_learners: int):
        deployment = LocalDeployment(
            spark,
            tmp_path / str(num_learners),
            make_data(users=[(7, "ann"), (8, "ann")]),
        )
        table = open_warehouse(spark, deployment.data).table("student_works")
        keys_df = spark.range(10 * num_learners).selectExpr(
            "id div 10 AS user_id", "id div 10 % 997 AS class_id", "id AS activity_id"
        )
        table.replace(table.read().unionByName(keys_df, allowMissingColumns=True))
        deployment.land("form_posts", [])
        deployment.run(streams.stream_self_check_distribution)

        deployment.land(
            "form_posts",
            [
                (
                    1,
                    "self_check",
                    "ann",
                    7,
                    73,
                    "better",
                    None,
                    parse_timestamp("2021-03-02"),
                )
            ],
        )
        with traffic(spark, Path(deployment.data.warehouse)) as cost:
            counts = deployment.run(streams.stream_self_check_distribution)
        assert rows(counts) == [(73, "better", 1)]
        return cost

    small_cost = measure_post_cost(10_000)
    large_cost = measure_post_cost(100_000)
    assert small_cost.rows_written == large_cost.rows_written == 2
    assert large_cost.bytes_read < 2 * small_cost.bytes_read


@pytest.mark.parametrize("how", ["left", "inner"])
def test_hybrid_join_matches_plain_join_and_splits_hot_keys_without_shuffling_stored_rows(
    spark, large_scale_plans, how
):
    facts = spark.range(300).selectExpr(
        "id", "CASE WHEN id < 100 THEN 0 WHEN id >= 120 THEN id div 2 END AS key"
    )
    lookup_df = (
        spark.range(100)
        .selectExpr("nullif(id, 99) AS key")
        .groupBy("key")
        .agg(F.sum(F.col("key") + 1).alias("v"))
    )
    hot_keys = hybrid.find_hot_keys(facts, ["key"])
    joined = hot_keys.split(facts).stored().lookup(lookup_df, how)
    assert rows(hot_keys.values) == [(None,), (0,)]
    assert (
        count_shuffles_per_scan(joined, "/rows-by-key-")
        == count_shuffles_per_scan(joined, "/hot-rows-")
        == [0]
    )
    assert rows(joined) == rows(facts.join(lookup_df, "key", how))
    assert (
        len(set(joined.filter("key = 0").select(F.spark_partition_id()).collect())) > 1
    )


def test_hot_key_count_is_bounded(spark, large_scale_plans, monkeypatch):
    monkeypatch.setattr(hybrid, "MAX_HOT_KEYS", 4)
    facts = spark.range(300).selectExpr("if(id < 100, 0, id div 10) AS key")
    assert rows(hybrid.find_hot_keys(facts, ["key"]).values) == [(0,)]
    assert hybrid.find_hot_keys(facts.filter("key > 0"), ["key"]).values is None


def test_difficulty_model_shuffles_attempts_at_most_once_per_iteration(
    spark, large_scale_plans, monkeypatch
):
    attempts = spark.range(90).selectExpr(
        "if(id < 30, 0, id) AS user_id",
        "1L AS course_id",
        "if(id >= 60, 0, id) AS activity_id",
        "id % 2 AS success",
    )
    compute_gradients = difficulty._slopes
    iteration_inputs = []

    def gradient_spy(probabilities_df):
        iteration_inputs.append(probabilities_df)
        if len(iteration_inputs) == 2:
            raise InterruptedError("stopped for the test")
        return compute_gradients(probabilities_df)

    monkeypatch.setattr(difficulty, "_slopes", gradient_spy)
    with pytest.raises(InterruptedError):
        difficulty.assignment_difficulty(attempts)
    # Each materialized subset is scanned twice: once for the hot assignment (no shuffle) and once for the others.
    assert (
        count_shuffles_per_scan(iteration_inputs[1], "/rows-by-key-")
        == count_shuffles_per_scan(iteration_inputs[1], "/hot-rows-")
        == [0, 1]
    )
    assert rows(iteration_inputs[1], *attempts.columns) == rows(attempts)
