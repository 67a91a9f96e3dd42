"""Tests for stored tables and the shared scratch directory."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill.schemas import COURSES, ENROLLMENT
from coursemill.session import run_concurrently
from coursemill.sources import layouts
from coursemill.sources.layouts import BY_LEARNER, Layout
from coursemill.sources.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
    scratch_scope,
)
from coursemill.sources.stored import StoredTable
from tests.comparison import rows
from tests.costs import unreadable


@pytest.fixture
def table(spark, tmp_path):
    initial_df = spark.createDataFrame([(1, "one"), (2, "two")], COURSES)
    return StoredTable(
        spark, str(tmp_path / "courses"), COURSES, ["course_id"], initial_df
    )


@pytest.fixture
def changes(spark):
    return lambda *records: spark.createDataFrame(
        records, "course_id long, course_name string, removed boolean"
    )


def test_change_sets_update_delete_and_reinsert_rows(table, changes):
    table.store_initial()
    table.apply(
        changes((1, None, False), (2, "two", True), (3, "three", False)), "first"
    )
    table.apply(changes((2, "back", False), (3, "three", True)), "second")
    reopened = replace(table, initial=None)
    assert rows(reopened.read()) == [(1, None), (2, "back")]
    assert rows(reopened.read(before="second")) == [(1, None), (3, "three")]
    assert rows(
        reopened.read(matching=reopened.changes("second").select("course_id"))
    ) == [(2, "back")]


def test_changes_are_applied_once_per_tag(table, changes):
    log = replace(table, key=(), initial=None)
    for tag in ("first", "first", "second"):
        log.apply(changes((1, tag, False)), tag)
    assert rows(log.read()) == [(1, "first"), (1, "second")]


def test_additive_table_sums_deltas_and_drops_zero_totals(spark, tmp_path):
    def make_counts_df(*records):
        return spark.createDataFrame(records, "total long, name string")

    table = StoredTable(
        spark,
        str(tmp_path),
        make_counts_df().schema,
        ["name"],
        make_counts_df((2, "a"), (1, None)),
        additive=True,
    )
    table.apply(make_counts_df((-2, "a"), (1, None), (5, "b"), (-1, "b")), "first")
    assert rows(table.read()) == [(2, None), (4, "b")]


def test_uncommitted_write_is_ignored(table, changes):
    table.apply(changes((1, "lost", False)), "first")
    next(Path(table.path).glob("*/_SUCCESS")).unlink()
    assert not table.is_written() and rows(table.read()) == [(1, "one"), (2, "two")]
    table.apply(changes((1, "kept", False)), "first")
    assert rows(table.read()) == [(1, "kept"), (2, "two")]


def test_change_sets_are_compacted_into_snapshot_at_limit(spark, table, changes):
    table = replace(table, max_change_sets=2)
    table.apply(changes((1, "one", True)), "first")
    table.apply(changes((3, "three", False)), "second")
    assert (
        rows(spark.read.parquet(table.snapshot_path()))
        == rows(table.read())
        == [(2, "two"), (3, "three")]
    )
    assert rows(table.read(before="second")) == [(2, "two")]
    assert table.last_tag() == "second"


def test_keyless_table_is_compacted(spark, table, changes):
    log = replace(table, key=(), initial=None, max_change_sets=2)
    for tag in ("first", "second"):
        log.apply(changes((1, "again", False)), tag)
    assert (
        rows(spark.read.parquet(log.snapshot_path()))
        == rows(log.read())
        == [(1, "again")] * 2
    )


def test_small_change_sets_are_compacted_without_reading_large_snapshot(
    spark, table, changes
):
    large_df = spark.range(30_000).selectExpr(
        "id AS course_id", "md5(string(id)) AS course_name"
    )
    table = replace(
        table, initial=large_df, layout=Layout(["course_id"]), max_change_sets=3
    )
    table.store_initial()
    with unreadable(Path(table.snapshot_path()).glob("*.parquet")):
        for i in range(5):
            table.apply(changes((i, None, True), (9, f"name {i}", False)), f"batch{i}")
    assert [version.kind for version in table.versions.current()] == [
        "folded",
        "snapshot",
    ]
    assert (
        rows(table.read().filter("course_id IN (0, 4, 9)")) == [(9, "name 4")]
        and table.read().count() == 29_995
    )
    assert rows(table.read(before="batch3").filter("course_id IN (2, 9)")) == [
        (9, "name 2")
    ]


@pytest.mark.parametrize("max_listed_keys", [0, 2, 100])
def test_lookup_results_are_independent_of_max_listed_keys(
    spark, tmp_path, large_scale_plans, monkeypatch, max_listed_keys
):
    def make_enrollment_df(*records):
        return spark.createDataFrame(records, ENROLLMENT)

    monkeypatch.setattr(layouts, "MAX_LISTED_KEYS", max_listed_keys)
    table = StoredTable(
        spark,
        str(tmp_path / "it's 100%"),
        ENROLLMENT,
        ENROLLMENT.names,
        layout=BY_LEARNER,
    )
    table.replace(make_enrollment_df((5, 1), (2**62, 1), (None, 1), (None, 3)))
    table.apply(make_enrollment_df((5, 2), (2**62, 2), (-(2**63), None)), "first")

    assert rows(
        table.read(matching=make_enrollment_df((2**62, 0)).select("class_id"))
    ) == [(2**62, 1), (2**62, 2)]
    assert rows(
        table.read(matching=make_enrollment_df((None, 1), (None, 2), (-(2**63), None)))
    ) == [(None, 1), (-(2**63), None)]
    assert (
        rows(table.read(matching=make_enrollment_df())) == []
        and table.read().count() == 7
    )


@pytest.mark.parametrize("additive", [False, True])
def test_merges_rows_across_identically_bucketed_versions(
    spark, tmp_path, large_scale_plans, additive
):
    counts_df = spark.range(20).selectExpr(
        "0L AS class_id", "id AS user_id", "1L AS total"
    )
    table = StoredTable(
        spark,
        str(tmp_path),
        counts_df.schema,
        ENROLLMENT.names,
        additive=additive,
        layout=BY_LEARNER,
    )
    table.replace(counts_df)
    for version_count, tag in enumerate(["first", "second"], 2):
        table.apply(counts_df, tag)
        assert rows(table.read()) == [
            (0, user_id, version_count if additive else 1) for user_id in range(20)
        ]


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(2), "before")
    with scratch_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, [lambda: materialize(outer_df, "inside").inputFiles()]
        )
    assert scoped_files and not any(
        Path(file.removeprefix("file:")).exists() for file in scoped_files
    )
    assert materialize(outer_df, "after").count() == 2


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    materialized_df, metrics = materialize_and_measure(
        spark.range(5), "numbers", total=F.sum("id")
    )
    assert metrics == {"total": 10} and materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


def test_composite_key_lookup_prunes_buckets(
    spark, tmp_path, large_scale_plans, monkeypatch
):
    def make_keys_df(*records: tuple):
        # These int columns are narrower than the stored long columns, so they hash differently.
        return spark.createDataFrame(list(records), "user_id int, class_id int")

    schema = StructType.fromDDL("user_id long, class_id long")
    key = ["user_id", "class_id"]
    table = StoredTable(spark, str(tmp_path), schema, key, layout=Layout(bucket_by=key))
    table.replace(spark.range(200).selectExpr("id AS user_id", "id % 7 AS class_id"))
    table.apply(
        spark.range(100, 300).selectExpr(
            "id AS user_id", "id % 7 AS class_id", "id < 200 AS removed"
        ),
        "later",
    )
    stored_rows = (
        spark.read.schema(schema)
        .parquet(f"{tmp_path}/*")
        .select("user_id", "_metadata.file_name")
        .collect()
    )
    bucket_by_user = {user_id: name.rpartition("_")[2] for user_id, name in stored_rows}

    for user_id, expected in [(3, [(3, 3)]), (150, []), (250, [(250, 5)])]:
        with unreadable(
            file
            for file in tmp_path.glob("*/*.parquet")
            if not file.name.endswith(bucket_by_user[user_id])
        ):
            assert (
                rows(table.read(matching=make_keys_df((user_id, user_id % 7))))
                == expected
            )
    assert rows(table.read(matching=make_keys_df())) == []

    keys_df = make_keys_df((3, 3), (4, 0), (None, 1), (150, 3), (250, 5))
    expected_matches = [(3, 3), (250, 5)]
    assert rows(table.read(matching=keys_df)) == expected_matches
    assert rows(table.read(matching=keys_df.select("user_id"))) == [
        (3, 3),
        (4, 4),
        (250, 5),
    ]
    assert (
        rows(replace(table, layout=Layout(bucket_by=key[::-1])).read(matching=keys_df))
        == expected_matches
    )
    monkeypatch.setattr(layouts, "MAX_LISTED_KEYS", 1)
    assert rows(table.read(matching=keys_df)) == expected_matches
