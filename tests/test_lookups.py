"""Tests for lookup filter predicates and bucket pruning, and how many scans of the lookup keys they require."""

import pytest

from coursemill.schemas import CLASS_USER_KEY
from coursemill.sources import layouts
from coursemill.sources.layouts import BY_LEARNER, Layout
from coursemill.sources.scratch import materialize
from tests.comparison import sort_rows, rows
from tests.costs import recorded_tasks

LEARNER_SCHEMA = "class_id long, user_id long"
FULL_KEY_LAYOUT = Layout(bucket_by=CLASS_USER_KEY)
ALL_IDS = [None, *range(10)]


@pytest.fixture
def three_listed_keys(monkeypatch):
    monkeypatch.setattr(layouts, "MAX_LISTED_KEYS", 3)


@pytest.mark.parametrize(
    ("wanted", "classes", "users"),
    [
        ([], [], []),
        ([(None, None)], [None], [None]),
        ([(1, 2), (None, 2), (4, None)] * 5, [None, 1, 4], [None, 2]),
        ([(1, 1), (1, 2), (4, 1), (7, 1)], [1, 4, 7], ALL_IDS),
        ([(None, user) for user in range(9)], [None], ALL_IDS),
        ([(None, 1), (2, 1), (3, 1), (5, 1)], [None, 2, 3, 4, 5], ALL_IDS),
        (
            [(class_id, 1) for class_id in (1, 2, 4, 5, 7)],
            [None, *range(1, 8)],
            ALL_IDS,
        ),
        ([(class_id, 1) for class_id in range(1, 10)], [None, *range(1, 10)], ALL_IDS),
    ],
)
def test_predicate_falls_back_from_learner_list_to_class_list_to_class_range(
    spark, three_listed_keys, wanted, classes, users
):
    stored_df = spark.createDataFrame(
        [(class_id, user) for class_id in ALL_IDS for user in ALL_IDS], LEARNER_SCHEMA
    )
    predicate = BY_LEARNER.may_match(spark.createDataFrame(wanted, LEARNER_SCHEMA))
    assert rows(stored_df.filter(predicate)) == sort_rows(
        (class_id, user) for class_id in classes for user in users
    )


@pytest.mark.parametrize(
    ("users", "count"),
    [
        ([], 0),
        ([1, None, 1], 2),
        ([1, 2, 3], 3),
        ([1] * 9 + [None, 2], 3),
        ([1, 2, 3, 4], None),
        ([1, 1, 2, 3, 4], None),
    ],
)
def test_bucket_pruning_limit_applies_to_distinct_keys(
    spark, three_listed_keys, users, count
):
    keys_df = spark.createDataFrame([(1, user) for user in users], LEARNER_SCHEMA)
    hashes = FULL_KEY_LAYOUT.bucket_hashes(keys_df, keys_df.schema)
    assert (hashes if hashes is None else len(hashes)) == count


def test_large_key_set_is_scanned_once_for_predicate_and_partially_for_buckets(
    spark, tmp_path
):
    keys_df = materialize(
        spark.range(100_000, numPartitions=2).selectExpr(
            "id div 10 class_id", "id user_id"
        ),
        "keys",
    )
    with recorded_tasks(spark, tmp_path) as predicate_tasks:
        predicate = BY_LEARNER.may_match(keys_df)
    with recorded_tasks(spark, tmp_path) as bucket_tasks:
        assert FULL_KEY_LAYOUT.bucket_hashes(keys_df, keys_df.schema) is None
    assert keys_df.filter(predicate).count() == 100_000
    assert sum(task.read for task in predicate_tasks) == 100_000
    assert sum(task.read for task in bucket_tasks) < 10_000
