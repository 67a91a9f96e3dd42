"""Tests for the shuffle volume and stored state of the badge stream when exports overlap."""

from pathlib import Path

import pytest

from coursemill.sources.tables import open_warehouse
from coursemill.sources.warehouse import Warehouse
from coursemill.streaming.jobs import stream_badges_from_exports
from tests.comparison import rows
from tests.costs import recorded_tasks
from tests.sites import LocalDeployment
from tests.tables import make_visit


def test_batch_shuffles_only_affected_learners_visits_once(spark, tmp_path, empty_dir):
    deployment = LocalDeployment(spark, tmp_path, empty_dir)
    log = [
        make_visit(i, 1800, "video", user_id=i % 2, entered_ms=i) for i in range(2000)
    ]
    deployment.land("access_log", log, "export_no=1")
    deployment.run(stream_badges_from_exports)
    deployment.land("access_log", log[::2], "export_no=2")
    with recorded_tasks(spark, tmp_path) as tasks:
        report = deployment.run(stream_badges_from_exports)
    assert rows(report, "user_id", "online_points") == [(0, 1000), (1, 1000)]
    assert sum(task.shuffled for task in tasks) < 2100


def test_compaction_drops_superseded_visits_and_preserves_duplicates(
    spark, tmp_path, empty_dir, monkeypatch
):
    deployment = LocalDeployment(spark, tmp_path, empty_dir)
    own_table = Warehouse.own_table
    monkeypatch.setattr(
        Warehouse,
        "own_table",
        lambda *args, **kwargs: own_table(*args, **kwargs, max_change_sets=2),
    )
    deployment.land("access_log", [make_visit(100, 1800, "video")] * 5, "export_no=1")
    deployment.land("access_log", [make_visit(100, 1800, "page")] * 2, "export_no=2")
    deployment.run(stream_badges_from_exports)
    (snapshot,) = Path(deployment.data.warehouse).glob("landed_visits/*-snapshot")
    assert rows(spark.read.parquet(str(snapshot)), "export_no", "copies") == [(2, 2)]

    deployment.land("access_log", [make_visit(100, 1800, "page")], "export_no=2")
    assert rows(
        deployment.run(stream_badges_from_exports), "online_points", "engagement_points"
    ) == [(3, 0)]


def test_legacy_visits_table_raises_error(spark, tmp_path, empty_dir):
    deployment = LocalDeployment(spark, tmp_path, empty_dir)
    legacy_df = spark.range(1)
    open_warehouse(spark, deployment.data).own_table(
        "exported_visits", legacy_df.schema
    ).apply(legacy_df, "batch0")
    with pytest.raises(ValueError, match="fill a new warehouse"):
        deployment.run(stream_badges_from_exports)
