"""Tests for the warehouse access log: export precedence and partition pruning."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coursemill.functions.times import DAY_MS, date_to_epoch_ms
from coursemill.plans.badges.jobs import learner_features
from coursemill.plans.refresh import jobs
from coursemill.session import temporary_settings
from coursemill.sources.stored_log import Export, StoredLog
from coursemill.sources.tables import Locations
from coursemill.streaming.jobs import stream_sync_log
from tests.comparison import rows
from tests.costs import recorded_tasks, unreadable
from tests.export_files import write_table_csv
from tests.sites import LocalDeployment
from tests.tables import make_visit, write_rows

NEW_YEAR_MS = date_to_epoch_ms("2021-01-01")


def make_visits_on_days(*days: int | None, **overrides) -> list[dict]:
    """Build a visit in the last millisecond of each given day of January 2021, using the day as the activity ID."""
    return [
        make_visit(
            day or 0, entered_ms=day and NEW_YEAR_MS + day * DAY_MS - 1, **overrides
        )
        for day in days
    ]


def test_higher_export_number_overwrites_its_date_range_regardless_of_arrival_order(
    spark, tmp_path, empty_dir
):
    deployment = LocalDeployment(spark, tmp_path, empty_dir, "csv")

    def land_csv(
        partition_path: str, records: list[dict], encoding: str = "gbk"
    ) -> None:
        write_table_csv(
            deployment.landing_dir / f"access_log/{partition_path}/{encoding}.csv",
            "access_log",
            records,
            encoding,
        )

    land_csv("export_no=2/start=2021-1-3", make_visits_on_days(2, 3, 3, None))
    assert rows(deployment.run(stream_sync_log), "activity_id", "export_no") == [
        (0, 2),
        (2, 2),
        (3, 2),
        (3, 2),
    ]
    land_csv(
        "export_no=1/end=2021-01-06",
        make_visits_on_days(1, 2, 3, 4, None, duration_s=9),
    )
    deployment.run_until(stream_sync_log, "exports")
    land_csv(
        "export_no=2/start=2021-1-3",
        make_visits_on_days(5, 6, activity_name="😀"),
        "utf-8",
    )
    land_csv("export_no=10/start=2021-01-05/end=2021-01-06", [])
    expected = [(0, 2), (1, 1), (2, 1), (2, 2), (3, 2), (3, 2), (6, 2)]
    assert rows(deployment.run(stream_sync_log), "activity_id", "export_no") == expected

    # This synthetic duration is deliberately unparseable.
    land_csv("export_no=11", make_visits_on_days(1, duration_s="1:30"))
    with pytest.raises(StreamingQueryException, match="unreadable duration_s '1:30'"):
        deployment.run(stream_sync_log)
    with unreadable(
        Path(deployment.data.warehouse).glob(
            "access_log/*/export_no=1/entered_date=2021-01-0[34]/*.parquet"
        )
    ):
        assert rows(learner_features(spark, deployment.data), "online_s") == [
            (2 * 9 + 5 * 60,)
        ]


def test_malformed_date_range_fails_with_file_name(spark, tmp_path, empty_dir):
    deployment = LocalDeployment(spark, tmp_path, empty_dir)
    deployment.land("access_log", make_visits_on_days(1), "export_no=1/start=January")
    with pytest.raises(
        StreamingQueryException,
        match="1.parquet: 'January' is not a year-month-day date",
    ):
        deployment.run(stream_sync_log)


def test_single_day_export_reads_only_matching_partition(spark, make_data, tmp_path):
    first_dir = make_data(access_log=make_visits_on_days(2, 9))
    second_dir = make_data(
        access_log=[
            *make_visits_on_days(1, 2, 2, 3, None),
            make_visit(entered_ms=2**62),
        ]
    )
    jobs.sync_log(spark, Locations(first_dir, warehouse=str(tmp_path)))
    (superseded_load,) = tmp_path.glob("access_log/load=*")
    for _ in range(2):
        daily_counts_df = jobs.sync_log(
            spark, Locations(second_dir, warehouse=str(tmp_path)), export_no=2
        )
    assert rows(daily_counts_df, "export_no", "records") == [(2, 1)] * 4 + [(2, 2)]
    assert not any(
        superseded_load.name in file for file in daily_counts_df.inputFiles()
    )

    partition_files = set(
        tmp_path.glob("access_log/*/export_no=2/entered_date=2021-01-02/*.parquet")
    )
    with unreadable(
        set(tmp_path.glob("access_log/load=*/*/*/*.parquet")) - partition_files
    ):
        export_df = jobs.export_date_range(
            spark, Locations(warehouse=str(tmp_path)), start="2021-1-2", end="2021-1-3"
        )
    assert rows(export_df, "activity_id") == [(2,), (2,)]


def test_externally_partitioned_log_is_pruned_by_date(spark, tmp_path):
    for day in (1, 2, 3):
        write_rows(
            tmp_path / f"access_log.parquet/entered_date=2021-01-0{day}/a.parquet",
            "access_log",
            make_visits_on_days(day),
        )
    with unreadable(tmp_path.glob("*/entered_date=2021-01-0[13]/*")):
        export_df = jobs.export_date_range(
            spark, str(tmp_path), start="2021-1-2", end="2021-1-3"
        )
    assert rows(export_df, "activity_id") == [(2,)]


@pytest.mark.parametrize("in_time_order", [True, False])
def test_export_is_shuffled_only_if_not_clustered_by_date(
    spark, tmp_path, in_time_order
):
    records = make_visits_on_days(*sorted([*range(1, 9)] * 100))
    for i in range(8):
        file_records = (
            records[100 * i : 100 * (i + 1)] if in_time_order else records[i::8]
        )
        write_rows(tmp_path / f"export/{i}.parquet", "access_log", file_records)
    log = StoredLog(spark, str(tmp_path / "warehouse"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        with recorded_tasks(spark, tmp_path) as tasks:
            log.add(spark.read.parquet(str(tmp_path / "export")), Export(1))
    assert (sum(task.shuffled for task in tasks) < len(records)) == in_time_order
    assert len(log.read().inputFiles()) == 8
    assert rows(log.read(), "activity_id") == [
        (record["activity_id"],) for record in records
    ]
