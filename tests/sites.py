"""Write files to a landing zone and run streaming jobs to completion or until an injected failure."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from coursemill.sources.stored import StoredTable
from coursemill.sources.tables import Locations
from coursemill.streaming.landing import Landing
from tests.tables import read_records, write_rows


class LocalDeployment:
    """A local landing zone and warehouse, with static tables read from `data_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        root: Path,
        data_dir: str,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.landing_dir = root / "landing"
        self.files = 0
        self.data = Locations(data_dir, warehouse=str(root / "warehouse"))
        self.file_format = file_format

    def land(self, table: str, records: list, subfolder: str = "") -> Path:
        self.files += 1
        path = self.landing_dir / table / subfolder / f"{self.files}.parquet"
        write_rows(path, table, records)
        return path

    def run(self, job) -> DataFrame:
        return job(
            self.spark,
            self.data,
            landing=Landing(str(self.landing_dir), self.file_format, 1),
        )

    def run_until(self, job, table: str) -> None:
        """Run `job` and inject a failure just before it applies new changes to `table`."""
        original_apply = StoredTable.apply

        def failing_apply(stored_table, changes, tag):
            if stored_table.path.endswith(f"/{table}") and not stored_table.has(tag):
                raise InterruptedError("stopped for the test")
            return original_apply(stored_table, changes, tag)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "apply", failing_apply)
            with pytest.raises(
                (StreamingQueryException, InterruptedError),
                match="stopped for the test",
            ):
                self.run(job)

    def replay(self, job, *tables: str, stop_at: str) -> DataFrame:
        """Ingest the tables in three batches: the first run succeeds, the second fails, and the third recovers and finishes."""

        def land_batch(batch_index: int) -> None:
            for table in tables:
                self.land(table, read_records(self.data.folder, table)[batch_index::3])

        land_batch(0)
        self.run(job)
        land_batch(1)
        self.run_until(job, stop_at)
        land_batch(2)
        return self.run(job)
