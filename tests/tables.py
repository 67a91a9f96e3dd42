"""Build small test datasets from records that specify only the relevant columns."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coursemill import schemas
from coursemill.sources.tables import FILE_NAMES

INPUT_TABLES = (
    "access_log",
    "users_export",
    "submissions_export",
    "form_posts",
    "video_lengths",
    "syllabus",
    "roster",
    "users",
    "user_roles",
    "activities",
    "student_works",
    "solutions",
)

Record = dict | Sequence


def write_rows(path: Path, table: str, records: Iterable[Record]) -> None:
    """Write one Parquet file with the schema of `table`. Each record is a dict or a sequence of leading column values."""
    schema = to_arrow_schema(schemas.TABLES[table])
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    for name, records in {**dict.fromkeys(INPUT_TABLES, ()), **tables}.items():
        write_rows(data_dir / f"{FILE_NAMES.get(name, name)}.parquet", name, records)
    return str(data_dir)


def read_records(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(
        Path(data_dir, f"{FILE_NAMES.get(table, table)}.parquet")
    ).to_pylist()


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_visit(
    activity_id: int = 100,
    duration_s: int | None = 60,
    activity_type: str | None = "page",
    **overrides,
) -> dict:
    """Build an access log record, defaulting to user 1 in class 10 of course 1."""
    return {
        "user_id": 1,
        "course_id": 1,
        "course_name": "Course",
        "class_id": 10,
        "class_name": "Class",
        "activity_id": activity_id,
        "activity_name": "Activity",
        "activity_type": activity_type,
        "entered_ms": 0,
        "duration_s": duration_s,
        **overrides,
    }


def make_submission(user_id: int = 1, activity_id: int = 100, **overrides) -> dict:
    """Build a `student_works` or `submissions_export` record, defaulting to class 10."""
    return {"user_id": user_id, "class_id": 10, "activity_id": activity_id, **overrides}


def make_completed_submissions(*counts: int, class_id: int = 10) -> list[dict]:
    """Build `counts[0]` completed submissions for user 1, `counts[1]` for user 2, and so on."""
    return [
        make_submission(user_id, activity_id, class_id=class_id)
        for user_id, count in enumerate(counts, 1)
        for activity_id in range(count)
    ]
