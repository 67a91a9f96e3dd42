"""Load platform exports and manually maintained course files from their source formats."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursemill import schemas
from coursemill.operators.unions import union_with_label
from coursemill.sources.cells import SOURCE_FILE
from coursemill.sources.csv_files import read_csv_files
from coursemill.sources.decoding import decode_workbooks, build_file_pattern

# Source header name for each column; unlisted columns use their own name. The user export has no reliable
# headers and is read by position.
HEADERS = {
    "access_log": {
        "user_id": "用户id",
        "course_id": "课程id",
        "course_name": "课程名称",
        "class_id": "班级id",
        "class_name": "班级名称",
        "activity_id": "学习活动id",
        "activity_name": "学习活动名称",
        "activity_type": "学习活动类型",
        "entered_ms": "进入时间(时间戳)",
        "duration_s": "持续时间(秒)",
    },
    "submissions_export": {
        "user_id": "用户id",
        "class_id": "班级id",
        "activity_id": "学习活动id",
        "attachment": "上传附件",
        "submit_time": "最后提交时间",
    },
    "video_lengths": {"activity_id": "活动id", "length_s": "时长（秒）"},
    "syllabus": {"unit": "单元", "activity_id": "学习活动id"},
    "roster": {"student_no": "学号/工号", "real_name": "姓名"},
}
# Default encodings for tables whose CSV files are usually not UTF-8.
CSV_ENCODINGS = {"access_log": "GBK", "syllabus": "GBK"}
# Columns whose numeric cells are spreadsheet serial dates.
TIME_COLUMNS = ("submit_time", "register_time", "self_check_time", "posted_at")


def get_headers(table: str) -> dict[str, str]:
    """Map each column of `table` to its source header name."""
    header_overrides = HEADERS.get(table, {})
    return {
        name: header_overrides.get(name, name) for name in schemas.TABLES[table].names
    }


def get_table_schema(table: str, columns: Sequence[str] = ()) -> StructType:
    """Return the declared schema of `table`, projected to `columns` if given."""
    return StructType(
        [schemas.TABLES[table][name] for name in columns or schemas.TABLES[table].names]
    )


def parse_workbook_rows(
    binary_files_df: DataFrame, table: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse a batch or streaming DataFrame of workbooks into rows of `table` with a `source_file` column."""
    return decode_workbooks(
        binary_files_df,
        get_table_schema(table, columns),
        _get_export_headers(table),
        TIME_COLUMNS,
    )


def rows_of_csv_files(
    spark: SparkSession, table: str, paths: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Read CSV exports of `table` with a `source_file` column, detecting UTF-8 or GBK encoding per file."""
    return read_csv_files(
        spark, paths, get_table_schema(table, columns), _get_export_headers(table)
    )


def load_workbooks(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Load `table` from a workbook or a directory of workbooks."""
    workbooks_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", build_file_pattern("xlsx"))
        .load(path)
    )
    return parse_workbook_rows(workbooks_df, table).drop(SOURCE_FILE)


def load_csv(
    spark: SparkSession, table: str, path: str, encoding: str | None = None
) -> DataFrame:
    """Load `table` from a CSV file or directory, using the table's default encoding unless one is given."""
    encoding = encoding or CSV_ENCODINGS.get(table, "UTF-8")
    return read_csv_files(
        spark, [path], schemas.TABLES[table], get_headers(table), encoding
    ).drop(SOURCE_FILE)


def load_user_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Load the user export by column position, dropping accounts with a null `user_name`."""
    return load_workbooks(spark, "users_export", path).filter(
        F.col("user_name").isNotNull()
    )


def load_log_csv(
    spark: SparkSession, encodings_by_path: Mapping[str, str]
) -> DataFrame:
    """Load and union the access log from multiple CSV directories, each with its own encoding."""
    log_dfs = [
        load_csv(spark, "access_log", path, encoding)
        for path, encoding in encodings_by_path.items()
    ]
    return reduce(DataFrame.unionByName, log_dfs)


def load_course_files(
    spark: SparkSession, syllabus_path: str, video_lengths_path: str
) -> DataFrame:
    """Load and union the syllabus (GBK) and video length (UTF-8) files, labeling each row with `file_kind`."""
    paths = {"syllabus": syllabus_path, "video_lengths": video_lengths_path}
    return union_with_label(
        {table: load_csv(spark, table, path) for table, path in paths.items()},
        "file_kind",
    )


def _get_export_headers(table: str) -> dict[str, str] | None:
    return None if table == "users_export" else get_headers(table)
