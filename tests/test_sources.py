"""Tests for workbook and CSV loading and table resolution. The malformed files are synthetic."""

import pytest
from pyspark.errors import PySparkException
from coursemill.sources import exports
from coursemill.sources.tables import Locations, read_table
from tests.comparison import sort_rows, rows
from tests.export_files import (
    rows_xml,
    write_table_csv,
    write_table_workbook,
    write_workbook,
)
from tests.tables import parse_timestamp, read_records, make_visit

SUBMISSION_HEADERS = list(exports.get_headers("submissions_export").values())


def to_expected_rows(records: list[dict]) -> list[tuple]:
    """Return sorted tuples with empty strings mapped to None, since neither format distinguishes the two."""
    return sort_rows(
        tuple(None if value == "" else value for value in record.values())
        for record in records
    )


@pytest.mark.parametrize(
    "table", ["access_log", "users_export", "submissions_export", "roster"]
)
def test_workbook_directory_round_trips(spark, awkward_dir, tmp_path, table):
    records = read_records(awkward_dir, table)
    for i, chunk in enumerate([records[:5], [], records[5:]]):
        write_table_workbook(tmp_path / f"export-{i}.xlsx", table, chunk)
    (tmp_path / "~$export-0.xlsx").write_text("locked")
    (tmp_path / "notes.txt").write_text("no workbook")
    assert rows(
        exports.load_workbooks(spark, table, str(tmp_path))
    ) == to_expected_rows(records)


def test_large_sheet_loads_all_rows(spark, tmp_path):
    records = [
        make_visit(number, activity_name=f"第{number}课" + "&" * (number % 7 == 0))
        for number in range(30_000)
    ]
    path = write_table_workbook(tmp_path / "log.xlsx", "access_log", records)
    assert rows(exports.load_workbooks(spark, "access_log", path)) == to_expected_rows(
        records
    )


def test_columns_are_resolved_by_header_per_workbook(spark, tmp_path):
    write_workbook(
        tmp_path / "a.xlsx", rows_xml([["活动id", "时长（秒）"], [1, 10], [None, 20]])
    )
    reordered = [["时长（秒）", "备注", "活动id"], [30, "x", "3"], [40.0, None, 1.2e17]]
    write_workbook(tmp_path / "b.xlsx", rows_xml(reordered))
    loaded_df = exports.load_workbooks(spark, "video_lengths", str(tmp_path))
    assert rows(loaded_df) == [
        (None, 20),
        (1, 10),
        (3, 30),
        (120_000_000_000_000_000, 40),
    ]


def test_parses_all_cell_xml_variants(spark, tmp_path):
    shared_strings = (
        "<si><t>007</t></si><si><t/></si>"
        "<si><r><t>李</t></r><r><rPr><b/></rPr><t>雷</t></r><rPh><t>li</t></rPh></si>"
    )
    sheet_data = rows_xml([["class_id", "学号/工号", "姓名"]]) + (
        '<row><c><v>1</v></c><c t="s"><v>0</v></c><c t="s"><v>2</v></c></row>'
        '<row r="3"/><row r="4"><c r="A4" s="3"/></row>'
        "<row r='5'>\n  <c r='A5'><f>1+1</f><v>2</v></c>\n  <c t='s' r='B5'><v>1</v></c>"
        '<c t="str"><f>"a"&amp;"b"</f><v>a&amp;b&#10;&#x4E2D;</v></c></row>'
        '<x:row r="6"><x:c r="A6"><x:v>3</x:v></x:c><!-- <c r="B6"><v>9</v></c> -->'
        '<x:c r="C6" t="inlineStr"><x:is><x:t><![CDATA[<b>&amp;]]></x:t></x:is></x:c><c r="AB6"><v>5</v></c></x:row>'
    )
    loaded_df = exports.load_workbooks(
        spark,
        "roster",
        write_workbook(tmp_path / "list.xlsx", sheet_data, shared_strings),
    )
    assert rows(loaded_df) == [
        (1, "007", "李雷"),
        (2, None, "a&b\n中"),
        (3, None, "<b>&amp;"),
    ]


def test_1900_and_1904_date_systems_and_date_strings_parse_to_same_timestamp(
    spark, tmp_path
):
    for name, cell_value, properties in [
        ("a", 44269.104861111111, ""),
        ("b", 42807.104861111111, 'date1904="1"'),
        ("c", "2021-03-14 02:31:00", ""),
    ]:
        sheet_data = rows_xml([SUBMISSION_HEADERS, [1, 10, 100, None, cell_value]])
        write_workbook(tmp_path / f"{name}.xlsx", sheet_data, properties=properties)
    loaded_df = exports.load_workbooks(spark, "submissions_export", str(tmp_path))
    assert (
        rows(loaded_df, "submit_time")
        == [(parse_timestamp("2021-03-14 02:31:00"),)] * 3
    )


def test_user_workbooks_map_columns_by_position_and_drop_null_names(spark, tmp_path):
    path = write_workbook(
        tmp_path / "users.xlsx",
        rows_xml([list("abcdefg"), [1, " Ann", "010"], [2, None, "020"]]),
    )
    assert rows(exports.load_user_workbooks(spark, path)) == [
        (1, " Ann", "010", None, None, None, None)
    ]


def test_numeric_student_numbers_load_as_plain_decimal_strings(spark, tmp_path):
    sheet_data = rows_xml(
        [["class_id", "学号/工号", "姓名", "备注"], [1, 202001.0, 12.5]]
    )
    sheet_data += '<row><c><v>1</v></c><c><v>2.020010123E9</v></c><c r="D3" t="e"><v>#REF!</v></c></row>'
    loaded_df = exports.load_workbooks(
        spark, "roster", write_workbook(tmp_path / "list.xlsx", sheet_data)
    )
    assert rows(loaded_df) == [(1, "202001", "12.5"), (1, "2020010123", None)]

    invalid_path = write_workbook(
        tmp_path / "broken.xlsx",
        sheet_data + '<row><c r="C4" t="e"><v>#N/A</v></c></row>',
    )
    with pytest.raises(
        PySparkException, match="broken.xlsx: a cell holds the error #N/A"
    ):
        exports.load_workbooks(spark, "roster", invalid_path).collect()


def test_class_and_course_ids_are_read_from_partition_directories(spark, tmp_path):
    write_workbook(
        tmp_path / "roster.xlsx/class_id=7/list.xlsx",
        rows_xml([["学号/工号", "姓名"], ["01", "李雷"]]),
    )
    (tmp_path / "syllabus.csv/course_id=3").mkdir(parents=True)
    (tmp_path / "syllabus.csv/course_id=3/units.csv").write_text(
        "单元,学习活动id\n0,100\n", "gbk"
    )
    assert rows(read_table(spark, str(tmp_path), "roster")) == [(7, "01", "李雷")]
    assert rows(read_table(spark, str(tmp_path), "syllabus")) == [(3, 0, 100)]


@pytest.mark.parametrize(
    ("table", "sheet", "complaint"),
    [
        ("video_lengths", [["活动id"], [1]], "the header lacks 时长（秒）"),
        ("video_lengths", [], "the header lacks"),
        (
            "video_lengths",
            [["活动id", "时长（秒）"], [1.5, 1]],
            "unreadable activity_id '1.5'",
        ),
        (
            "video_lengths",
            [["活动id", "时长（秒）"], [2**63, 1]],
            "unreadable activity_id",
        ),
        (
            "users_export",
            [list("abcdef"), [1, "ann"]],
            "the header has 6 columns, not 7",
        ),
        (
            "submissions_export",
            [SUBMISSION_HEADERS, [1, 1, 1, None, "2021"]],
            "unreadable submit_time '2021'",
        ),
    ],
)
def test_invalid_workbook_fails_with_file_name(
    spark, tmp_path, table, sheet, complaint
):
    path = write_workbook(tmp_path / "broken.xlsx", rows_xml(sheet))
    with pytest.raises(PySparkException, match=complaint) as exc_info:
        exports.load_workbooks(spark, table, path).collect()
    assert "broken.xlsx" in str(exc_info.value)


def test_log_csv_round_trips_in_gbk_and_utf8(spark, awkward_dir, tmp_path):
    records = read_records(awkward_dir, "access_log")
    # In GBK, the trailing bytes of these three characters are the ASCII backslash, backtick and pipe.
    gbk_records = [
        make_visit(activity_name="乗乣亅"),
        *[record for record in records if "\U0001f600" not in record.values()],
    ]
    write_table_csv(tmp_path / "gbk/a.csv", "access_log", gbk_records[:50], "gbk")
    write_table_csv(tmp_path / "gbk/b.csv", "access_log", gbk_records[50:], "gbk")
    write_table_csv(tmp_path / "utf8/a.csv", "access_log", records, "utf-8")
    loaded_df = exports.load_log_csv(
        spark, {str(tmp_path / "gbk"): "GBK", str(tmp_path / "utf8"): "UTF-8"}
    )
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    assert rows(loaded_df) == to_expected_rows(gbk_records + records)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_with_lf_and_crlf_line_endings(
    spark, tmp_path, ending
):
    names = ["a\r\nb", "a\nb", "a\rb", "a\r", "\r\n", "\n\n", " "]
    lines = [
        "class_id,学号/工号,姓名",
        *[f'1,"{name}","{name}"' for name in names],
        "2, x ,",
        '3,#,""',
    ]
    (tmp_path / "list.csv").write_bytes((ending.join(lines) + ending).encode())
    expected = [*[(1, name, name) for name in names], (2, " x ", None), (3, "#", None)]
    assert rows(exports.load_csv(spark, "roster", str(tmp_path))) == sort_rows(expected)


def test_numeric_csv_files_can_mix_line_endings(spark, tmp_path):
    (tmp_path / "unix.csv").write_bytes("活动id,时长（秒）\n1,10\n".encode())
    (tmp_path / "windows.csv").write_bytes("活动id,时长（秒）\r\n2,\r\n".encode())
    assert rows(exports.load_csv(spark, "video_lengths", str(tmp_path))) == [
        (1, 10),
        (2, None),
    ]


def test_csv_column_order_and_line_endings_can_vary_per_file(spark, tmp_path):
    contents = {
        "class_id=1/a [old].csv": '学号/工号,姓名\r\n01,"李\n雷"\r\n',
        "class_id=1/b 100%.csv": '学号/工号,姓名\n02,"韩\r\n梅"\n',
        "class_id=2/名单.csv": "姓名,备注,学号/工号\nAnn,x,03\n",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content.encode("gbk"))
    loaded_df = exports.load_csv(spark, "roster", str(tmp_path), "GBK")
    assert rows(loaded_df) == [
        (1, "01", "李\n雷"),
        (1, "02", "韩\r\n梅"),
        (2, "03", "Ann"),
    ]


def test_course_files_keep_empty_records_and_skip_byte_order_mark(spark, tmp_path):
    (tmp_path / "units.csv").write_text(
        "学习活动id,备注,单元,course_id\n100,第一课,,1\n", "gbk"
    )
    (tmp_path / "lengths.csv").write_text(
        "活动id,时长（秒）\n100,0\n,\n100,0\n", "utf-8-sig"
    )
    assert rows(
        exports.load_course_files(
            spark, str(tmp_path / "units.csv"), str(tmp_path / "lengths.csv")
        )
    ) == [
        ("syllabus", 1, None, 100, None),
        ("video_lengths", None, None, None, None),
        ("video_lengths", None, None, 100, 0),
        ("video_lengths", None, None, 100, 0),
    ]


@pytest.mark.parametrize(
    ("contents", "complaint"),
    [
        (["活动id\n1\n"], "the header lacks"),
        (["活动id,时长（秒）\n1,3:20\n"], "unreadable length_s '3:20'"),
        (
            ["活动id,时长（秒）\n1,2\n", "时长（秒）,备注\n1,2\n"],
            r"1\.csv: the header lacks 活动id",
        ),
    ],
)
def test_invalid_csv_files_raise_errors(spark, tmp_path, contents, complaint):
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_text(content, "utf-8")
    with pytest.raises(Exception, match=complaint):
        exports.load_csv(spark, "video_lengths", str(tmp_path)).collect()


def test_missing_or_unknown_table_fails_with_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table stored_users"):
        read_table(spark, str(tmp_path), "users")
    with pytest.raises(ValueError, match="unknown tables acess_log"):
        Locations(paths={"acess_log": "anywhere"})
