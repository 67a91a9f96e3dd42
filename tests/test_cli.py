import csv
import json
from pathlib import Path

import pytest

from coursemill import cli
from tests.tables import make_visit, write_rows


def run(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert "--warehouse" in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [job for job in cli.JOBS if f"`{job}`" not in readme] == []


def test_passes_options_to_job_and_writes_output(spark, make_data, tmp_path):
    data = make_data(access_log=[make_visit(duration_s=600), make_visit(user_id=2)])
    rules = json.dumps({"online_seconds_per_point": 60})
    output_args = ["--output", tmp_path / "report", "--output-format", "csv"]
    run(
        spark,
        "badge_report",
        "--data",
        data,
        "--user-id",
        1,
        "--rules",
        rules,
        *output_args,
    )
    files = (tmp_path / "report").glob("*.csv")
    (output_row,) = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert (output_row["user_id"], output_row["online_points"]) == ("1", "10")


def test_where_option_filters_output(spark, make_data, capsys):
    data = make_data(activities=[(1, 100, "Loops"), (1, 101, "Lists")])
    run(spark, "solution_details", "--data", data, "--where", "activity_id = 101")
    stdout = capsys.readouterr().out
    assert "Lists" in stdout and "Loops" not in stdout


def test_job_reads_table_written_by_upstream_job(spark, tmp_path, capsys):
    write_rows(
        tmp_path / "landing/users_export/today.parquet", "users_export", [(1, "ann")]
    )
    write_rows(tmp_path / "roles", "user_roles", [(1, "Admin")])
    (tmp_path / "site.args").write_text(
        f"--warehouse={tmp_path}/warehouse\n--table=user_roles={tmp_path}/roles"
    )
    run(
        spark,
        "stream_sync_users",
        f"@{tmp_path}/site.args",
        "--landing",
        tmp_path / "landing",
    )
    run(spark, "admin_flags", f"@{tmp_path}/site.args")
    assert "|1|ann|true|" in capsys.readouterr().out.replace(" ", "")


def test_empty_string_sets_optional_argument_to_none():
    options = cli.build_parser().parse_args(["export_date_range", "--start", ""])
    assert (options.start, options.end) == (None, "2021-11-12")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["badge_report", "--rules", '{"online_level_gap": 0}'],
            "online_level_gap must be positive",
        ),
        (["badge_report", "--rules", '{"gap": 1}'], "gap"),
        (["badge_report", "--table", "syllabus"], "expected NAME=VALUE"),
        (["stream_sync_all"], "--landing"),
    ],
)
def test_rejects_invalid_options_before_starting_spark(capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="2"):
        cli.main(arguments)
    assert complaint in capsys.readouterr().err
