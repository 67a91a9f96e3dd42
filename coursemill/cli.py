"""Command-line interface for all jobs. Each job's keyword-only parameters are exposed as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from coursemill.plans.badges import jobs as badges
from coursemill.plans.badges.rules import ScoringRules
from coursemill.plans.courses import jobs as courses
from coursemill.plans.models import jobs as models
from coursemill.plans.pages import jobs as pages
from coursemill.plans.people import jobs as people
from coursemill.plans.progress import jobs as progress
from coursemill.plans.refresh import jobs as refresh
from coursemill.plans.solutions import jobs as solutions
from coursemill.plans.usage import jobs as usage
from coursemill.session import build_session
from coursemill.sources.tables import Locations
from coursemill.streaming import jobs as streams
from coursemill.streaming.landing import LANDING_FORMATS, Landing

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        refresh,
        solutions,
        courses,
        progress,
        people,
        badges,
        pages,
        usage,
        models,
        streams,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_WRITER_OPTIONS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("coursemill").setLevel(logging.INFO)
    with build_session(f"coursemill {args.job}") as spark:
        try:
            run(spark, args)
        except FileNotFoundError as error:
            raise SystemExit(f"coursemill {args.job}: {error}") from error


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed `args`, and write or show its result."""
    job = JOBS[args.job]
    locations = Locations(
        args.data, dict(args.table), dict(args.encoding), args.warehouse
    )
    job_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_job_parameters(job)
    }
    if "landing" in job_kwargs:
        job_kwargs["landing"] = Landing(
            args.landing, args.landing_format, args.max_files_per_batch
        )

    result_df = job(spark, locations, **job_kwargs)
    if args.where:
        result_df = result_df.filter(args.where)
    if args.output:
        result_df.write.save(
            args.output, args.output_format, **_WRITER_OPTIONS[args.output_format]
        )
    else:
        result_df.show(args.show, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coursemill",
        description="Learning analytics on Spark. An argument @FILE stands for the arguments on the lines of FILE.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_common_options(subparser)
        for parameter in _get_job_parameters(job):
            _add_job_option(subparser, parameter)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_common_options(parser: argparse.ArgumentParser) -> None:
    table_group = parser.add_argument_group("tables")
    repeatable = {"action": "append", "default": [], "type": _name_and_value}
    table_group.add_argument(
        "--data",
        metavar="FOLDER",
        help="holds each table as TABLE.parquet, TABLE.xlsx or TABLE.csv",
    )
    table_group.add_argument(
        "--table",
        metavar="TABLE=PATH",
        help="a table that lies elsewhere",
        **repeatable,
    )
    table_group.add_argument(
        "--encoding",
        metavar="TABLE=NAME",
        help="the encoding of a table's CSV files",
        **repeatable,
    )
    table_group.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="holds the stored tables; without it nothing is kept",
    )

    result_group = parser.add_argument_group("result")
    result_group.add_argument(
        "--where",
        metavar="CONDITION",
        help="keep only the result rows that meet a SQL condition",
    )
    result_group.add_argument(
        "--output", metavar="FOLDER", help="a new folder to write the result to"
    )
    result_group.add_argument(
        "--output-format", choices=_WRITER_OPTIONS, default="parquet"
    )
    result_group.add_argument(
        "--show",
        metavar="ROWS",
        type=int,
        default=20,
        help="rows to print if there is no --output",
    )


def _add_job_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    kwargs = (
        {"required": True}
        if parameter.default is parameter.empty
        else {"default": parameter.default}
    )
    if annotation is Landing:
        parser.add_argument(
            flag,
            metavar="FOLDER",
            help="has a subfolder of arriving files per table",
            **kwargs,
        )
        parser.add_argument(
            "--landing-format", choices=LANDING_FORMATS, default=Landing.file_format
        )
        parser.add_argument(
            "--max-files-per-batch",
            metavar="N",
            type=int,
            default=Landing.max_files_per_batch,
        )
    elif annotation is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif annotation is ScoringRules:
        parser.add_argument(
            flag,
            metavar="JSON",
            type=_scoring_rules,
            help="the weights that differ",
            **kwargs,
        )
    elif get_origin(annotation) is Mapping:
        parser.add_argument(flag, metavar="JSON", type=json.loads, **kwargs)
    elif get_origin(annotation) is Sequence:
        parser.add_argument(flag, nargs="+", **kwargs)
    elif get_origin(annotation) is UnionType:
        parser.add_argument(
            flag,
            type=_make_optional_parser(get_args(annotation)[0]),
            help="default: %(default)s",
            **kwargs,
        )
    else:
        parser.add_argument(
            flag, type=annotation, help="default: %(default)s", **kwargs
        )


def _name_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _scoring_rules(text: str) -> ScoringRules:
    try:
        return ScoringRules(**json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _make_optional_parser(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap `parse` so that an empty string is parsed as None."""

    def optional(text: str) -> object:
        return parse(text) if text else None

    return optional
