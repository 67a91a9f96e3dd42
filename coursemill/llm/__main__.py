"""Run one corpus job on a data folder and write its result as Parquet."""

import argparse
import inspect

from coursemill.llm import jobs
from coursemill.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m coursemill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs.JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("data", help="the folder with documents.parquet")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    with build_session(f"coursemill {args.job.__name__}") as spark:
        args.job(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
