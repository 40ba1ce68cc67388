"""Run one job from the command line: ``python -m chartloom JOB DATA_DIR``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from chartloom.catalog import Job, jobs
from chartloom.session import build_session
from chartloom.sources.editions import latest_version_path
from chartloom.sources.store import JobOutputs
from chartloom.workspace import release_scratch


def _get_argument_converter(annotation: type) -> Callable[[str], object]:
    """Return the argparse converter for a type annotation. Mappings are parsed as JSON."""
    if isinstance(annotation, UnionType):
        annotation, *_ = get_args(annotation)
    return json.loads if get_origin(annotation) is Mapping else annotation


def _add_job_subcommand(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(function=job)
    parser.add_argument("data_dir", help="folder of Parquet tables or CSV exports")
    for parameter in inspect.signature(job).parameters.values():
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if parameter.name == "output_dir":
            parser.add_argument(
                flag, help="folder for the job's tables; else they are discarded"
            )
        elif isinstance(default, bool):
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=default
            )
        elif default is not inspect.Parameter.empty:
            converter = _get_argument_converter(parameter.annotation)
            parser.add_argument(
                flag, type=converter, default=default, help="default: %(default)s"
            )
    parser.add_argument(
        "--save", metavar="DIR", help="store the result as a table in this folder"
    )
    parser.add_argument(
        "--show", metavar="N", type=int, default=20, help="rows to print"
    )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing job parameters as options.

    ``offered`` defaults to the health record jobs.
    """
    parser = argparse.ArgumentParser(
        prog="chartloom", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted((offered or jobs()).items()):
        _add_job_subcommand(subparsers, name, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, optionally save its result, and print the first rows."""
    options = dict(vars(args))
    name = options.pop("job")
    save_dir = options.pop("save")
    n_rows = options.pop("show")
    options["data_dir"] = latest_version_path(spark, options["data_dir"])
    result_df = options.pop("function")(spark, **options)
    if save_dir:
        result_df = JobOutputs(spark, save_dir).publish(name, result_df)
    result_df.show(n_rows, truncate=40)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run a job in its own Spark session, then clean up the run's scratch space."""
    args = build_parser(offered).parse_args(argv)
    spark = build_session(f"chartloom {args.job}")
    try:
        run(spark, args)
    finally:
        release_scratch(spark)
        spark.stop()
