"""Command-line interface: one subcommand per job, with options derived from its signature."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from reelkin.plans import (
    catalog,
    degrees,
    estimates,
    ingest,
    learned,
    paths,
    people,
    purchases,
    rating_reports,
    recommendations,
    release,
    similarity,
    structure,
    upkeep,
    zone_exchange,
    zone_geometry,
)
from reelkin.session import build_session
from reelkin.sources.deliveries import SOURCE_FORMATS, InputCatalog, MissingInputError
from reelkin.sources.jdbc import MissingSettingError
from reelkin.storage.output import BadInputError
from reelkin.streaming import deliveries, ratings

Job = Callable[..., DataFrame]

JOB_MODULES = (
    similarity,
    recommendations,
    rating_reports,
    catalog,
    upkeep,
    release,
    estimates,
    learned,
    degrees,
    paths,
    structure,
    people,
    purchases,
    zone_exchange,
    zone_geometry,
    ingest,
    ratings,
    deliveries,
)

# The source table that each streaming job reads as a stream.
STREAMING_JOBS = {
    ratings.stream_rating_histogram: "ratings",
    ratings.stream_trending_items: "ratings",
    ratings.stream_latest_ratings: "ratings",
    ratings.stream_similar_items: "ratings",
    ratings.stream_rating_sessions: "ratings",
    deliveries.stream_spend_by_customer: "purchase_lines",
    deliveries.stream_vertex_degree: "graph_lines",
}
POSITIONAL_ARGS = {
    similarity.similar_items: ("movie_id", "score_threshold", "strength_threshold")
}
BOOLEAN_FLAG_HELP = {
    "by_strength": "put pairs of equal strength side by side, which compresses better",
    "strict": "fail on bad input instead of setting it aside",
    "refresh": "compute the stored result again even if it is complete",
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> list[Job]:
    """Find the public functions in ``modules`` that take a SparkSession and return a DataFrame."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("spark") is SparkSession
        and function.__annotations__.get("return") is DataFrame
    ]


def build_parser(modules: Sequence[ModuleType] = JOB_MODULES) -> ArgumentParser:
    """Build an argument parser with a subcommand for each job in ``modules``."""
    parser = ArgumentParser(prog="reelkin", description="Run one of the Spark jobs.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in discover_jobs(modules):
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_parameter(command, job, parameter)
        command.add_argument(
            "--save", metavar="PATH", help="write the whole result as Parquet"
        )
    return parser


def run_job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the selected job with the parsed command-line arguments."""
    job, values = args.job, vars(args)
    kwargs = {
        name: values[name]
        for name in inspect.signature(job).parameters
        if name in values
    }
    if "data" in kwargs:
        kwargs["data"] = InputCatalog(
            spark,
            {table: values[table] for table in SOURCE_FORMATS if values[table]},
            folder=args.data,
            stream=STREAMING_JOBS.get(job),
            infer_types=job is rating_reports.popular_items,
        )
    if "folders" in kwargs:
        kwargs["folders"] = {path: path for path in args.folders}
    if len(values.get("ends", ())) == 2:
        kwargs["start"], kwargs["target"] = args.ends
    return job(spark, **kwargs)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    """Run a job, print its reports and first result rows, and return the exit status."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s")
    logging.getLogger("reelkin").setLevel(logging.INFO)
    spark = build_session(f"reelkin {args.job.__name__}")
    try:
        result = run_job(spark, args)
    except (BadInputError, MissingInputError, MissingSettingError) as error:
        print(f"reelkin: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
        result = spark.read.parquet(args.save)
    result.show(truncate=60)
    return 0


def _add_parameter(
    command: ArgumentParser, job: Job, parameter: inspect.Parameter
) -> None:
    name, default = parameter.name, parameter.default
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if name == "data":
        inputs = command.add_argument_group(
            "inputs (only those that the job reads are needed)"
        )
        inputs.add_argument(
            "--data", metavar="FOLDER", help="a folder of NAME.parquet tables"
        )
        for table, source_format in SOURCE_FORMATS.items():
            inputs.add_argument(_to_flag(table), metavar="FROM", help=source_format)
    elif name == "folders":
        command.add_argument(name, nargs="+", metavar="FOLDER")
    elif name == "out":
        command.add_argument(
            "--out", metavar="FOLDER", help="keep tables and reports here"
        )
    elif job is paths.degrees_of_separation and name in ("start", "target"):
        if name == "start":
            help_text = f"start and target; unless exactly two, {paths.START} and {paths.TARGET}"
            command.add_argument(
                "ends", nargs="*", type=int, metavar="VERTEX", help=help_text
            )
    elif name in POSITIONAL_ARGS.get(job, ()):
        command.add_argument(
            name, nargs="?", type=arg_type, default=default, help=f"default {default}"
        )
    elif arg_type is str and default is parameter.empty:
        command.add_argument(name)
    elif arg_type is bool:
        command.add_argument(
            _to_flag(name), action="store_true", help=BOOLEAN_FLAG_HELP[name]
        )
    elif arg_type in (int, float, str):
        command.add_argument(
            _to_flag(name), type=arg_type, default=default, help=f"default {default}"
        )


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
