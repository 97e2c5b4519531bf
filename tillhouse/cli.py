"""Command-line interface. Each job is a subcommand whose options are generated from the job function's parameters."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse import batch, streaming
from tillhouse.queries.directory import QUERIES
from tillhouse.session import build_session
from tillhouse.sinks.snapshots import replace_table
from tillhouse.streaming.run import StreamRun
from tillhouse.warehouse import summaries_job, warehouse_job


def query_job(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run a query on a directory of raw tables. Write the result to `output` if set, otherwise show its first rows."""
    result = QUERIES[name](spark, tables)
    if output:
        replace_table(result, output)
    else:
        result.show(truncate=40)


def find_jobs() -> dict[str, Callable]:
    """Return the warehouse, summaries and query jobs, plus every streaming and batch `*_job`, keyed by command name."""
    modules = (
        importlib.import_module(f"{package.__name__}.{module.name}")
        for package in (streaming, batch)
        for module in pkgutil.iter_modules(package.__path__)
    )
    discovered = {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if name.endswith("_job")
    }
    jobs = [
        warehouse_job,
        summaries_job,
        query_job,
        *(discovered[name] for name in sorted(discovered)),
    ]
    return {job.__name__.removesuffix("_job").replace("_", "-"): job for job in jobs}


class _Pairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if any("=" not in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_type = parameter.annotation
    if isinstance(option_type, types.UnionType):
        option_type = typing.get_args(option_type)[0]
    option_kwargs = {
        bool: {"action": "store_true"},
        Sequence: {"nargs": "*"},
        Mapping: {"nargs": "*", "action": _Pairs, "metavar": "NAME=VALUE"},
    }.get(typing.get_origin(option_type) or option_type, {"type": option_type})
    if parameter.default is parameter.empty:
        option_kwargs["required"] = True
    else:
        option_kwargs.update(default=parameter.default, help="default: %(default)s")
    subparser.add_argument("--" + parameter.name.replace("_", "-"), **option_kwargs)


def _is_streaming(job: Callable) -> bool:
    return "run" in inspect.signature(job).parameters


def _job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run a job of the retail warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.set_defaults(job=job, time_zone="UTC")
        for parameter in _job_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--conf",
            nargs="*",
            action=_Pairs,
            metavar="NAME=VALUE",
            help="Spark settings",
        )
        if job is query_job:
            subparser.epilog = f"Queries: {', '.join(sorted(QUERIES))}"
        else:
            subparser.add_argument(
                "--time-zone",
                default="UTC",
                help="the zone in which days are cut; default: UTC",
            )
        if _is_streaming(job):
            subparser.add_argument(
                "--checkpoint",
                required=True,
                help="shared folder for the job's progress and state",
            )
            subparser.add_argument(
                "--interval",
                help="such as '1 minute'; without it the job catches up and ends",
            )
            subparser.add_argument(
                "--max-bytes",
                type=int,
                help="how much of a backlog of files one micro-batch takes",
            )
            subparser.add_argument(
                "--resends",
                action="store_true",
                help="the files may repeat a message under its seq",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.job is query_job and args.name not in QUERIES:
        parser.error(
            f"no query is called {args.name}; 'tillhouse query --help' lists them"
        )
    logging.basicConfig()
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(f"tillhouse {args.command}", args.conf, args.time_zone)
    context = spark
    if _is_streaming(args.job):
        context = StreamRun(
            spark, args.checkpoint, args.interval, args.max_bytes, args.resends
        )
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _job_parameters(args.job)
    }
    args.job(context, **options)
