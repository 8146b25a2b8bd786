"""Command-line interface. Each job in :mod:`fraudlens.plans` is a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args

from pyspark.sql import DataFrame

from fraudlens.models.ensemble import ModelError
from fraudlens.session import build_session

JOB_MODULES = (
    "services",
    "streams",
    "scoring",
    "requests",
    "activity",
    "customers",
    "alerting",
    "archive",
    "training",
    "data_quality",
    "drift",
    "explanations",
    "fairness",
    "model_quality",
    "incidents",
    "endpoint",
)

_ARG_PARSERS = {str: str, int: int, float: float, datetime: datetime.fromisoformat}


def jobs() -> dict[str, Callable]:
    """Return the fraud jobs, keyed by name."""
    return discover_jobs(
        *(importlib.import_module(f"fraudlens.plans.{name}") for name in JOB_MODULES)
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    return build_job_parser(
        jobs(), "fraudlens", "Fraud scoring, alerting and monitoring on Spark."
    )


def build_job_parser(
    jobs_by_name: dict[str, Callable], prog: str, prog_description: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=prog, description=prog_description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs_by_name.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for param in list(signature.parameters.values())[1:]:
            _add_option(subparser, param)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--result",
                help="a new folder for the result as Parquet, instead of a preview",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run(build_parser().parse_args(argv))


def run(args: argparse.Namespace) -> None:
    """Run the selected job, then write or preview its result, or wait on the streaming queries it started."""
    job_kwargs = dict(vars(args))
    job = job_kwargs.pop("job")
    result_path = job_kwargs.pop("result", None)
    logging.basicConfig()
    logging.getLogger("fraudlens").setLevel(logging.INFO)

    spark = build_session()
    try:
        result = job(spark, **job_kwargs)
    except (ModelError, FileNotFoundError) as error:
        raise SystemExit(f"fraudlens: {error}") from error
    if not isinstance(result, DataFrame):
        if result:
            spark.streams.awaitAnyTermination()
    elif result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = "--" + param.name.replace("_", "-")
    param_type = param.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif param.default is param.empty:
        parser.add_argument(flag, type=_ARG_PARSERS[param_type], required=True)
    elif param_type in _ARG_PARSERS:
        parser.add_argument(
            flag,
            type=_ARG_PARSERS[param_type],
            default=param.default,
            help="default: %(default)s",
        )
    else:
        parser.add_argument(
            flag,
            type=pkgutil.resolve_name,
            default=param.default,
            metavar="MODULE:NAME",
        )
