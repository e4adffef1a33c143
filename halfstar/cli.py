"""Command-line interface for all jobs. A job's parameters become options, and its docstring becomes the help text."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from fractions import Fraction
from types import ModuleType

from pyspark.sql import DataFrame

from halfstar.plans import (
    connectivity,
    end_to_end,
    estimates,
    evaluation,
    exploration,
    fitting,
    holdouts,
    loading,
    ranking,
    releasing,
    screening,
    serving,
    taste,
    tuning,
    uncertainty,
    upkeep,
    warehouse,
)
from halfstar.session import build_session
from halfstar.streaming import feed, ingest

JOB_MODULES = (
    loading,
    upkeep,
    exploration,
    estimates,
    connectivity,
    screening,
    holdouts,
    warehouse,
    fitting,
    tuning,
    end_to_end,
    evaluation,
    uncertainty,
    serving,
    releasing,
    taste,
    ranking,
    ingest,
    feed,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: functions defined in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="halfstar", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--result", help="write the returned table as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=25, help="rows to print if there is no --result"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    args = vars(build_parser(modules).parse_args(argv))
    job_name, result_dir, n_rows = (args.pop(key) for key in ("job", "result", "show"))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)

    result_df = discover_jobs(modules)[job_name](
        build_session(f"halfstar {job_name}"), **args
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(n_rows, truncate=60)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    allowed_types = typing.get_args(parameter.annotation) or (parameter.annotation,)
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=next(
            arg_type
            for arg_type in (Fraction, float, int, str)
            if arg_type in allowed_types
        ),
        nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )
