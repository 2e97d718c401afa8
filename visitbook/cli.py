"""Command-line interface: ``python -m visitbook <job> --input-dir ...``.

A job is any public function in ``plans`` or ``streaming`` whose first parameter is the Spark session. Its other
parameters become CLI options, and its docstring becomes the help text.
"""

import argparse
import datetime
import importlib
import inspect
import pkgutil
import sys
import types
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import DataFrame

from visitbook import plans, streaming
from visitbook.operators.checks import CheckFailed
from visitbook.session import build_session

Job = Callable[..., DataFrame]

_OPTION_TYPES = {
    str: {},
    int: {"type": int},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime.date: {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def discover_jobs(*modules: types.ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            takes_session = list(inspect.signature(function).parameters)[:1] == [
                "spark"
            ]
            if (
                takes_session
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                jobs[name] = function
    return jobs


def get_study_jobs() -> dict[str, Job]:
    """Return all of the study's jobs, keyed by name."""
    module_iters = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return discover_jobs(
        *(
            importlib.import_module(info.name)
            for module_iter in module_iters
            for info in module_iter
        )
    )


def _build_parser(offered: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="visitbook", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in offered.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            annotation = parameter.annotation
            arg_spec = _OPTION_TYPES[
                (
                    get_args(annotation)[0]
                    if isinstance(annotation, types.UnionType)
                    else annotation
                )
            ]
            if parameter.default is parameter.empty:
                arg_spec = {**arg_spec, "required": True}
            elif parameter.default is not None:
                arg_spec = {
                    **arg_spec,
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **arg_spec)
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the returned table, which is else shown",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> int:
    """Run a job from ``offered``, which defaults to the study's jobs, and return the exit code."""
    options = vars(_build_parser(offered or get_study_jobs()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    if options.get("output_dir", "") is None:
        print(
            "No --output-dir: this is a trial run, and the job's files will not be kept.",
            file=sys.stderr,
        )
    try:
        result_df = job(build_session(), **options)
    except (CheckFailed, FileNotFoundError) as error:
        print(f"{job.__name__} stopped: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=40)
    return 0
