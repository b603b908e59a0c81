"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from larder import plans, streaming
from larder.session import LOG, build_session

# Shared helper modules, excluded from job discovery.
_NON_JOB_MODULES = ("common", "runner")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages that take a SparkSession and return a DataFrame."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(package.__path__):
            if module_info.name not in _NON_JOB_MODULES:
                jobs |= get_module_jobs(
                    importlib.import_module(f"{package.__name__}.{module_info.name}")
                )
    return dict(sorted(jobs.items()))


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    members = inspect.getmembers(module, inspect.isfunction)
    return {name: job for name, job in members if _is_job(job, module.__name__)}


def main(
    argv: Sequence[str] | None = None, available: dict[str, Callable] | None = None
) -> None:
    available = available or discover_jobs()
    args = vars(_build_parser(available).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    LOG.setLevel(logging.INFO)

    job = available[args["job"]]
    job_kwargs = {
        name: (
            param_type(
                **{field: args[field] for field in _get_job_parameters(param_type)}
            )
            if dataclasses.is_dataclass(param_type)
            else args[name]
        )
        for name, (param_type, _) in _get_job_parameters(job).items()
    }
    result = job(
        SparkSession.getActiveSession() or build_session(args["master"]), **job_kwargs
    )
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"], truncate=60)


def _is_job(func: Callable, module_name: str) -> bool:
    if func.__module__ != module_name or func.__name__.startswith("_"):
        return False
    hints = list(typing.get_type_hints(func).values())
    return hints[0] is SparkSession and hints[-1] is DataFrame


def _get_job_parameters(func: Callable) -> dict[str, tuple[type, object]]:
    """Return the type and default value of each parameter except ``spark``."""
    hints = typing.get_type_hints(func)
    parameters = inspect.signature(func).parameters.values()
    return {p.name: (hints[p.name], p.default) for p in parameters if p.name != "spark"}


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--master", help="Spark master, if not that of spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="or print this many of its rows"
        )
    return parser


def _add_parameters(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, (param_type, default) in _get_job_parameters(func).items():
        flag = f"--{name.replace('_', '-')}"
        value_type = (*typing.get_args(param_type), param_type)[0]
        common_kwargs = {"default": default, "help": "default: %(default)s"}
        if dataclasses.is_dataclass(param_type):
            _add_parameters(parser, param_type)
        elif default is inspect.Parameter.empty:
            parser.add_argument(name, type=value_type)
        elif param_type is bool:
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        else:
            nargs = "+" if typing.get_origin(param_type) is Sequence else None
            parser.add_argument(flag, type=value_type, nargs=nargs, **common_kwargs)
