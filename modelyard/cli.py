"""Command-line interface. Each job is a subcommand generated from its function's signature and docstring."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from modelyard import plans
from modelyard.session import build_session

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all modules in ``modelyard.plans``, keyed by name."""
    modules = (
        module_info.name
        for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    return dict(
        sorted(
            job
            for module in modules
            for job in get_module_jobs(importlib.import_module(module)).items()
        )
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module whose first parameter is ``spark``, excluding ``read_*``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
        and not name.startswith(("_", "read_"))
    }


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    jobs = jobs or discover_jobs()
    args = vars(_build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    job = jobs[args["job"]]
    spark = build_session(f"modelyard {args['job']}", args["master"])
    result = job(
        spark,
        **{
            parameter.name: _value(parameter, args)
            for parameter in _get_job_parameters(job)
        },
    )
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show()


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="modelyard", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        type_hints = typing.get_type_hints(job)
        command = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        for parameter in _get_job_parameters(job):
            if parameter.default is inspect.Parameter.empty:
                command.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                field_types = typing.get_type_hints(type(parameter.default))
                for field, default in vars(parameter.default).items():
                    _add_option(
                        command,
                        f"{parameter.name}.{field}",
                        field_types[field],
                        default,
                    )
            else:
                _add_option(
                    command,
                    parameter.name,
                    type_hints[parameter.name],
                    parameter.default,
                )
    return parser


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add an option for a scalar, an optional scalar, a sequence of scalars or a mapping of strings."""
    cls = (typing.get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if cls is bool
        else {"type": cls, "metavar": cls.__name__}
    )
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    elif typing.get_origin(annotation) is Mapping:
        kwargs = {
            "type": lambda pair: pair.rpartition("=")[::2],
            "nargs": "*",
            "metavar": "FROM=TO",
        }
    flag = "--" + name.replace("_", "-")
    command.add_argument(
        flag, dest=name, default=default, help=f"default: {default}", **kwargs
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[1:]


def _value(parameter: inspect.Parameter, args: dict[str, Any]) -> Any:
    if isinstance(parameter.default, Mapping):
        return dict(args[parameter.name])
    if not dataclasses.is_dataclass(parameter.default):
        return args[parameter.name]
    fields = {
        field: args[f"{parameter.name}.{field}"] for field in vars(parameter.default)
    }
    return dataclasses.replace(parameter.default, **fields)
