"""Run any job from the command line. Arguments and options are derived from the job's function signature."""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterable, Mapping, Sequence
from enum import EnumType
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

from loanlens import plans, streaming
from loanlens.runtime import build_session
from loanlens.sources.outputs import Outputs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    package_modules = (
        pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for package in (plans, streaming)
    )
    return get_module_jobs(
        importlib.import_module(module.name)
        for modules in package_modules
        for module in modules
    )


def get_module_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Return the public functions defined in the given modules whose first parameter is ``spark``."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            first_parameter = next(iter(inspect.signature(function).parameters), None)
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and first_parameter == "spark"
            ):
                jobs[name] = function
    return jobs


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional, and dataclass fields become dotted options."""
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    default = getattr(parameter.default, field.name)
                    _add_option(
                        subparser, f"{parameter.name}.{field.name}", field.type, default
                    )
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "output_dir",
            help=f"receives what the job saves, and its result as results/{name}",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the selected job, save its result and return the saved DataFrame."""
    values = vars(options)
    job_kwargs = {}
    for parameter in _get_job_parameters(options.job):
        if dataclasses.is_dataclass(parameter.default):
            fields = {
                field: values[f"{parameter.name}.{field}"]
                for field in dataclasses.asdict(parameter.default)
            }
            job_kwargs[parameter.name] = dataclasses.replace(
                parameter.default, **fields
            )
        elif parameter.name in values:
            job_kwargs[parameter.name] = values[parameter.name]
    if "output_dir" in inspect.signature(options.job).parameters:
        job_kwargs["output_dir"] = options.output_dir
    return Outputs(spark, options.output_dir).save(
        f"results/{options.job.__name__}", options.job(spark, **job_kwargs)
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    options = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loanlens").setLevel(logging.INFO)
    with build_session() as spark:
        result = run(spark, options)
        print(
            f"{result.count()} rows saved in {options.output_dir}/results/{options.job.__name__}"
        )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for name, param in inspect.signature(job).parameters.items()
        if name not in ("spark", "output_dir")
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    """Add an option for a primitive or enum parameter. Other types, such as recipes, can only be set from Python."""
    arg_type = (
        typing.get_args(annotation)[0]
        if isinstance(annotation, UnionType)
        else annotation
    )
    flag = f"--{name.replace('_', '-')}"
    kwargs = {
        "dest": name,
        "default": default,
        "help": f"default: {getattr(default, 'value', default)}",
    }
    if arg_type is bool:
        parser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    elif isinstance(arg_type, EnumType):
        parser.add_argument(
            flag,
            type=arg_type,
            metavar="|".join(member.value for member in arg_type),
            **kwargs,
        )
    elif arg_type in (int, float, str):
        parser.add_argument(
            flag, type=arg_type, metavar=arg_type.__name__.upper(), **kwargs
        )
