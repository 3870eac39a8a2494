"""Command-line interface: ``lagline <job> <data_dir> [options]``. A job's keyword arguments become its options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Sequence
from dataclasses import asdict, replace

from lagline import plans, streaming
from lagline.models.settings import Settings
from lagline.plans import Job
from lagline.session import build_session


def discover_jobs() -> dict[str, Job]:
    """Import all modules in ``plans`` and ``streaming`` and return the registered jobs, keyed by name."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            importlib.import_module(module_info.name)
    return dict(sorted(plans.JOBS.items()))


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = "--" + name.replace("_", "-")
    if isinstance(default, Settings):
        for field, value in asdict(default).items():
            _add_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(
            flag,
            type=type(default[0]),
            nargs="+",
            default=default,
            help="default: %(default)s",
        )
    elif default is None:
        parser.add_argument(flag)
    else:
        parser.add_argument(
            flag, type=type(default), default=default, help="default: %(default)s"
        )


def build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lagline", description="Time-series analytics and forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the result, instead of showing its first rows",
        )
        for option, default in _get_parameter_defaults(job).items():
            _add_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job, options = jobs[args["job"]], {}
    for name, default in _get_parameter_defaults(job).items():
        if isinstance(default, Settings):
            options[name] = replace(
                default, **{field: args[field] for field in asdict(default)}
            )
        else:
            options[name] = args[name]

    result = job(build_session(), args["data_dir"], **options)
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(truncate=40)
