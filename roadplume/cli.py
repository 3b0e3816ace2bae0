"""Run a job on a folder of tables. Each job's keyword arguments become its options."""

import argparse
import dataclasses
import datetime
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from roadplume import plans, streaming
from roadplume.session import build_session

Job = Callable[..., DataFrame]

_ARGPARSE_KWARGS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "TEXT"},
    datetime.date: {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str] | None: {"nargs": "+", "metavar": "YYYY-MM"},
}


def discover_jobs() -> dict[str, Job]:
    """Find public functions in the job packages that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, job in vars(importlib.import_module(module_info.name)).items():
                is_local = (
                    inspect.isfunction(job) and job.__module__ == module_info.name
                )
                if (
                    is_local
                    and name[0] != "_"
                    and list(_parameters(job))[:2] == ["spark", "data_dir"]
                ):
                    jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="roadplume", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as new Parquet"
        )
        for option in _get_job_options(job):
            _add_option(subparser, option.name, option.annotation, option.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and save its result or show the first rows."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadplume").setLevel(logging.INFO)

    job = discover_jobs()[args["job"]]
    job_kwargs = {
        option.name: _resolve_option_value(option.name, option.default, args)
        for option in _get_job_options(job)
    }
    spark = build_session(f"roadplume {args['job']}", args["master"])
    result_df = job(spark, args["data_dir"], **job_kwargs)
    if args["save"]:
        result_df.write.parquet(args["save"])
    else:
        result_df.show()


def _parameters(job: Job) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(_parameters(job).values())[2:]


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add a CLI flag for the option, or one flag per field if its default is a dataclass."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_option(
                parser, f"{name}.{field.name}", field.type, getattr(default, field.name)
            )
        return
    flag = "--" + name.rpartition(".")[2].replace("_", "-")
    common_kwargs = {"dest": name, "default": default, "help": "default: %(default)s"}
    parser.add_argument(flag, **common_kwargs, **_ARGPARSE_KWARGS_BY_TYPE[annotation])


def _resolve_option_value(name: str, default: Any, args: dict[str, Any]) -> Any:
    if not dataclasses.is_dataclass(default):
        return args[name]
    fields = [field.name for field in dataclasses.fields(default)]
    values = {
        field: _resolve_option_value(f"{name}.{field}", getattr(default, field), args)
        for field in fields
    }
    return dataclasses.replace(default, **values)
