"""Command-line interface exposing each public function of the ``jobs`` modules as a subcommand."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from pitchledger.plans.warehouse.build import DataTestError
from pitchledger.session import build_session

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans.ingestion",
    "plans.warehouse",
    "plans.quality",
    "plans.history",
    "plans.leagues",
    "plans.predictions",
    "plans.ratings",
    "plans.learning",
    "streaming",
)


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs by name. Each requires only a SparkSession and a ``data_dir``."""
    modules = (import_module(f"pitchledger.{package}.jobs") for package in _PACKAGES)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGUMENT_PARSERS = {str: str, int: int, date: date.fromisoformat, datetime: _instant}


def _build_parser(program: str, jobs: Iterable[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="where the sources are")
        subparser.add_argument(
            "--save", metavar="PATH", help="a new Parquet folder for the result"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            param_type = (get_args(param.annotation) or [param.annotation])[0]
            if param_type is bool:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    type=_ARGUMENT_PARSERS[param_type],
                    default=param.default,
                    help="default: %(default)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the ``pitchledger`` CLI."""
    return run_command("pitchledger", get_all_jobs().values(), argv)


def run_command(
    program: str, jobs: Iterable[Job], argv: Sequence[str] | None = None
) -> int:
    """Run the selected job, save or preview its result, and return the exit code."""
    options = vars(_build_parser(program, jobs).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("pitchledger").setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except DataTestError as error:
        print(f"Failed data tests: {error}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
    return 0
