"""Command-line interface: ``clicktide batch JOB ...`` and ``clicktide stream JOB ...``.

Each function in ``clicktide.jobs`` is exposed as a subcommand, with its parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import SparkSession

from clicktide.functions.time import duration
from clicktide.jobs import batch, stream
from clicktide.streaming.runs import StreamRun, Until, await_queries

_OPTIONS = {
    "input_path": {"help": "file, folder or glob to read"},
    "login_path": {"help": "folder of login events"},
    "behavior_path": {"help": "folder of behaviour files"},
    "access_path": {"help": "folder of access log files"},
    "reviews": {"help": "Parquet files of account verdicts"},
    "data_dir": {"help": "folder with one <feed>.parquet per feed"},
    "file_format": {
        "choices": ["parquet", "orc", "json", "csv"],
        "help": "format of the input",
    },
    "output": {"help": "folder under which results are stored"},
    "timeouts": {
        "help": "folder under which timed-out orders are stored, if not OUTPUT"
    },
    "rejected": {"help": "folder under which invalid lines are stored, if not OUTPUT"},
    "model": {"help": "folder of the saved model"},
    "name": {"help": "module and function, such as plans.items.rising_items"},
    "load": {"help": "name of the load; one that was merged before is skipped"},
    "top": {"type": int, "help": "places on a leaderboard"},
    "window": {"type": duration, "help": "length of a window"},
    "slide": {"type": duration, "help": "time from one window to the next"},
    "within": {"type": duration, "help": "time limit"},
    "delay": {"type": duration, "help": "how far out of order a row may arrive"},
    "min_failures": {"type": int, "help": "least number of failures in a burst"},
    "first_date": {"type": date.fromisoformat, "help": "first date, as YYYY-MM-DD"},
    "last_date": {"type": date.fromisoformat, "help": "last date, inclusive"},
    "strict": {"action": "store_true", "help": "fail on any invalid line"},
    "whole_input": {"action": "store_true", "help": "apply no time limit"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = SparkSession.builder.appName(f"clicktide {job.__name__}").getOrCreate()
    if "checkpoint" not in options:
        job(spark, **options)
        return
    run = StreamRun(
        options.pop("checkpoint"),
        Until(options.pop("until")),
        options.pop("files_per_batch"),
    )
    queries = job(spark, run, **options)
    if run.until is Until.STOPPED:
        await_queries(queries)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all batch and streaming jobs."""
    parser = argparse.ArgumentParser(
        "clicktide", description="Event analytics for web shops."
    )
    modes = parser.add_subparsers(required=True, metavar="MODE")
    _add_jobs(modes.add_parser("batch", help="run a job on stored files"), batch)
    _add_jobs(modes.add_parser("stream", help="run a job on arriving files"), stream)
    return parser


def _add_jobs(parser: argparse.ArgumentParser, module: ModuleType) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in vars(module).items():
        if inspect.isfunction(job) and job.__module__ == module.__name__:
            job_parser = subparsers.add_parser(
                name.replace("_", "-"), help=job.__doc__, description=job.__doc__
            )
            _add_options(job_parser, job)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "run":
            _add_run_options(parser)
        elif name != "spark":
            option = dict(
                _OPTIONS[name], dest=name, required=parameter.default is parameter.empty
            )
            if not option["required"] and parameter.default:
                option.update(
                    default=parameter.default, help=f"{option['help']} (%(default)s)"
                )
            parser.add_argument(
                "--" + name.removesuffix("_path").replace("_", "-"), **option
            )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder from which the job resumes"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files to read in one batch"
    )
    parser.add_argument(
        "--until",
        choices=[until.value for until in Until],
        default=Until.STOPPED.value,
        help="keep running, return when caught up, or also close all that is open (%(default)s)",
    )
