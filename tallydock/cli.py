"""Run any job from the command line: ``python -m tallydock JOB TABLES [options]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallydock import plans, streaming
from tallydock.lake.state import in_force
from tallydock.lake.store import Lake
from tallydock.loading.options import DEFAULT_OPTIONS, LoadOptions
from tallydock.operators.reconcile import WAIVABLE_CHECKS
from tallydock.operators.replacements import read_replacements
from tallydock.runtime.session import build_session
from tallydock.sources.drop_folder import with_drop_folder
from tallydock.sources.landing import SELECT_ALL, Selection
from tallydock.sources.tables import OverlaidTables, read_table

_CONVERTERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover public functions in the job packages whose first parameters are ``spark`` and ``tables``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_local_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "tables"]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each parameter that can be parsed from text."""
    parser = argparse.ArgumentParser(
        prog="tallydock", description="Load, reconcile and publish data feeds."
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(find_jobs().items()):
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        command = commands.add_parser(
            name, help=summary, description=inspect.getdoc(job).replace("``", "")
        )
        command.set_defaults(job=job)
        command.add_argument("tables", help="the folder of the input tables")
        command.add_argument(
            "--lake", help="the lake's root folder; without it the job is a trial run"
        )
        command.add_argument(
            "--drop-folder",
            help="take the landed files from here instead of from the tables",
        )
        command.add_argument(
            "--fail-on",
            metavar="SQL",
            help="exit with 1 if a row of the result meets this",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows of the result to print",
        )
        for parameter, hint in _get_job_parameters(job).items():
            _add_options(
                command,
                parameter,
                hint,
                inspect.signature(job).parameters[parameter].default,
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed command-line arguments."""
    arg_values = vars(args)
    job_params = _get_job_parameters(args.job)
    job_kwargs = {
        name: arg_values[name]
        for name in job_params
        if arg_values.get(name) is not None
    }
    lake = Lake(spark, args.lake) if args.lake else None
    tables = in_force(args.tables, lake)
    if "lake" in job_params:
        job_kwargs["lake"] = lake
    if arg_values.get("replace_chars"):
        arg_values["replacements"] = read_replacements(
            read_table(spark, tables, "char_replacements")
        )
    if "selection" in job_params:
        job_kwargs["selection"] = Selection(args.feed, args.site, args.date)
    if "options" in job_params:
        job_kwargs["options"] = LoadOptions(
            **{k: arg_values[k] for k in vars(DEFAULT_OPTIONS) if k in arg_values}
        )
    if args.drop_folder:
        landing_tables = with_drop_folder(
            spark, tables, args.drop_folder, job_kwargs.get("selection", SELECT_ALL)
        )
        tables = in_force(OverlaidTables(spark, args.tables, landing_tables), lake)
    return args.job(spark, tables, **job_kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, print the first rows of its result, and return the exit code."""
    args = build_parser().parse_args(argv)
    result_df = run(build_session(), args)
    result_df.show(args.show, truncate=60)
    return 1 if args.fail_on and not result_df.where(args.fail_on).isEmpty() else 0


def _get_job_parameters(job: Callable) -> dict[str, type]:
    hints = typing.get_type_hints(job)
    return {name: hints[name] for name in list(inspect.signature(job).parameters)[2:]}


def _add_options(
    command: argparse.ArgumentParser, parameter: str, hint: type, default: object
) -> None:
    if parameter == "selection":
        command.add_argument("--feed")
        command.add_argument("--site")
        command.add_argument(
            "--date", type=date.fromisoformat, help="the business date, as yyyy-MM-dd"
        )
    elif parameter == "options":
        command.add_argument(
            "--waive",
            nargs="+",
            default=(),
            choices=WAIVABLE_CHECKS,
            help="only note these failures",
        )
        command.add_argument(
            "--feed-waivers",
            action="store_true",
            help="also waive what each feed's definition lists",
        )
        command.add_argument(
            "--date-period",
            choices=("week", "month", "quarter", "year"),
            help="relax the date check",
        )
        command.add_argument(
            "--replace-chars",
            action="store_true",
            help="first apply the table char_replacements",
        )
        command.add_argument(
            "--retry", action="store_true", help="try loads that failed a check again"
        )
        command.add_argument(
            "--force",
            action="store_true",
            help="repeat all stages, even of successful loads",
        )
        command.add_argument(
            "--take-over", action="store_true", help="treat runs in progress as failed"
        )
        command.add_argument(
            "--verify",
            action="store_true",
            help="count the written rows before publishing",
        )
    elif type_ := next(
        (
            candidate
            for candidate in (hint, *typing.get_args(hint))
            if candidate in _CONVERTERS
        ),
        None,
    ):
        nargs = "+" if typing.get_origin(hint) is Sequence else None
        # Default dates only apply to the sample tables, so real runs must pass the date explicitly.
        required = isinstance(default, date)
        command.add_argument(
            f"--{parameter.replace('_', '-')}",
            type=_CONVERTERS[type_],
            nargs=nargs,
            required=required,
        )
