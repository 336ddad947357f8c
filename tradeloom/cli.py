"""Command-line interface. Each job is a subcommand whose options are derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from tradeloom.catalog import all_jobs
from tradeloom.errors import CheckFailed, InputError
from tradeloom.execution import scratch_scope
from tradeloom.plans.landing import land_arrivals, land_inputs
from tradeloom.session import build_session
from tradeloom.sinks.outputs import unused_folders

log = logging.getLogger(__name__)

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2

_ARGUMENT_CONVERTERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}
# Scheduled runs must set their paths and reference time explicitly; the function defaults are for ad hoc runs.
_REQUIRED_PARAMETERS = ("inputs", "output", "as_of", "now")


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run one command and return the exit code."""
    options = vars((parser or build_parser()).parse_args(argv))
    command = options.pop("command")
    result_path = options.pop("result_to", None)
    show_rows = options.pop("show", 0)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradeloom").setLevel(logging.INFO)
    try:
        with scratch_scope():
            result = command(
                spark or build_session(f"tradeloom {command.__name__}"), **options
            )
            if result_path:
                result.write.parquet(result_path)
            if show_rows:
                result.show(show_rows, truncate=40)
    except CheckFailed as failure:
        log.error("%s", failure)
        return EXIT_CHECK_FAILED
    except InputError as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT
    return 0


def build_parser() -> argparse.ArgumentParser:
    tools = (land_inputs, land_arrivals, unused_folders)
    return build_command_parser(
        "tradeloom", "Sales reporting jobs on Spark.", all_jobs().values(), tools
    )


def build_command_parser(
    program: str,
    description: str,
    jobs: Iterable[Callable],
    tools: Iterable[Callable] = (),
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Unlike ``tools``, ``jobs`` return DataFrames to show or save."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for function in tools:
        _add_command(subparsers, function)
    for function in jobs:
        subparser = _add_command(subparsers, function)
        has_output = "output" in inspect.signature(function).parameters
        subparser.add_argument(
            "--result-to",
            metavar="FOLDER",
            help="also write the result rows to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            default=0 if has_output else 20,
            help="print this many result rows",
        )
    return parser


def _add_command(subparsers, function: Callable) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    subparser = subparsers.add_parser(
        function.__name__,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(command=function)
    type_hints = typing.get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            **_argument_options(name, type_hints[name], parameter.default),
        )
    return subparser


def _argument_options(name: str, type_hint: object, default: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a parameter, based on its name, type hint and default."""
    if type_hint is bool:
        default = default or name == "strict"
        return {
            "action": argparse.BooleanOptionalAction,
            "default": default,
            "help": "default: %(default)s",
        }
    value_type = next(iter(typing.get_args(type_hint)), type_hint)
    kwargs = {"type": _ARGUMENT_CONVERTERS.get(value_type, str)}
    if typing.get_origin(type_hint) is Sequence:
        kwargs["nargs"] = "*"
    if name in _REQUIRED_PARAMETERS:
        return {**kwargs, "required": True}
    return {**kwargs, "default": default, "help": "default: %(default)s"}
