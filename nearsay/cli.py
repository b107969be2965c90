"""The ``nearsay`` CLI, generated from the functions in :mod:`nearsay.commands`."""

import argparse
import inspect
from collections.abc import Sequence
from types import ModuleType
from typing import get_args

from nearsay import commands
from nearsay.plans.catalog import public_functions
from nearsay.session import build_session
from nearsay.sources.sinks import BadLinesError


def build_parser(module: ModuleType = commands) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function and one option per parameter, except the session."""
    parser = argparse.ArgumentParser(
        prog=module.__package__, description=module.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in public_functions(module).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_options(parameter)
            )
    return parser


def main(argv: Sequence[str] | None = None, module: ModuleType = commands) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser(module).parse_args(argv))
    command = options.pop("command")
    try:
        command(build_session(f"nearsay {command.__name__}"), **options)
    except BadLinesError as error:
        raise SystemExit(str(error)) from error


def _argument_options(parameter: inspect.Parameter) -> dict:
    if parameter.annotation is bool:
        return {"action": "store_true"}
    value_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        return {"type": value_type, "required": True}
    return {
        "type": value_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
