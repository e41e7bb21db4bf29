"""Helpers for registering CLI subcommands and declaring their options."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

Option = tuple[str, dict]
Runner = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


@dataclass(frozen=True)
class Command:
    """A subcommand handler and its options. The handler's name and docstring supply the command name and help."""

    run: Runner
    options: tuple[Option, ...]
    epilog: str | None = None

    def add_to(self, subparsers: argparse.Action) -> argparse.ArgumentParser:
        """Create and return the subparser for this command."""
        name = self.run.__name__.replace("_", "-")
        parser = subparsers.add_parser(
            name,
            help=self.run.__doc__,
            description=self.run.__doc__,
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)
        return parser


class CommandRegistry(list[Command]):
    """A list of commands registered with the ``add`` decorator."""

    def add(
        self, *options: Option, epilog: str | None = None
    ) -> Callable[[Runner], Runner]:
        """Register the decorated function as a command with the given options and optional help epilog."""

        def register(runner: Runner) -> Runner:
            self.append(Command(runner, options, epilog))
            return runner

        return register


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Declare a CLI option; ``kwargs`` are passed to ``ArgumentParser.add_argument``."""
    if kwargs.get("default") is not None:
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, **kwargs}


def path(flag: str, help_text: str) -> Option:
    """Declare a required path option."""
    return option(flag, help_text, required=True, metavar="PATH")


def assignment(text: str) -> tuple[str, str]:
    """Parse an argument of the form ``NAME=VALUE``."""
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def name_or_position(text: str) -> str | int:
    """Parse a column selector as a position if it is all digits, otherwise as a name."""
    return int(text) if text.isdecimal() else text
