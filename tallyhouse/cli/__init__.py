"""Command-line interface with one subcommand per job."""

import argparse
from collections.abc import Sequence

from tallyhouse.cli import batch, streams
from tallyhouse.cli.command import Command
from tallyhouse.session import build_session
from tallyhouse.sources.files import sink_parquet


def build_parser(
    description: str = "Table and time-series analytics on Spark.",
    batch_commands: Sequence[Command] = batch.COMMANDS,
    streaming_commands: Sequence[Command] = streams.COMMANDS,
) -> argparse.ArgumentParser:
    """Build the parser for batch commands, which return a DataFrame, and streaming commands, which do not.

    The parsed arguments expose the selected command as ``run(spark, args)``.
    """
    parser = argparse.ArgumentParser(prog="tallyhouse", description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in batch_commands:
        subparser = command.add_to(subparsers)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the whole result here as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="N",
            help="rows to print (default: 20)",
        )
    for command in streaming_commands:
        command.add_to(subparsers)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the selected command and show the first rows of its result, if any."""
    args = (parser or build_parser()).parse_args(argv)
    result_df = args.run(build_session(f"tallyhouse {args.command}"), args)
    if result_df is not None:
        output_df = sink_parquet(result_df, args.save) if args.save else result_df
        output_df.show(args.show, truncate=False)
