"""The `pulseloom` CLI, with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from pulseloom.cli import batch, streams


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets a `run` handler that takes the parsed args."""
    parser = argparse.ArgumentParser(
        "pulseloom", description="Heart-rate monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.register(subparsers)
    batch.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pulseloom").setLevel(logging.INFO)
    args.run(args)
