"""Compute features, ratings and outcome predictions from match results with Spark."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pitchledger.cli import batch, reports, streams
from pitchledger.session import create_session
from pitchledger.sources.exports import MissingOutputError


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets a `run(spark, arguments)` handler."""
    parser = argparse.ArgumentParser(prog="pitchledger", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (batch, reports, streams):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pitchledger").setLevel(logging.INFO)
    spark = create_session(arguments.master, dict(arguments.conf))
    try:
        arguments.run(spark, arguments)
    except (MissingOutputError, ValueError) as error:
        print(f"pitchledger: {error}", file=sys.stderr)
        return 1
    return 0


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value
