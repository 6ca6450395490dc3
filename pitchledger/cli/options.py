"""Shared CLI options and helpers that convert them to configuration objects."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import asdict, fields
from datetime import date

from pyspark.sql import SparkSession

from pitchledger.models.boosting import DEFAULT_BOOSTING, Boosting
from pitchledger.models.splits import Period

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, name: str, handler: Command) -> ArgumentParser:
    """Add a subcommand, using the handler's docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    return parser


def add_lake(parser: ArgumentParser) -> None:
    """Add `--lake`."""
    parser.add_argument(
        "--lake", required=True, help="the folder of the tables and the model"
    )


def add_weights(parser: ArgumentParser) -> None:
    """Add `--weights`."""
    parser.add_argument(
        "--weights",
        help="entry_no, tournament and weight as Parquet or a .csv file; without it all weigh 20",
    )


def add_date_option(
    parser: ArgumentParser, flag: str, help_text: str, default: date | None = None
) -> None:
    """Add a date option, which is required unless it has a default."""
    parser.add_argument(
        flag,
        type=date.fromisoformat,
        default=default,
        required=default is None,
        metavar="YYYY-MM-DD",
        help=f"{help_text} (default: {default})" if default else help_text,
    )


def add_period_options(parser: ArgumentParser, start: date | None, end: date) -> None:
    """Add `--start-date` and `--end-date`."""
    add_date_option(parser, "--start-date", "the first match day to use", start)
    add_date_option(parser, "--end-date", "the last match day to use", end)


def period_from_args(arguments: Namespace) -> Period:
    """Build a `Period` from the options added by `add_period_options`."""
    return Period(arguments.start_date, arguments.end_date)


def add_boosting_options(parser: ArgumentParser) -> None:
    """Add one option per gradient boosting hyperparameter."""
    group = parser.add_argument_group("how the trees are grown")
    for name, default in asdict(DEFAULT_BOOSTING).items():
        flag = "--" + name.replace("_", "-")
        group.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )


def boosting_from_args(arguments: Namespace) -> Boosting:
    """Build a `Boosting` config from the options added by `add_boosting_options`."""
    return Boosting(
        **{field.name: getattr(arguments, field.name) for field in fields(Boosting)}
    )
