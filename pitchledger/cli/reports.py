"""Reporting commands: model experiments and predefined queries."""

from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import SparkSession

from pitchledger.cli import options
from pitchledger.models.selection import DEFAULT_GRID, Grid
from pitchledger.models.splits import TRAINING_PERIOD
from pitchledger.plans import experiments
from pitchledger.plans.lake import Lake
from pitchledger.queries.catalog import all_queries
from pitchledger.sources.exports import read_table


def register(subparsers) -> None:
    """Register the reporting subcommands."""
    parser = options.add_command(subparsers, "cross-validate", cross_validate)
    options.add_lake(parser)
    options.add_period_options(parser, TRAINING_PERIOD.start, TRAINING_PERIOD.end)
    parser.add_argument("--folds", type=int, default=5, help="default: 5")
    options.add_boosting_options(parser)

    parser = options.add_command(subparsers, "tune", tune)
    options.add_lake(parser)
    options.add_period_options(parser, TRAINING_PERIOD.start, TRAINING_PERIOD.end)
    options.add_date_option(
        parser, "--validate-from", "the first day that is not fitted on"
    )
    parser.add_argument("--depths", type=int, nargs="+", default=DEFAULT_GRID.depths)
    parser.add_argument("--rounds", type=int, nargs="+", default=DEFAULT_GRID.rounds)

    parser = options.add_command(subparsers, "backtest", backtest)
    options.add_lake(parser)
    parser.add_argument(
        "--years", type=int, nargs="+", required=True, help="the years to test on"
    )
    options.add_boosting_options(parser)

    parser = options.add_command(subparsers, "explain", explain)
    options.add_lake(parser)
    options.add_period_options(parser, None, date.today())

    parser = options.add_command(subparsers, "query", query)
    parser.formatter_class, parser.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--tables", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it rows are shown"
    )


def cross_validate(spark: SparkSession, arguments: Namespace) -> None:
    """Run k-fold cross-validation and save the out-of-fold predictions."""
    lake = Lake(spark, arguments.lake)
    period = options.period_from_args(arguments)
    experiments.cross_validate(
        lake, period, options.boosting_from_args(arguments), arguments.folds
    )
    read_table(spark, lake.fold_report).orderBy("fold_no").show(arguments.folds)


def tune(spark: SparkSession, arguments: Namespace) -> None:
    """Tune tree depth and boosting rounds on a validation period and save the best model."""
    lake = Lake(spark, arguments.lake)
    period = options.period_from_args(arguments)
    grid = Grid(arguments.depths, arguments.rounds)
    experiments.tune(lake, period, arguments.validate_from, grid).orderBy(
        "log_loss"
    ).show()


def backtest(spark: SparkSession, arguments: Namespace) -> None:
    """Run a walk-forward backtest over the given years against the Elo favourite baseline."""
    lake = Lake(spark, arguments.lake)
    years = arguments.years
    report = experiments.backtest(lake, years, options.boosting_from_args(arguments))
    report.orderBy("test_year").show(len(years))


def explain(spark: SparkSession, arguments: Namespace) -> None:
    """Show the saved model's feature importance on held-out matches."""
    report = experiments.explain_model(
        Lake(spark, arguments.lake), options.period_from_args(arguments)
    )
    report.orderBy("place").show(truncate=False)


def query(spark: SparkSession, arguments: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    result = all_queries()[arguments.name](spark, arguments.tables)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _format_query_list() -> str:
    lines = (
        f"  {name:30}{query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    return "\n".join(["queries:", *lines])
