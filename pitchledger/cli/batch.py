"""Batch pipeline commands: build, train, evaluate, predict, and an end-to-end run."""

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import SparkSession

from pitchledger.cli import options
from pitchledger.models.splits import TEST_PERIOD, TRAINING_PERIOD, Period
from pitchledger.operators.merge import merge_by_outcome, merge_corrections
from pitchledger.plans import outcomes
from pitchledger.plans.end_to_end import STAGES, run_all_stages
from pitchledger.plans.feature_build import (
    BuildOptions,
    Ingest,
    build_from_csv,
    build_from_download,
    ingest_files,
)
from pitchledger.plans.lake import Lake
from pitchledger.schema import ALIASES_SCHEMA
from pitchledger.sources import files
from pitchledger.sources.csv_files import CsvFiles
from pitchledger.sources.tables import read_lookup_table, read_weights

MERGE_RULES = {"by-outcome": merge_by_outcome, "corrections": merge_corrections}
_CSV_HELP = "a CSV file of results, or a folder of them"


def register(subparsers) -> None:
    """Register the batch subcommands."""
    parser = options.add_command(subparsers, "build", build)
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help=_CSV_HELP)
    source.add_argument(
        "--parquet", help="a typed download: row_id and the nine match columns"
    )
    options.add_lake(parser)
    _add_build_options(parser)

    parser = options.add_command(subparsers, "train", train)
    options.add_lake(parser)
    options.add_period_options(parser, TRAINING_PERIOD.start, TRAINING_PERIOD.end)
    options.add_boosting_options(parser)

    parser = options.add_command(subparsers, "evaluate", evaluate)
    options.add_lake(parser)
    options.add_period_options(parser, None, date.today())

    options.add_lake(options.add_command(subparsers, "predict", predict))

    parser = options.add_command(subparsers, "run", run)
    parser.add_argument("--csv", required=True, help=_CSV_HELP)
    options.add_lake(parser)
    _add_build_options(parser)
    options.add_period_options(parser, TRAINING_PERIOD.start, TEST_PERIOD.end)
    options.add_date_option(
        parser, "--test-from", "the first day not to train on", TEST_PERIOD.start
    )
    parser.add_argument(
        "--stop-after", choices=STAGES, default=STAGES[-1], help="the last stage"
    )
    options.add_boosting_options(parser)


def build(spark: SparkSession, arguments: Namespace) -> None:
    """Merge a download into the match table and rebuild features, training CSV and ratings."""
    lake = Lake(spark, arguments.lake)
    weights = read_weights(spark, arguments.weights)
    build_options = _build_options_from_args(spark, arguments)
    if arguments.csv:
        build_from_csv(lake, _ingest_from_args(arguments), weights, build_options)
    else:
        build_from_download(
            lake, spark.read.parquet(arguments.parquet), weights, build_options
        )
    print(f"{lake.read_featured().count()} featured matches in {lake.featured}")


def train(spark: SparkSession, arguments: Namespace) -> None:
    """Train the outcome model on a date range of the feature table and save it."""
    lake = Lake(spark, arguments.lake)
    period = options.period_from_args(arguments)
    if not outcomes.train(
        lake, period.start, period.end, options.boosting_from_args(arguments)
    ):
        raise ValueError(f"there are no matches from {period.start} to {period.end}")
    print(f"model saved in {lake.model}")


def evaluate(spark: SparkSession, arguments: Namespace) -> None:
    """Evaluate the saved model on a date range, excluding draws, and write the reports."""
    outcomes.evaluate(
        Lake(spark, arguments.lake), arguments.start_date, arguments.end_date
    ).show()


def predict(spark: SparkSession, arguments: Namespace) -> None:
    """Predict every unplayed fixture with the saved model."""
    lake = Lake(spark, arguments.lake)
    print(
        f"{outcomes.predict_fixtures(lake).count()} predictions in {lake.predictions}"
    )


def run(spark: SparkSession, arguments: Namespace) -> None:
    """Build, train, evaluate and predict, skipping completed stages if inputs are unchanged."""
    train_period, test_period = options.period_from_args(arguments).cut_before(
        arguments.test_from
    )
    completed_stages = run_all_stages(
        Lake(spark, arguments.lake),
        _run_name(spark, arguments, train_period, test_period),
        _ingest_from_args(arguments),
        read_weights(spark, arguments.weights),
        train_period,
        test_period,
        options.boosting_from_args(arguments),
        _build_options_from_args(spark, arguments),
        arguments.stop_after,
    )
    print(
        f"finished: {', '.join(completed_stages)}"
        if completed_stages
        else "nothing left to do"
    )


def _add_build_options(parser: ArgumentParser) -> None:
    options.add_weights(parser)
    parser.add_argument(
        "--skip-bad-files",
        action="store_true",
        help="quarantine a CSV file with a bad header instead of refusing the download",
    )
    parser.add_argument(
        "--aliases",
        help="alias_id, former_name and new_name; builds the features under normalized names",
    )
    parser.add_argument(
        "--merge",
        choices=MERGE_RULES,
        default="by-outcome",
        help="whether a corrected outcome adds a row (the default) or replaces the old one",
    )
    parser.add_argument(
        "--rating-sweeps",
        type=int,
        help="accept close ratings for very large pools after this many sweeps (default: exact)",
    )


def _ingest_from_args(arguments: Namespace) -> Ingest:
    path = arguments.csv
    skip_bad_files = arguments.skip_bad_files
    return lambda lake: ingest_files(
        lake, CsvFiles.read(lake.spark, path), skip_bad_files
    )


def _build_options_from_args(spark: SparkSession, arguments: Namespace) -> BuildOptions:
    aliases = (
        read_lookup_table(spark, arguments.aliases, ALIASES_SCHEMA)
        if arguments.aliases
        else None
    )
    return BuildOptions(MERGE_RULES[arguments.merge], aliases, arguments.rating_sweeps)


def _run_name(spark: SparkSession, arguments: Namespace, *periods: Period) -> str:
    """Return a fingerprint of the input files and options that affect the outputs."""
    input_paths = filter(None, (arguments.csv, arguments.weights, arguments.aliases))
    settings = (
        arguments.merge,
        arguments.rating_sweeps,
        options.boosting_from_args(arguments),
    )
    return files.fingerprint(spark, input_paths, periods, settings)
