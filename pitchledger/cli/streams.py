"""The `stream` commands, which incrementally update tables as files land in an input directory."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from pitchledger.cli import options
from pitchledger.operators.cleaning import played_matches
from pitchledger.operators.fixtures import Standings
from pitchledger.plans.lake import Lake
from pitchledger.plans.outcomes import saved_predictor
from pitchledger.schema import (
    DOWNLOAD_SCHEMA,
    FEED_SCHEMA,
    FORECASTS_SCHEMA,
    require_schema,
)
from pitchledger.sources.exports import read_table
from pitchledger.sources.replay import stream_file_paths, read_parquet_stream
from pitchledger.sources.tables import read_weights
from pitchledger.streaming.chain import LivePredictions
from pitchledger.streaming.fixtures import FixturePredictions, OpenFixtures
from pitchledger.streaming.ingest import CsvFileIngest, FeedQuarantine, LiveMatchTable
from pitchledger.streaming.job import ResultsJob, StreamJob
from pitchledger.streaming.monitoring import DailyFeedCounts, ForecastAccuracy
from pitchledger.streaming.records import LiveForm, LiveHeadToHead
from pitchledger.streaming.rerating import LiveFeatures, LiveRatings


def register(subparsers) -> None:
    """Register `stream` with one subcommand per job."""
    parser = subparsers.add_parser(
        "stream", help="Keep a table current as files arrive."
    )
    jobs = parser.add_subparsers(title="jobs", metavar="JOB", required=True)

    _add_job(jobs, "matches", matches, options.add_weights, _add_history_option)
    _add_job(jobs, "ratings", ratings, options.add_weights, _add_history_option)
    _add_job(jobs, "form", form, _add_history_option)
    _add_job(jobs, "head-to-head", head_to_head, _add_history_option)
    _add_job(jobs, "quarantine", quarantine)
    _add_job(jobs, "open-fixtures", open_fixtures)
    _add_job(jobs, "daily-counts", daily_counts)
    _add_job(jobs, "predictions", predictions, options.add_lake)
    _add_job(
        jobs, "chain", chain, options.add_lake, options.add_weights, _add_history_option
    )
    _add_job(jobs, "forecast-accuracy", forecast_accuracy, _add_forecasts_option)
    _add_job(jobs, "csv", csv, options.add_weights)
    _add_job(jobs, "features", features, options.add_weights)


def matches(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain the latest record for each match in the feed."""
    weights = read_weights(spark, arguments.weights)
    _run_results_stream(LiveMatchTable(spark, arguments.folder, weights), arguments)


def ratings(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain team ratings, recomputing them when late or corrected results arrive."""
    weights = read_weights(spark, arguments.weights)
    _run_results_stream(LiveRatings(spark, arguments.folder, weights), arguments)


def form(spark: SparkSession, arguments: Namespace) -> None:
    """Track each team's form over its last six matches from the feed."""
    _run_results_stream(LiveForm(spark, arguments.folder), arguments)


def head_to_head(spark: SparkSession, arguments: Namespace) -> None:
    """Track each team pair's all-time head-to-head record from the feed."""
    _run_results_stream(LiveHeadToHead(spark, arguments.folder), arguments)


def quarantine(spark: SparkSession, arguments: Namespace) -> None:
    """Quarantine feed messages that are neither results nor fixture announcements."""
    _run_feed_stream(FeedQuarantine(spark, arguments.folder), arguments)


def open_fixtures(spark: SparkSession, arguments: Namespace) -> None:
    """Track announced fixtures that have no result in the feed yet."""
    _run_feed_stream(OpenFixtures(spark, arguments.folder), arguments)


def daily_counts(spark: SparkSession, arguments: Namespace) -> None:
    """Count the feed's deliveries, results, announcements and rejected messages per day."""
    _run_feed_stream(DailyFeedCounts(spark, arguments.folder), arguments)


def predictions(spark: SparkSession, arguments: Namespace) -> None:
    """Predict the outcome for each fixture announcement using the lake's history and model."""
    lake = Lake(spark, arguments.lake)
    standings = Standings.of(read_table(spark, lake.rating_ledger))
    job = FixturePredictions(spark, arguments.folder, standings, saved_predictor(lake))
    _run_feed_stream(job, arguments)


def chain(spark: SparkSession, arguments: Namespace) -> None:
    """Predict open fixtures with the lake's model, updating predictions as results arrive."""
    weights = read_weights(spark, arguments.weights)
    predict = saved_predictor(Lake(spark, arguments.lake))
    _run_results_stream(
        LivePredictions(spark, arguments.folder, weights, predict), arguments
    )


def forecast_accuracy(spark: SparkSession, arguments: Namespace) -> None:
    """Track each external model's monthly forecast accuracy against results in the feed."""
    forecasts = read_parquet_stream(
        spark, arguments.forecasts, FORECASTS_SCHEMA, arguments.files_per_batch
    )
    _run_feed_stream(ForecastAccuracy(spark, arguments.folder), arguments, forecasts)


def csv(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest and deduplicate played matches from incoming CSV files."""
    job = CsvFileIngest(spark, arguments.folder, read_weights(spark, arguments.weights))
    _run_streaming_job(
        job,
        arguments,
        stream_file_paths(spark, arguments.input, arguments.files_per_batch),
    )


def features(spark: SparkSession, arguments: Namespace) -> None:
    """Maintain the feature table from downloaded rows, which may arrive out of order."""
    job = LiveFeatures(spark, arguments.folder, read_weights(spark, arguments.weights))
    download_stream = read_parquet_stream(
        spark, arguments.input, DOWNLOAD_SCHEMA, arguments.files_per_batch
    )
    _run_streaming_job(job, arguments, download_stream)


def _add_job(subparsers, name: str, run: options.Command, *extra_options) -> None:
    parser = options.add_command(subparsers, name, run)
    parser.add_argument(
        "--input", required=True, help="the folder in which files arrive"
    )
    parser.add_argument(
        "--folder", required=True, help="the job's checkpoint and tables"
    )
    parser.add_argument(
        "--every", help="such as '1 minute'; without it, catch up and stop"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="the most files in one micro-batch"
    )
    for add_option in extra_options:
        add_option(parser)


def _add_history_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--history", help="a typed download to start from, as a lake's records"
    )


def _add_forecasts_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--forecasts", required=True, help="the folder in which forecasts arrive"
    )


def _run_results_stream(job: ResultsJob, arguments: Namespace) -> None:
    if arguments.history:
        history_df = require_schema(
            job.spark.read.parquet(arguments.history), DOWNLOAD_SCHEMA
        )
        job.load_history(played_matches(history_df))
    _run_feed_stream(job, arguments)


def _run_feed_stream(
    job: StreamJob, arguments: Namespace, *extra_streams: DataFrame
) -> None:
    feed = read_parquet_stream(
        job.spark, arguments.input, FEED_SCHEMA, arguments.files_per_batch
    )
    _run_streaming_job(job, arguments, feed, *extra_streams)


def _run_streaming_job(
    job: StreamJob, arguments: Namespace, *streams: DataFrame
) -> None:
    job.start(*streams, every=arguments.every).awaitTermination()
    job.read().show()
