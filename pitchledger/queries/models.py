"""Queries that split the feature table and train, evaluate and apply outcome models.

`train_outcome_model` always fits and saves the model. Inference queries load the model cached by
this Spark application for the same input files and settings, and train it first on a cache miss.
Their features are always rebuilt from the input tables.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.models import inspection, selection, splits
from pitchledger.models.boosting import DEFAULT_BOOSTING, Boosting
from pitchledger.models.splits import TEST_PERIOD, TRAINING_PERIOD
from pitchledger.operators.cleaning import unplayed_fixtures
from pitchledger.plans import experiments, outcomes
from pitchledger.plans.end_to_end import run_all_stages
from pitchledger.plans.feature_build import ingest_lines
from pitchledger.plans.lake import Lake
from pitchledger.queries.inputs import Inputs
from pitchledger.ratings.elo import LEDGER_COLUMNS, rating_ledger
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.scratch import get_application_folder, unique_name
from pitchledger.schema import PREDICTION_COLUMNS
from pitchledger.sources import exports, files

# For the queries that fit many models.
QUICK_BOOSTING = Boosting(rounds=20)
WIN_LOSS_BOOSTING = Boosting(rounds=40, max_depth=3)
FIRST_VALIDATION_DAY = date(2023, 1, 1)
BACKTEST_YEARS = (2023, 2024, 2025, 2026)


def temporal_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the stored feature table into a training set (through 2024) and a later test set."""
    features_df = _build_featured_lake(Inputs(spark, sf_dir)).read_featured()
    return splits.split_by_date(features_df, TRAINING_PERIOD, TEST_PERIOD)


def random_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random 75/25 train/test split of the matches."""
    matches = (
        Inputs(spark, sf_dir).played().select("row_id", "formated_date", "match_result")
    )
    return splits.split_at_random(matches)


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute balanced class weights for the three outcomes in the training set."""
    matches = Inputs(spark, sf_dir).played()
    return splits.balanced_weights(matches.filter(TRAINING_PERIOD.holds_record()))


def train_outcome_model(
    spark: SparkSession, sf_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Train and save the three-class model, then reload it and score the training set."""
    lake = _train_into_new_lake(Inputs(spark, sf_dir), settings)
    weight = splits.weight_column(
        exports.read_table(spark, lake.class_weights).collect()
    )
    scored = outcomes.saved_predictor(lake)(lake.read_featured(TRAINING_PERIOD))
    return scored.select(
        "row_id", "match_result", weight.alias("sample_weight"), *PREDICTION_COLUMNS
    )


def score_test_matches(
    spark: SparkSession, sf_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Score the 2025 and 2026 matches with the saved model, excluding draws."""
    lake = get_trained_lake(Inputs(spark, sf_dir), settings, with_features=True)
    return outcomes.score_matches(lake, TEST_PERIOD.start, TEST_PERIOD.end)


def evaluate_outcome_model(
    spark: SparkSession, sf_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute the saved model's test-set confusion counts, precision, recall, F1 and accuracy."""
    lake = get_trained_lake(Inputs(spark, sf_dir), settings, with_features=True)
    return outcomes.evaluate(lake, TEST_PERIOD.start, TEST_PERIOD.end).drop(
        "class_name"
    )


def predict_upcoming_fixtures(
    spark: SparkSession, sf_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Predict every unplayed fixture with the saved model."""
    inputs = Inputs(spark, sf_dir)
    lake = get_trained_lake(inputs, settings)
    run_in_parallel(
        spark,
        lambda: exports.write_table(
            rating_ledger(inputs.stored(*LEDGER_COLUMNS)), lake.rating_ledger
        ),
        lambda: exports.write_table(
            unplayed_fixtures(inputs.read("raw_matches")), lake.fixtures
        ),
    )
    return outcomes.predict_fixtures(lake)


def results_to_predictions(
    spark: SparkSession, sf_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Run the pipeline from CSV to fixture predictions, stopping after training and resuming."""
    inputs = Inputs(spark, sf_dir)
    lake = Lake.temporary(spark)
    ingest = partial(ingest_lines, lines=inputs.read("result_lines"))
    run_pipeline = partial(
        run_all_stages, lake, "first", ingest, inputs.weights(), settings=settings
    )
    run_pipeline(stop_after="training")
    run_pipeline()

    def sum_column(path: str, column: str) -> int:
        return exports.read_table(spark, path).agg(F.sum(column)).first()[0] or 0

    return exports.read_table(spark, lake.predictions).withColumns(
        {
            "train_count": F.lit(sum_column(lake.class_weights, "match_count")).cast(
                "bigint"
            ),
            "test_count": F.lit(sum_column(lake.class_report, "support")).cast(
                "bigint"
            ),
        }
    )


def win_loss_model(
    spark: SparkSession, sf_dir: str, settings: Boosting = WIN_LOSS_BOOSTING
) -> DataFrame:
    """Train and save a binary home/away win classifier and return its test-set predictions."""
    lake = _build_featured_lake(Inputs(spark, sf_dir))
    return experiments.train_win_loss(lake, TRAINING_PERIOD, TEST_PERIOD, settings)


def cross_validate_model(
    spark: SparkSession, sf_dir: str, settings: Boosting = QUICK_BOOSTING
) -> DataFrame:
    """Return out-of-fold predictions for the training set and write a per-fold report."""
    lake = _build_featured_lake(Inputs(spark, sf_dir))
    return experiments.cross_validate(lake, TRAINING_PERIOD, settings)


def tune_outcome_model(
    spark: SparkSession, sf_dir: str, grid: selection.Grid = selection.DEFAULT_GRID
) -> DataFrame:
    """Grid-search tree depth and boosting rounds, validating on 2023-2024; save the best model."""
    lake = _build_featured_lake(Inputs(spark, sf_dir))
    return experiments.tune(lake, TRAINING_PERIOD, FIRST_VALIDATION_DAY, grid)


def walk_forward_backtest(
    spark: SparkSession, sf_dir: str, settings: Boosting = QUICK_BOOSTING
) -> DataFrame:
    """Retrain for each year in 2023-2026 and compare correct predictions with the Elo baseline."""
    return experiments.backtest(
        _build_featured_lake(Inputs(spark, sf_dir)), BACKTEST_YEARS, settings
    )


def feature_importance(
    spark: SparkSession, sf_dir: str, settings: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Compute the saved model's feature importance, from its tree splits and on the test set."""
    lake = get_trained_lake(Inputs(spark, sf_dir), settings, with_features=True)
    return experiments.explain_model(lake, TEST_PERIOD)


def feature_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature by outcome."""
    return inspection.quantiles_by_outcome(Inputs(spark, sf_dir).model_table())


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test periods."""
    lake = _build_featured_lake(Inputs(spark, sf_dir))
    return inspection.drift(
        lake.read_featured(TRAINING_PERIOD), lake.read_featured(TEST_PERIOD)
    )


def get_trained_lake(
    inputs: Inputs, settings: Boosting, with_features: bool = False
) -> Lake:
    """Return a lake with a cached or newly trained model and, if requested, the feature table."""
    spark = inputs.spark
    cache_dir = _model_cache_path(inputs, settings)
    candidate_paths = (
        f"{cache_dir}/{name}" for name in files.list_names(spark, cache_dir)
    )
    model_path = next(
        (path for path in candidate_paths if exports.is_complete(spark, path)), None
    )
    if model_path is None:
        return _train_into_new_lake(inputs, settings)
    return (
        _build_featured_lake(inputs, model_path)
        if with_features
        else Lake.temporary(spark, model_path)
    )


def _train_into_new_lake(inputs: Inputs, settings: Boosting) -> Lake:
    # Save each model to a unique directory so it is never overwritten while a query is loading it.
    lake = _build_featured_lake(
        inputs, f"{_model_cache_path(inputs, settings)}/{unique_name('model')}"
    )
    outcomes.train(lake, settings=settings)
    return lake


def _build_featured_lake(inputs: Inputs, model: str | None = None) -> Lake:
    lake = Lake.temporary(inputs.spark, model)
    exports.write_table(
        inputs.model_table().sortWithinPartitions("formated_date"), lake.featured
    )
    return lake


def _model_cache_path(inputs: Inputs, settings: Boosting) -> str:
    """Return this application's model cache directory for the given input files and settings."""
    source_paths = [inputs.path(name) for name in ("raw_matches", "tournament_weights")]
    cache_key = files.fingerprint(inputs.spark, source_paths, settings)
    return f"{get_application_folder(inputs.spark)}/models-{cache_key}"
