"""Queries that evaluate forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.models import metrics
from pitchledger.operators import forecasts
from pitchledger.operators.importance import with_importance
from pitchledger.queries.inputs import RATING_INPUT_COLUMNS, Inputs
from pitchledger.ratings.elo import HISTORY_COLUMNS, rate_matches


def settle_forecasts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each model's latest pre-match forecast to the actual result."""
    settled = _load_settled_forecasts(Inputs(spark, sf_dir))
    return settled.select(
        "model_name", "row_id", "forecast_id", "predicted", "actual", "correct"
    )


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, excluding drawn matches."""
    counts = metrics.outcome_counts(
        _load_settled_forecasts(Inputs(spark, sf_dir)), ["model_name"]
    )
    return metrics.confusion_cells(counts)


def class_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support for home wins and away wins."""
    counts = metrics.outcome_counts(
        _load_settled_forecasts(Inputs(spark, sf_dir)), ["model_name"]
    )
    scores = metrics.class_scores(counts).withColumnRenamed("actual", "label")
    metric_columns = ("precision", "recall", "f1", "support")
    return scores.select("model_name", "label", "class_name", *metric_columns)


def forecast_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's accuracy overall, by venue and by importance, excluding draws."""
    inputs = Inputs(spark, sf_dir)
    return forecasts.accuracy_by_segment(
        with_importance(_load_settled_forecasts(inputs), inputs.weights())
    )


def forecast_probability_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's log loss and Brier score."""
    return forecasts.probability_scores(_load_settled_forecasts(Inputs(spark, sf_dir)))


def forecast_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed outcome frequencies."""
    return forecasts.calibration(_load_settled_forecasts(Inputs(spark, sf_dir)))


def forecasts_against_elo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each model with a baseline that picks the higher-rated team in the same matches."""
    inputs = Inputs(spark, sf_dir)
    rated = rate_matches(
        inputs.stored(*RATING_INPUT_COLUMNS), [*HISTORY_COLUMNS, "match_result"]
    )
    rated = rated.withColumn("date", F.col("formated_date").cast("string"))
    return forecasts.compare_with_favourite(
        forecasts.settle(inputs.read("forecasts"), rated)
    )


def _load_settled_forecasts(inputs: Inputs) -> DataFrame:
    return forecasts.settle(inputs.read("forecasts"), inputs.played())
