"""Data lake layout for batch job outputs."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from pitchledger.models.splits import Period
from pitchledger.operators.merge import MERGED_SCHEMA
from pitchledger.scaling.scratch import new_scratch_path
from pitchledger.sources.exports import read_table
from pitchledger.sources.versioned import VersionedTable

# Partition column of the feature table written by a build.
YEAR_COLUMN = "match_year"


class Lake:
    """Dataset paths under one root directory, on any file system shared by the cluster.

    `model` overrides the model path, so that several lakes can share one model.
    """

    def __init__(self, spark: SparkSession, root: str, model: str | None = None):
        self.spark = spark
        self.root = root

        self.records = f"{root}/records"
        self.quarantined_lines = f"{root}/quarantine/lines"
        self.quarantined_text = f"{root}/quarantine/text"
        self.quarantined_rows = f"{root}/quarantine/rows"
        self.match_table = VersionedTable(spark, f"{root}/matches", MERGED_SCHEMA)
        self.fixtures = f"{root}/fixtures"

        self.featured = f"{root}/featured"
        self.training_csv = f"{root}/training_csv"
        self.rating_ledger = f"{root}/rating_ledger"
        self.rating_snapshot = f"{root}/rating_snapshot"

        self.model = model or f"{root}/model"
        self.class_weights = f"{root}/class_weights"
        self.scored_matches = f"{root}/evaluation/scored_matches"
        self.confusion_matrix = f"{root}/evaluation/confusion_matrix"
        self.class_report = f"{root}/evaluation/class_report"
        self.predictions = f"{root}/predictions"
        self.stage_log = f"{root}/_stages"

        self.held_out_predictions = f"{root}/experiments/cross_validation/predictions"
        self.fold_report = f"{root}/experiments/cross_validation/folds"
        self.tuning_report = f"{root}/experiments/tuning/report"
        self.tuned_settings = f"{root}/experiments/tuning/settings"
        self.tuned_model = f"{root}/experiments/tuning/model"
        self.backtest_report = f"{root}/experiments/backtest"
        self.win_loss_model = f"{root}/experiments/win_loss_model"
        self.importance_report = f"{root}/experiments/feature_importance"

    @classmethod
    def temporary(cls, spark: SparkSession, model: str | None = None) -> Self:
        """Create an empty lake scoped to the lifetime of the Spark application."""
        return cls(spark, new_scratch_path(spark, "lake"), model)

    def read_featured(self, period: Period | None = None) -> DataFrame:
        """Read the feature table, optionally filtered to the matches in `period`."""
        features = read_table(self.spark, self.featured)
        if period and YEAR_COLUMN in features.columns:
            features = features.filter(
                features[YEAR_COLUMN].between(period.start.year, period.end.year)
            )
        return (features.filter(period.holds_match()) if period else features).drop(
            YEAR_COLUMN
        )
