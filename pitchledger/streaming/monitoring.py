"""Streaming metrics for the feed and for the accuracy of external forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.functions.records import (
    is_fixture,
    is_result,
    parse_match_date,
    to_utc_date,
)
from pitchledger.models.metrics import decisive
from pitchledger.operators.cleaning import reported_results
from pitchledger.operators.forecasts import FORECAST_KEY, ISSUING_ORDER, valid_forecasts
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import latest_per_key
from pitchledger.schema import MESSAGE_ORDER, TEAM_COLUMNS
from pitchledger.streaming.job import (
    StreamJob,
    upsert_aggregates,
    filter_by_batch_keys,
    filter_new_rows,
)

_MESSAGE_COUNT_COLUMNS = (
    "result_count",
    "announcement_count",
    "rejected_count",
    "late_result_count",
)
_MATCH_KEY_SCHEMA = {"match_date": "date", **dict.fromkeys(TEAM_COLUMNS, "string")}


class DailyFeedCounts(StreamJob):
    """Count deliveries, and distinct messages by type, per UTC send date.

    A result is late if it is sent more than `late_after_days` after its match.
    """

    def __init__(self, spark: SparkSession, folder: str, late_after_days: int = 2):
        super().__init__(spark, folder)
        self.late_after_days = late_after_days
        count_schema = dict.fromkeys(
            ["delivery_count", "message_count", *_MESSAGE_COUNT_COLUMNS], "bigint"
        )
        self.days = self.table(
            "days", {"sent_day": "date", **count_schema}, ["sent_day"]
        )
        self.seen = self.table("seen", {"message_id": "bigint"})

    def prepare(self, feed: DataFrame) -> DataFrame:
        sent_day = to_utc_date("sent_at")
        result_flag = is_result()
        fixture_flag = is_fixture()
        late_flag = result_flag & (
            F.datediff(sent_day, parse_match_date()) > self.late_after_days
        )
        flags = zip(
            _MESSAGE_COUNT_COLUMNS,
            (result_flag, fixture_flag, ~(result_flag | fixture_flag), late_flag),
        )
        count_columns = (flag.cast("bigint").alias(name) for name, flag in flags)
        return feed.select("message_id", sent_day.alias("sent_day"), *count_columns)

    def apply(self, batch: DataFrame, label: str) -> None:
        new_messages = materialize(
            filter_new_rows(
                batch.distinct(), self.seen.read_before(label), "message_id"
            )
        )
        delivery_counts = batch.select("sent_day", F.lit(1).alias("delivery_count"))
        message_counts = new_messages.withColumn("message_count", F.lit(1))
        deltas = delivery_counts.unionByName(
            message_counts, allowMissingColumns=True
        ).fillna(0)
        run_in_parallel(
            self.spark,
            lambda: upsert_aggregates(self.days, deltas, label),
            lambda: self.seen.add(new_messages, label),
        )

    def read(self) -> DataFrame:
        return self.days.read()


class ForecastAccuracy(StreamJob):
    """Track each model's monthly accuracy on decisive matches from forecast and result streams.

    A stream-stream join cannot retract a joined row when a forecast is revised or a result is
    corrected. Instead, the job stores the latest of each and, for every match affected by a batch,
    subtracts the previous counts and adds the new ones.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month_key_schema = {"model_name": "string", "match_month": "date"}
        count_schema = {"match_count": "bigint", "correct_count": "bigint"}
        forecast_schema = {
            "model_name": "string",
            **_MATCH_KEY_SCHEMA,
            "predicted": "int",
        }
        self.forecasts = self.table("forecasts", forecast_schema, FORECAST_KEY)
        self.results = self.table(
            "results", {**_MATCH_KEY_SCHEMA, "actual": "int"}, _MATCH_KEY_SCHEMA
        )
        self.months = self.table(
            "months", {**month_key_schema, **count_schema}, month_key_schema
        )

    def prepare(self, feed: DataFrame, forecasts: DataFrame) -> DataFrame:
        """Union both streams and keep the latest row per key. Results have a null model name."""
        predictions = valid_forecasts(forecasts).select(
            *FORECAST_KEY, *ISSUING_ORDER, "predicted"
        )
        actuals = reported_results(feed).select(
            F.lit(None), "formated_date", *TEAM_COLUMNS, *MESSAGE_ORDER, "match_result"
        )
        outcomes = predictions.union(actuals).toDF(
            *FORECAST_KEY, "made_at", "number", "outcome"
        )
        return latest_per_key(outcomes, FORECAST_KEY, ["made_at", "number"])

    def apply(self, batch: DataFrame, label: str) -> None:
        predictions = batch.filter(F.isnotnull("model_name")).withColumnRenamed(
            "outcome", "predicted"
        )
        actuals = batch.filter(F.isnull("model_name")).withColumnRenamed(
            "outcome", "actual"
        )
        affected_keys, *_ = run_in_parallel(
            self.spark,
            lambda: materialize(batch.select(*_MATCH_KEY_SCHEMA).distinct()),
            lambda: self.forecasts.add(predictions, label),
            lambda: self.results.add(actuals, label),
        )

        def compute_deltas(
            forecasts: DataFrame, results: DataFrame, sign: int
        ) -> DataFrame:
            results = decisive(
                filter_by_batch_keys(results, affected_keys, _MATCH_KEY_SCHEMA)
            )
            return (
                filter_by_batch_keys(forecasts, affected_keys, _MATCH_KEY_SCHEMA)
                .join(results, list(_MATCH_KEY_SCHEMA))
                .select(
                    "model_name",
                    F.trunc("match_date", "month").alias("match_month"),
                    F.lit(sign).alias("match_count"),
                    ((F.col("predicted") == F.col("actual")).cast("int") * sign).alias(
                        "correct_count"
                    ),
                )
            )

        retractions = compute_deltas(
            self.forecasts.read_before(label), self.results.read_before(label), -1
        )
        additions = compute_deltas(self.forecasts.read(), self.results.read(), 1)
        upsert_aggregates(self.months, retractions.unionByName(additions), label)

    def read(self) -> DataFrame:
        monthly_counts = self.months.read().filter(F.col("match_count") > 0)
        return monthly_counts.withColumn(
            "accuracy", F.col("correct_count") / F.col("match_count")
        )
