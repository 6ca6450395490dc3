"""Judging the forecasts that outside models published against what really happened."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.elo import favourite_outcome
from pitchledger.functions.records import to_utc_date
from pitchledger.functions.rounding import round_half_even
from pitchledger.models.metrics import brier_score, decisive, log_loss
from pitchledger.scaling.windows import latest_per_key
from pitchledger.schema import OUTCOMES, PROBABILITY_COLUMN_BY_OUTCOME, TEAM_COLUMNS

FORECAST_KEY = ("model_name", "match_date", *TEAM_COLUMNS)
ISSUING_ORDER = ("issued_at", "forecast_id")
# Published probabilities are rounded, so their sum may miss 1 by this much.
_SUM_TOLERANCE = 0.0105


def valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Forecasts of a known outcome, issued before the match day began in UTC. Works on streams."""
    in_time = to_utc_date("issued_at") < F.col("match_date")
    return forecasts.dropna(subset=TEAM_COLUMNS).filter(
        F.col("predicted").isin(*OUTCOMES) & in_time
    )


def settle(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair every match with each model's last valid forecast; adds `actual` and `correct`.

    Forecasts cover a short stretch of the history, so the matches are first cut to its days, a
    filter that reaches their scan. Both sides are then shuffled afresh on the join key, which lets
    adaptive execution split a hot match on either.
    """
    valid = valid_forecasts(forecasts).filter(F.year("match_date").between(1, 9999))
    days = valid.agg(
        F.min("match_date").cast("string"), F.max("match_date").cast("string")
    ).first()
    played = matches.filter(F.col("date").between(*days)).withColumns(
        {"match_date": F.col("formated_date"), "actual": F.col("match_result")}
    )
    last = latest_per_key(valid, FORECAST_KEY, ISSUING_ORDER)
    settled = played.join(last, ["match_date", *TEAM_COLUMNS])
    return settled.withColumn("correct", F.col("predicted") == F.col("actual"))


def accuracy_by_segment(settled: DataFrame) -> DataFrame:
    """Each model's accuracy on decisive matches: overall, by venue and by importance."""
    segments = F.array(
        F.lit("all"),
        F.when(F.col("is_neutral") == 1, "neutral").otherwise("home_ground"),
        F.concat(F.lit("importance_"), F.col("match_importance").cast("string")),
    )
    counts = (
        decisive(settled)
        .withColumn("segment", F.explode(segments))
        .groupBy("model_name", "segment")
        .agg(
            F.count("*").alias("match_count"),
            F.count_if("correct").alias("correct_count"),
        )
    )
    share = F.col("correct_count") / F.col("match_count")
    return counts.withColumn("accuracy_pct", round_half_even(share * 100))


def probability_scores(settled: DataFrame) -> DataFrame:
    """Each model's log loss and Brier score over its forecasts with usable probabilities."""
    usable = _has_usable_probabilities()
    return settled.groupBy("model_name").agg(
        F.count_if(usable).alias("scored_count"),
        F.count_if(~usable).alias("skipped_count"),
        F.avg(F.when(usable, log_loss())).alias("log_loss"),
        F.avg(F.when(usable, brier_score())).alias("brier_score"),
    )


def calibration(settled: DataFrame, bands: int = 10) -> DataFrame:
    """Per model, outcome and band of probability: what was stated and how often it happened."""
    statements = [
        F.struct(F.lit(code).alias("outcome"), F.col(name).alias("probability"))
        for code, name in PROBABILITY_COLUMN_BY_OUTCOME.items()
    ]
    band = F.least(F.floor(F.col("probability") * bands), F.lit(bands - 1)).cast("int")
    return (
        settled.filter(_has_usable_probabilities())
        .select("model_name", "actual", F.inline(F.array(*statements)))
        .groupBy("model_name", "outcome", band.alias("band"))
        .agg(
            F.count("*").alias("forecast_count"),
            F.avg("probability").alias("mean_probability"),
            F.avg((F.col("actual") == F.col("outcome")).cast("int")).alias(
                "observed_rate"
            ),
        )
    )


def compare_with_favourite(settled: DataFrame) -> DataFrame:
    """Each model beside the plain rating favourite, on its decisive matches with an `elo_diff`."""
    model = F.col("correct")
    rating = favourite_outcome() == F.col("actual")
    counts = (
        decisive(settled)
        .groupBy("model_name")
        .agg(
            F.count("*").alias("match_count"),
            F.count_if(model & rating).alias("both_right"),
            F.count_if(model & ~rating).alias("model_only"),
            F.count_if(~model & rating).alias("elo_only"),
            F.count_if(~model & ~rating).alias("both_wrong"),
        )
    )
    gain = (F.col("model_only") - F.col("elo_only")) / F.col("match_count")
    return counts.withColumn("accuracy_gain", gain)


def _has_usable_probabilities() -> Column:
    """All three are numbers from 0 to 1 and add up to 1. NaN counts as above every number."""
    stated = [F.col(name) for name in PROBABILITY_COLUMN_BY_OUTCOME.values()]
    in_range = (F.least(*stated) >= 0) & (F.greatest(*stated) <= 1)
    return F.coalesce(
        in_range & (F.abs(sum(stated) - 1) <= _SUM_TOLERANCE), F.lit(False)
    )
