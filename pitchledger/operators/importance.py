"""Match importance, defined as the configured weight of the match's tournament.

Importance is also the Elo K-factor. The weights table has columns `entry_no`, `tournament` and
`weight`. If a tournament has multiple entries, the highest `entry_no` takes precedence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.names import fold_name
from pitchledger.scaling.joins import lookup_join
from pitchledger.scaling.scratch import materialize

DEFAULT_IMPORTANCE = 20


def with_importance(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add `match_importance` by joining on the exact `tournament` name."""
    latest_weights = weights.groupBy("tournament").agg(
        F.max_by("weight", "entry_no").alias("_weight")
    )
    importance = F.coalesce("_weight", F.lit(DEFAULT_IMPORTANCE)).alias(
        "match_importance"
    )
    return lookup_join(df, latest_weights, ["tournament"]).select(
        *df.columns, importance
    )


def weight_usage(matches: DataFrame, weights: DataFrame) -> DataFrame:
    """Report the entry count, weight and match count for each configured or played tournament."""
    entries = weights.groupBy("tournament").agg(
        F.count("*").alias("entry_count"),
        F.max_by("weight", "entry_no").alias("match_importance"),
        (F.min("weight") != F.max("weight")).alias("conflicting"),
    )
    tournament_matches = matches.filter(F.col("tournament").isNotNull())
    match_counts = tournament_matches.groupBy("tournament").agg(
        F.count("*").alias("match_count")
    )
    defaults = {
        "entry_count": 0,
        "match_importance": DEFAULT_IMPORTANCE,
        "conflicting": False,
    }
    return entries.join(match_counts, "tournament", "full").fillna(
        {**defaults, "match_count": 0}
    )


def with_listed_tournament(matches: DataFrame, weights: DataFrame) -> DataFrame:
    """Look up each tournament by normalized name, ignoring case, spacing and Unicode form.

    Adds `tournament_name` (as configured, or normalized if unmatched), `listed` and `importance`.
    """
    entries = materialize(weights.withColumn("_folded", fold_name("tournament")))
    latest_weights = entries.groupBy("_folded").agg(
        F.max_by("tournament", "entry_no").alias("_name"),
        F.max_by("weight", "entry_no").alias("_weight"),
    )
    joined = lookup_join(
        matches.withColumn("_folded", fold_name("tournament")),
        latest_weights,
        ["_folded"],
    )
    return joined.select(
        *matches.columns,
        F.coalesce("_name", "_folded").alias("tournament_name"),
        F.isnotnull("_name").alias("listed"),
        F.coalesce("_weight", F.lit(DEFAULT_IMPORTANCE)).alias("importance"),
    )
