"""Summary statistics for the match table: data coverage and home advantage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.records import ordered_team_pair
from pitchledger.schema import AWAY_WIN, DRAW, HOME_WIN

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
_SKETCH_BITS = 14


def coverage(matches: DataFrame) -> DataFrame:
    """Count matches and estimate distinct teams, pairs and cities, per year and for `all` years.

    HyperLogLog sketches are built once per year, then merged for the total.
    """
    hashes = {
        "hosts": F.xxhash64("home_team"),
        "guests": F.xxhash64("away_team"),
        "pair_count": F.xxhash64(*ordered_team_pair()),
        "city_count": F.when(F.isnotnull("city"), F.xxhash64("city")),
    }
    year = F.date_format("formated_date", "yyyy").alias("period")
    sketches = (
        F.hll_sketch_agg(value, _SKETCH_BITS).alias(name)
        for name, value in hashes.items()
    )
    yearly = matches.groupBy(year).agg(F.count("*").alias("match_count"), *sketches)
    yearly = yearly.withColumn("team_count", F.hll_union("hosts", "guests"))

    sketch_columns = ("team_count", "pair_count", "city_count")
    overall = yearly.agg(
        F.lit("all").alias("period"),
        F.zeroifnull(F.sum("match_count")).alias("match_count"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    periods = yearly.select(*overall.columns).unionByName(overall)
    return periods.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_columns}
    )


def home_advantage(matches: DataFrame) -> DataFrame:
    """Compute outcome rates and mean goals by decade, venue type and importance."""
    year = F.year("formated_date")
    result = F.col("match_result")
    rates = {"home_win_rate": HOME_WIN, "draw_rate": DRAW, "away_win_rate": AWAY_WIN}
    decade = (year - year % 10).alias("decade")
    return matches.groupBy(decade, "is_neutral", "match_importance").agg(
        F.count("*").alias("match_count"),
        *(
            (F.count_if(result == code) / F.count("*")).alias(name)
            for name, code in rates.items()
        ),
        F.avg("home_score").alias("avg_home_goals"),
        F.avg("away_score").alias("avg_away_goals"),
    )
