"""Impute missing cities, countries and neutral flags from other matches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.joins import lookup_join
from pitchledger.scaling.scratch import materialize

VENUE_COLUMNS = ("city", "country", "neutral")


def fill_venues(matches: DataFrame) -> DataFrame:
    """Impute null venue columns of stored matches, counting the imputed values in `filled_count`.

    A missing country defaults to the most frequent one for the city, and vice versa; ties go to the
    name that sorts first. A missing neutral flag is set to whether the country differs from the
    home team.
    """
    non_null_count = sum(F.isnotnull(name).cast("int") for name in VENUE_COLUMNS)
    df = matches.withColumn("known_before", non_null_count)
    venue_counts = (
        matches.dropna(subset=["city", "country"]).groupBy("city", "country").count()
    )
    venue_counts = materialize(venue_counts)

    # Only the few rows missing exactly one of city and country need a join.
    filled = df.filter(F.isnull("city") == F.isnull("country"))
    for key, target in (("city", "country"), ("country", "city")):
        mode = F.min(F.struct(-F.col("count"), target))[target].alias(target)
        to_fill = df.filter(F.isnotnull(key) & F.isnull(target)).drop(target)
        filled = filled.unionByName(
            lookup_join(to_fill, venue_counts.groupBy(key).agg(mode), [key])
        )

    neutral = F.coalesce("neutral", F.col("country") != F.col("home_team"))
    filled_count = (non_null_count - F.col("known_before")).alias("filled_count")
    return filled.withColumn("neutral", neutral).select(*matches.columns, filled_count)
