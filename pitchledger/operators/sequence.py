"""Assign chronological match ids without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.joins import lookup_join
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import totals_before_each_day, with_row_number


def with_consecutive_id(matches: DataFrame) -> DataFrame:
    """Add a gapless, 1-based `inc_id`: prior dates' match count plus the row number per date."""
    date_key = ["formated_date"]
    daily_counts = materialize(
        matches.groupBy(*date_key).agg(F.count("*").alias("_earlier"))
    )
    with_offsets = lookup_join(
        matches, totals_before_each_day(daily_counts, *date_key), date_key
    )
    numbered = with_row_number(with_offsets, date_key, ["row_id"], "_place")
    return numbered.select(
        *matches.columns, (F.col("_earlier") + F.col("_place")).alias("inc_id")
    )
