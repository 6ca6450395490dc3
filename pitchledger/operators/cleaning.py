"""Split a raw download into played matches, unplayed fixtures and invalid rows.

Deduplication uses an aggregation, so heavily duplicated records are combined map-side before the
shuffle. Strings are preserved and compared without normalization.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions import records
from pitchledger.schema import RECORD_SCHEMA

SCORES = ("home_score", "away_score")
FIXTURE_COLUMNS = tuple(name for name in RECORD_SCHEMA if name not in SCORES)


def played_matches(raw_df: DataFrame) -> DataFrame:
    """Deduplicate played matches, keeping the lowest `row_id`, and add derived columns."""
    return with_result_columns(distinct_results(raw_df))


def distinct_results(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated played-match records with their source values unchanged."""
    return _deduplicate_keep_first(raw_df.filter(records.is_result()), RECORD_SCHEMA)


def with_result_columns(results: DataFrame) -> DataFrame:
    """Truncate scores to integers and derive the date, outcome, total goals and neutral flag."""
    home, away = (F.col(score).cast("int") for score in SCORES)
    return results.withColumns(
        {
            "home_score": home,
            "away_score": away,
            "formated_date": records.parse_match_date(),
            "match_result": records.outcome(home, away),
            "total_goals": home + away,
            "is_neutral": records.neutral_flag(),
        }
    )


def reported_results(messages: DataFrame) -> DataFrame:
    """Filter feed messages to played matches and add derived columns. Supports streaming."""
    return with_result_columns(messages.filter(records.is_result()))


def unplayed_fixtures(raw_df: DataFrame) -> DataFrame:
    """Return deduplicated fixtures (records without scores), keeping the lowest `row_id`."""
    fixtures = _deduplicate_keep_first(
        raw_df.filter(records.is_fixture()), FIXTURE_COLUMNS
    )
    return fixtures.withColumns(
        {
            "formated_date": records.parse_match_date(),
            "is_neutral": records.neutral_flag(),
        }
    )


def rejection_reason() -> Column:
    """Return a record's rejection reason, or null for a valid result or fixture."""
    home_missing, away_missing = map(records.score_missing, SCORES)
    home_valid, away_valid = map(records.score_usable, SCORES)
    return (
        F.when(~records.has_valid_date(), "bad_date")
        .when(~records.has_two_teams(), "bad_teams")
        .when(home_missing & away_missing, None)
        .when(home_missing | away_missing, "one_score")
        .when(~(home_valid & away_valid), "bad_score")
    )


def rejected_records(df: DataFrame) -> DataFrame:
    """Return full rows that are neither results nor fixtures, plus `reason`. Supports streaming."""
    return df.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def faulty_rows(raw_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the full raw rows dropped or modified to produce `matches`, each with a `reason`.

    Includes rejected records, duplicates of an earlier result (`duplicate`) and results with a
    truncated score (`fractional_score`). Truncated results also remain in `matches`.
    """
    retained_ids = matches.select("row_id", F.lit(True).alias("kept"))
    is_fractional = records.any_of(F.col(score) != F.rint(score) for score in SCORES)
    reason = F.when(F.isnull("kept"), "duplicate").when(
        is_fractional, "fractional_score"
    )
    results = raw_df.filter(records.is_result()).join(retained_ids, "row_id", "left")
    flagged = results.select(*raw_df.columns, reason.alias("reason")).dropna(
        subset="reason"
    )
    return rejected_records(raw_df).unionByName(flagged)


def _deduplicate_keep_first(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    deduplicated = df.groupBy(*columns).agg(F.min("row_id").alias("row_id"))
    return deduplicated.select("row_id", *columns)
