"""Validation predicates and derived columns for result and fixture source records.

Predicates never return null, so they can be negated safely.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchledger.schema import AWAY_WIN, DRAW, HOME_WIN, RECORD_SCHEMA

SCORE_LIMIT = 1e9
SECONDS_PER_DAY = 86_400
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def any_of(conditions) -> Column:
    """Return true if any condition is true, treating null as false."""
    return F.coalesce(reduce(or_, conditions), F.lit(False))


def parse_match_date() -> Column:
    """Cast the `date` string to a date. Use `has_valid_date` to validate its format."""
    return F.col("date").try_cast("date")


def has_valid_date() -> Column:
    """Check that `date` is a valid calendar date in strict yyyy-MM-dd format."""
    return parse_match_date().isNotNull() & F.col("date").rlike(_ISO_DATE_PATTERN)


def has_two_teams() -> Column:
    """Check that the home and away teams are non-null and distinct."""
    home = F.col("home_team")
    away = F.col("away_team")
    return home.isNotNull() & away.isNotNull() & (home != away)


def score_missing(name: str) -> Column:
    """Check for a missing score, which sources encode as null or NaN."""
    return F.isnull(name) | F.isnan(name)


def score_usable(name: str) -> Column:
    """Check that the score is a number small enough that summing two cannot overflow an int."""
    score = F.col(name)
    return score.isNotNull() & (score > -SCORE_LIMIT) & (score < SCORE_LIMIT)


def is_result() -> Column:
    """Check whether the record is a valid result of a played match."""
    has_valid_scores = score_usable("home_score") & score_usable("away_score")
    return has_valid_scores & has_two_teams() & has_valid_date()


def is_fixture() -> Column:
    """Check whether the record is a valid fixture with no scores yet."""
    unplayed = score_missing("home_score") & score_missing("away_score")
    return unplayed & has_two_teams() & has_valid_date()


def outcome(home_score: Column, away_score: Column) -> Column:
    """Return the outcome code for the given home and away scores."""
    return (
        F.when(home_score > away_score, HOME_WIN)
        .when(home_score < away_score, AWAY_WIN)
        .otherwise(DRAW)
    )


def neutral_flag() -> Column:
    """Return 1 for a neutral venue and 0 otherwise, including when `neutral` is null."""
    return F.coalesce(F.col("neutral").cast("int"), F.lit(0))


def ordered_team_pair() -> list[Column]:
    """Return the teams as `team_a` and `team_b` in code point order, regardless of venue."""
    return [
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
    ]


def home_is_team_a() -> Column:
    """Check whether the home team sorts first in the team pair."""
    return F.col("home_team") < F.col("away_team")


def record_digest() -> Column:
    """Return a 32-byte SHA-256 deduplication key over all nine source fields."""
    # Adding zero normalizes -0.0 to 0.0 so that equal scores hash identically.
    columns = [
        (F.col(name) + 0.0).alias(name) if dtype == "double" else name
        for name, dtype in RECORD_SCHEMA.items()
    ]
    return F.unhex(
        F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)
    )


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))
