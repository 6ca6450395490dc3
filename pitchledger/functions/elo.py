"""Elo rating expressions. A 400-point rating difference corresponds to odds of ten to one."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchledger.functions.rounding import round_half_even
from pitchledger.schema import AWAY_WIN, DRAW, HOME_WIN

INITIAL_RATING = 1500.0
ELO_SCALE = 400.0
# The derivative of expected score E with respect to the rating difference is SLOPE * E * (1 - E).
SLOPE = math.log(10) / ELO_SCALE

# Home and away rating columns, before and after a match.
PRE_MATCH_COLUMNS = ("home_elo", "away_elo")
POST_MATCH_COLUMNS = ("home_elo_after", "away_elo_after")


def expected_score(rating_diff: Column) -> Column:
    """Return the expected score (0 to 1) of a team rated `rating_diff` above its opponent."""
    return 1 / (1 + F.pow(F.lit(10.0), -rating_diff / ELO_SCALE))


def home_points() -> Column:
    """Return the home team's actual Elo score: 1 for a win, 0.5 for a draw, 0 for a loss."""
    result = F.col("match_result")
    return F.when(result == HOME_WIN, 1.0).when(result == DRAW, 0.5).otherwise(0.0)


def favourite_outcome() -> Column:
    """Return the outcome in which the higher-rated team wins; ties favour the home team."""
    return F.when(F.col("elo_diff") >= 0, HOME_WIN).otherwise(AWAY_WIN)


def elo_diff_features() -> dict[str, Column]:
    """Derive `elo_diff` and `expected_prob` from `home_elo` and `away_elo`."""
    rating_diff = F.col("home_elo") - F.col("away_elo")
    return {
        "elo_diff": round_half_even(rating_diff),
        "expected_prob": round_half_even(expected_score(rating_diff)),
    }
