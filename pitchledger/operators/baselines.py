"""Overall match totals and default form values for teams with no match history."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.rounding import round_half_even, rounded_quotient
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.windows import totals_before_each_day
from pitchledger.schema import DRAW

TOTALS_SCHEMA = {
    "match_count": "bigint",
    "decisive_count": "bigint",
    "goal_sum": "bigint",
}


class FormDefaults(NamedTuple):
    """Default form for a team's first match. All fields are None if the dataset is empty."""

    default_win_rate: float | None
    default_goals: float | None
    default_conceded: float | None


def overall_baselines(matches: DataFrame) -> DataFrame:
    """Compute one row of totals and form defaults in a single pass.

    The default win rate is the fraction of matches won by either side, and the default for goals
    scored includes both sides' goals. Only the default for goals conceded is per side.
    """
    totals = matches.agg(
        *_total_aggregates(),
        _sum_or_zero("home_score").alias("home_goal_sum"),
        _sum_or_zero("away_score").alias("away_goal_sum"),
    )
    return _with_defaults(totals)


def match_totals(matches: DataFrame) -> DataFrame:
    """Aggregate matches into one `TOTALS_SCHEMA` row. Totals are additive across partitions."""
    return matches.agg(*_total_aggregates())


def defaults_from_totals(totals: DataFrame) -> FormDefaults:
    """Derive the form defaults from any number of `match_totals` rows."""
    baselines = _with_defaults(sum_totals(totals))
    return FormDefaults(*baselines.select(*FormDefaults._fields).first())


def sum_totals(totals: DataFrame) -> DataFrame:
    """Sum any number of `match_totals` rows into a single row."""
    return totals.agg(*(_sum_or_zero(name).alias(name) for name in TOTALS_SCHEMA))


def form_defaults(matches: DataFrame) -> FormDefaults:
    """Collect the three defaults from `overall_baselines` to the driver."""
    return FormDefaults(
        *overall_baselines(matches).select(*FormDefaults._fields).first()
    )


def daily_baselines(matches: DataFrame) -> DataFrame:
    """Compute unrounded defaults per match date, using only earlier dates to avoid leakage."""
    daily_totals = materialize(
        matches.groupBy("formated_date").agg(*_total_aggregates())
    )
    avg_goals = F.try_divide("goal_sum", "match_count")
    return totals_before_each_day(daily_totals, "formated_date").select(
        "formated_date",
        F.col("match_count").alias("earlier_count"),
        F.try_divide("decisive_count", "match_count").alias("default_win_rate"),
        avg_goals.alias("default_goals"),
        (avg_goals / 2).alias("default_conceded"),
    )


def _with_defaults(totals: DataFrame) -> DataFrame:
    match_count = F.col("match_count")
    goal_sum = F.col("goal_sum")
    return totals.withColumns(
        {
            "default_win_rate": round_half_even(
                F.try_divide("decisive_count", match_count)
            ),
            "default_goals": round_half_even(F.try_divide(goal_sum, match_count)),
            "default_conceded": rounded_quotient(goal_sum, match_count * 2),
        }
    )


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("match_count"),
        F.count_if(F.col("match_result") != DRAW).alias("decisive_count"),
        _sum_or_zero("total_goals").alias("goal_sum"),
    ]


def _sum_or_zero(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name), F.lit(0))
