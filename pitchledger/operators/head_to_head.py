"""Head-to-head records for team pairs.

Keying each match by its team pair, regardless of which team was at home, lets prior meetings be
aggregated as a running total per pair. This needs one sort instead of a self-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.records import home_is_team_a, ordered_team_pair
from pitchledger.functions.rounding import rounded_quotient
from pitchledger.operators.sides import with_pair_view
from pitchledger.scaling.windows import running_sum, with_prior_day_aggregates
from pitchledger.schema import HEAD_TO_HEAD_FEATURES, PAIR_KEY, MATCH_ORDER

TALLY_COLUMNS = ("meeting_count", "a_wins", "b_wins", "goal_sum")


def meeting_tallies(matches: DataFrame, *keep: Column | str) -> DataFrame:
    """Return each match's contribution to its team pair's tallies."""
    a_goals = F.col("a_goals")
    b_goals = F.col("b_goals")
    increments = (F.lit(1), a_goals > b_goals, b_goals > a_goals, a_goals + b_goals)
    tallies = (
        value.cast("bigint").alias(name)
        for name, value in zip(TALLY_COLUMNS, increments)
    )
    return with_pair_view(matches).select(*keep, *PAIR_KEY, *tallies)


def tally_aggregates() -> list[Column]:
    """Return aggregate expressions that sum `meeting_tallies` rows."""
    return [F.sum(name).alias(name) for name in TALLY_COLUMNS]


def record_before_matches(
    matches: DataFrame, prior_tallies: DataFrame | None = None
) -> DataFrame:
    """Return the head-to-head record before each match's date, keyed by `row_id`.

    `prior_tallies` holds dated tallies for additional meetings that are not in `matches`.
    """
    return _record_before(
        meeting_tallies(matches, *MATCH_ORDER, _a_at_home()), prior_tallies
    )


def record_before_fixtures(fixtures: DataFrame, tallies: DataFrame) -> DataFrame:
    """Return the head-to-head record per fixture `row_id`, using `tallies` from earlier dates."""
    return _record_before(
        fixtures.select(*MATCH_ORDER, _a_at_home(), *ordered_team_pair()), tallies
    )


def all_time_records(matches: DataFrame) -> DataFrame:
    """Return one row per team pair with wins, goals, first and last dates, and the last winner."""
    margin = F.col("a_goals") - F.col("b_goals")
    records = (
        with_pair_view(matches)
        .groupBy(*PAIR_KEY)
        .agg(
            F.count("*").alias("meeting_count"),
            F.count_if(margin > 0).alias("a_wins"),
            F.count_if(margin == 0).alias("draws"),
            F.count_if(margin < 0).alias("b_wins"),
            F.sum("a_goals").alias("a_goals"),
            F.sum("b_goals").alias("b_goals"),
            F.min("formated_date").alias("first_date"),
            F.max("formated_date").alias("last_date"),
            F.max_by(margin, F.struct(*MATCH_ORDER)).alias("last_margin"),
        )
    )
    last_margin = F.col("last_margin")
    winner = F.when(last_margin > 0, F.col("team_a")).when(
        last_margin < 0, F.col("team_b")
    )
    return records.withColumn("last_winner", winner).drop("last_margin")


def _a_at_home() -> Column:
    return home_is_team_a().alias("a_at_home")


def _record_before(query_df: DataFrame, tallies: DataFrame | None) -> DataFrame:
    combined = (
        query_df
        if tallies is None
        else query_df.unionByName(tallies, allowMissingColumns=True)
    )
    running_totals = {f"earlier_{name}": running_sum(name) for name in TALLY_COLUMNS}
    as_of_df = with_prior_day_aggregates(
        combined, PAIR_KEY, MATCH_ORDER, running_totals
    ).dropna(subset="a_at_home")
    count, a_wins, b_wins, goals = map(F.col, running_totals)
    home_wins = F.when(F.col("a_at_home"), a_wins).otherwise(b_wins)
    return as_of_df.select(
        "row_id",
        count.alias("meeting_count"),
        rounded_quotient(home_wins, count).alias("h2h_win_ratio_home"),
        rounded_quotient(goals, count).alias("h2h_avg_goals"),
    ).fillna(0, ["meeting_count", *HEAD_TO_HEAD_FEATURES])
