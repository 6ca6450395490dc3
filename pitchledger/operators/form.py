"""Team form: rolling averages over recent matches and cumulative records.

The matches are scanned more than once, so they should come from a materialized table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchledger.functions.rounding import rounded_quotient
from pitchledger.operators.baselines import FormDefaults
from pitchledger.operators.sides import team_timeline
from pitchledger.scaling.joins import salted_join
from pitchledger.scaling.windows import with_lookback_columns
from pitchledger.schema import MATCH_ORDER

# The form window is six matches. The column names say 5 because downstream consumers expect it.
FORM_MATCHES = 6
# Timeline columns averaged to compute form, in `FormDefaults` field order.
MEASURES = ("win", "goals", "goal_conced")
FORM_COLUMNS = ("win_rate_5", "avg_goalsrate_5", "avg_goals_conced_last_5")


def with_pre_match_form(
    timeline: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Add the team's form before each match, or null for its first match."""
    return _with_form(timeline, -window_size, -1).drop("next_day")


def with_post_match_form(
    timeline: DataFrame, window_size: int = FORM_MATCHES
) -> DataFrame:
    """Add the team's form after each match.

    `next_day` is the date of its next match, or null if there is none or another task processes it.
    """
    return _with_form(timeline, 1 - window_size, 0)


def with_defaults(form: DataFrame, defaults: FormDefaults) -> DataFrame:
    """Fill null form values with the defaults."""
    filled = {
        name: F.coalesce(name, F.lit(value))
        for name, value in zip(FORM_COLUMNS, defaults)
    }
    return form.withColumns(filled)


def form_over_spans(matches: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Compute unrounded pre-match rolling averages per match and side for each window size."""

    def build_averages(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_last{size}": F.avg(measure).over(window.rowsBetween(-size, -1))
            for size in window_sizes
            for name, measure in zip(("win_rate", "goals", "conceded"), MEASURES)
        }

    form = with_lookback_columns(
        team_timeline(matches), ["team"], MATCH_ORDER, max(window_sizes), build_averages
    )
    return form.drop("formated_date", *MEASURES)


def form_at_venue(matches: DataFrame, window_size: int = FORM_MATCHES) -> DataFrame:
    """Compute unrounded form per match and side over recent matches at the same venue type."""

    def build_averages(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-window_size, -1)
        names = ("win_rate", "avg_goals", "avg_conceded")
        means = {
            name: F.avg(measure).over(frame) for name, measure in zip(names, MEASURES)
        }
        return {"played": F.count("*").over(frame).cast("int"), **means}

    neutral = F.when(F.col("is_neutral") == 1, "neutral")
    timeline = team_timeline(
        matches, venue=(neutral.otherwise("home"), neutral.otherwise("away"))
    )
    form = with_lookback_columns(
        timeline, ["team", "venue"], MATCH_ORDER, window_size, build_averages
    )
    return form.drop("formated_date", *MEASURES)


def record_to_date(matches: DataFrame) -> DataFrame:
    """Compute win rates per match and side over all earlier dates and over the trailing year.

    Rows are pre-aggregated by team and day, so the number of days bounds each window partition.
    """
    day = F.unix_date("formated_date").alias("day")
    timeline = team_timeline(matches, ["row_id", day, "match_importance"])
    daily_totals = timeline.groupBy("team", "day").agg(
        F.count("*").alias("matches"),
        F.sum("win").alias("wins"),
        F.sum("match_importance").alias("weight"),
        F.sum(F.col("win") * F.col("match_importance")).alias("won_weight"),
    )
    team_window = Window.partitionBy("team").orderBy("day")

    def cumulative_sum(col_name: str, days_ago: int = 1) -> Column:
        frame = team_window.rangeBetween(Window.unboundedPreceding, -days_ago)
        return F.coalesce(F.sum(col_name).over(frame), F.lit(0))

    def trailing_year_sum(col_name: str) -> Column:
        # Two expanding frames cost O(1) per row, whereas a sliding frame is recomputed for each row.
        return cumulative_sum(col_name) - cumulative_sum(col_name, days_ago=366)

    metrics = {
        "played": cumulative_sum("matches"),
        "win_rate": F.try_divide(cumulative_sum("wins"), cumulative_sum("matches")),
        "weighted_win_rate": F.try_divide(
            cumulative_sum("won_weight"), cumulative_sum("weight")
        ),
        "played_365": trailing_year_sum("matches"),
        "win_rate_365": F.try_divide(
            trailing_year_sum("wins"), trailing_year_sum("matches")
        ),
        "rest_days": F.col("day") - F.lag("day").over(team_window),
    }
    daily_metrics = daily_totals.withColumns(metrics).select("team", "day", *metrics)
    sides = timeline.select("row_id", "side", "team", "day")
    joined = salted_join(sides, daily_metrics, ["team", "day"], spread_by=["row_id"])
    return joined.select("row_id", "side", "team", *metrics)


def _with_form(timeline: DataFrame, frame_start: int, frame_end: int) -> DataFrame:
    def build_sums(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(frame_start, frame_end)
        totals = {name: F.sum(m).over(frame) for name, m in zip(FORM_COLUMNS, MEASURES)}
        next_day = F.lead("formated_date").over(window)
        return {**totals, "_played": F.count("*").over(frame), "next_day": next_day}

    summed = with_lookback_columns(
        timeline, ["team"], MATCH_ORDER, max(-frame_start, 1), build_sums
    )
    means = {
        name: rounded_quotient(F.col(name), F.col("_played")) for name in FORM_COLUMNS
    }
    return summed.withColumns(means).drop("_played")
