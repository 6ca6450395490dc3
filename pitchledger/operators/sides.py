"""Reshape matches into one row per side, or into team pairs independent of home/away order."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.records import home_is_team_a, ordered_team_pair
from pitchledger.schema import MATCH_ORDER, SIDES, TEAM_COLUMNS

BothSides = Sequence[Column | str]


def explode_sides(
    matches: DataFrame, keep: Sequence[Column | str], **columns: BothSides
) -> DataFrame:
    """Explode each match into a home row and an away row in a single scan.

    Each row has the `keep` columns, `side`, and that side's value for each entry in `columns`.
    """

    def get_columns(side_index: int) -> list[Column]:
        exprs = {name: pair[side_index] for name, pair in columns.items()}
        return [
            (F.col(v) if isinstance(v, str) else v).alias(name)
            for name, v in exprs.items()
        ]

    sides = [
        F.struct(F.lit(side).alias("side"), *get_columns(i))
        for i, side in enumerate(SIDES)
    ]
    return matches.select(*keep, F.inline(F.array(*sides)))


def pivot_sides(sides: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Pivot home and away rows into one row per `row_id`.

    `names` maps each numeric column to an output name template containing `{side}`.
    """
    return sides.groupBy("row_id").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col(name))).alias(
                template.format(side=side)
            )
            for name, template in names.items()
            for side in SIDES
        )
    )


def team_timeline(
    matches: DataFrame,
    keep: Sequence[Column | str] = MATCH_ORDER,
    **extra_columns: BothSides
) -> DataFrame:
    """Return one row per match and team, with `team`, `win`, `goals` and `goal_conced`."""
    home = F.col("home_score")
    away = F.col("away_score")
    win = ((home > away).cast("int"), (away > home).cast("int"))
    return explode_sides(
        matches,
        keep,
        team=TEAM_COLUMNS,
        win=win,
        goals=(home, away),
        goal_conced=(away, home),
        **extra_columns,
    )


def with_pair_view(matches: DataFrame) -> DataFrame:
    """Add `team_a` and `team_b` with their goals, `a_goals` and `b_goals`."""
    home = F.col("home_score")
    away = F.col("away_score")
    a_at_home = home_is_team_a()
    return matches.select(
        "*",
        *ordered_team_pair(),
        F.when(a_at_home, home).otherwise(away).alias("a_goals"),
        F.when(a_at_home, away).otherwise(home).alias("b_goals"),
    )
