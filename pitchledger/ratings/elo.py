"""Match-by-match Elo ratings.

Every team starts at 1500. After a match its rating changes by the match importance (K-factor)
times the difference between its actual and expected points. Ratings are rounded to two decimals.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.elo import POST_MATCH_COLUMNS, elo_diff_features, home_points
from pitchledger.operators.sides import BothSides, explode_sides
from pitchledger.ratings.legs import MatchSegments, Variant
from pitchledger.ratings.pools import with_pool_id
from pitchledger.ratings.sweeps import rate_segmented_pools
from pitchledger.scaling.limits import SEGMENT_MATCHES, task_count
from pitchledger.scaling.scratch import materialize
from pitchledger.scaling.slices import LAST_SLICE, SLICE, plan_slices
from pitchledger.schema import MATCH_ORDER, TEAM_COLUMNS

# The columns to keep when the rated matches are passed to `rating_history`.
HISTORY_COLUMNS = ("formated_date", *TEAM_COLUMNS)
# The match columns included in a `rating_ledger`.
LEDGER_COLUMNS = (
    *MATCH_ORDER,
    *TEAM_COLUMNS,
    "home_score",
    "away_score",
    "match_result",
    "total_goals",
    "match_importance",
)
SNAPSHOT_SCHEMA = {
    "team": "string",
    "elo": "double",
    "match_count": "bigint",
    "last_date": "date",
}
# Approximate ratings depend on segment boundaries, so this is not read from the session config.
APPROXIMATE_SEGMENT_MATCHES = 1_000_000


def rate_matches(
    matches: DataFrame,
    keep: Sequence[str],
    *,
    order: Sequence[str] = MATCH_ORDER,
    scope: Sequence[str] = (),
    opening: DataFrame | None = None,
    pools: DataFrame | None = None,
    variants: Sequence[Variant] = (Variant(),),
    leg_matches: int | None = None,
    most_sweeps: int | None = None,
) -> DataFrame:
    """Compute Elo ratings for materialized matches, in parallel across pools and their segments.

    Args:
        keep: the columns of `matches` to pass through to the output.
        order: the columns that sort the matches chronologically, without ties.
        scope: grouping columns; teams are rated independently within each group.
        opening: initial ratings (`scope` columns, `team` and `elo`) that override the default.
        pools: an optional precomputed `team_pools` result for these matches or a superset.
        variants: the Elo configurations to compute. A home bonus requires `is_neutral`.
        leg_matches: matches per segment. Does not affect exact ratings. Defaults to the session
            limit, or to `APPROXIMATE_SEGMENT_MATCHES` when `most_sweeps` is set.
        most_sweeps: the maximum number of correction sweeps. Ratings whose segment index (`leg`)
            exceeds this are approximate and have `exact` set to false.

    Returns:
        One row per match and `variant`: `keep`, pre-match `home_elo` and `away_elo`, `elo_diff`,
        `expected_prob` and its unrounded `expected`, `home_elo_after`, `away_elo_after`, `leg`,
        `turn` and `exact`.
    """
    if most_sweeps is not None and most_sweeps < 1:
        raise ValueError("at least one sweep is needed")
    pool_key = [*scope, "pool"]
    has_home_bonus = any(variant.home_bonus for variant in variants)
    input_df = matches.select(
        *dict.fromkeys([*keep, *scope, *order, *TEAM_COLUMNS]),
        home_points().alias("points"),
        F.col("match_importance").cast("double").alias("importance"),
        (1.0 - F.col("is_neutral") if has_home_bonus else F.lit(0.0)).alias("at_home"),
    )
    # Pool ID collisions are harmless: both pools are rated in the same task.
    input_df = with_pool_id(input_df, pools)

    spark = matches.sparkSession
    match_count = matches.count()
    num_tasks = task_count(
        spark, match_count * len(variants), fewest_rows=10_000, most_rows=1_000_000
    )
    is_approximate = most_sweeps is not None
    leg_matches = leg_matches or (
        APPROXIMATE_SEGMENT_MATCHES if is_approximate else SEGMENT_MATCHES.of(spark)
    )
    slice_plan = plan_slices(
        input_df, pool_key, order, leg_matches, match_count, may_grow=not is_approximate
    )
    if slice_plan is None:
        unsegmented_df = input_df.withColumns({"leg": F.lit(0), LAST_SLICE: F.lit(0)})
        segmented_df = None
    else:
        input_df = slice_plan.with_last_slice(
            slice_plan.assign(input_df)
        ).withColumnRenamed(SLICE, "leg")
        input_df = materialize(input_df)
        is_segmented = F.col(LAST_SLICE) > 0
        unsegmented_df = input_df.filter(~is_segmented)
        segmented_df = input_df.filter(is_segmented)

    segments = MatchSegments(unsegmented_df, pool_key, order, variants, num_tasks)
    rated = segments.play(
        _initial_ratings_per_segment(unsegmented_df, scope, opening), keep
    )
    if segmented_df is not None:
        segments = replace(segments, games=segmented_df)
        initial_guess = _initial_ratings_per_segment(segmented_df, scope, opening)
        rated = rated.unionByName(
            rate_segmented_pools(segments, initial_guess, keep, most_sweeps)
        )
    is_exact = F.col("leg") <= most_sweeps if is_approximate else F.lit(True)
    return rated.withColumns({**elo_diff_features(), "exact": is_exact})


def rating_ledger(matches: DataFrame, most_sweeps: int | None = None) -> DataFrame:
    """Return each result with its pre- and post-match ratings, for snapshots and fixture features.

    Setting `most_sweeps` adds an `exact` column, which is false for approximate ratings.
    """
    ledger = rate_matches(matches, LEDGER_COLUMNS, most_sweeps=most_sweeps)
    return ledger.drop(
        "leg", "variant", "expected", *([] if most_sweeps else ["exact"])
    )


def rating_history(
    rated: DataFrame, keep: Sequence[str] = (), **extra_columns: BothSides
) -> DataFrame:
    """Return one row per `team` and match, with the post-match `elo`."""
    return explode_sides(
        rated,
        ["formated_date", "turn", *keep],
        team=TEAM_COLUMNS,
        elo=POST_MATCH_COLUMNS,
        **extra_columns,
    )


def latest_rating_aggregates() -> list[Column]:
    """Return aggregates that reduce a rating history to `elo`, `match_count` and `last_date`."""
    return [
        F.max_by("elo", "turn").alias("elo"),
        F.count("*").alias("match_count"),
        F.max("formated_date").alias("last_date"),
    ]


def final_ratings(rated: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each team's latest rating, match count and last match date."""
    return (
        rating_history(rated, scope)
        .groupBy(*scope, "team")
        .agg(*latest_rating_aggregates())
    )


def ledger_snapshot(ledger: DataFrame) -> DataFrame:
    """Return a ledger's `final_ratings`, propagating the `exact` flag if it is present."""
    if "exact" not in ledger.columns:
        return final_ratings(ledger)
    history_by_team = rating_history(ledger, ["exact"]).groupBy("team")
    return history_by_team.agg(
        *latest_rating_aggregates(), F.every("exact").alias("exact")
    )


def updated_ratings(opening: DataFrame, rated: DataFrame) -> DataFrame:
    """Merge the `opening` snapshot with the `final_ratings` of the later matches in `rated`."""
    combined_df = opening.select(*SNAPSHOT_SCHEMA).unionByName(final_ratings(rated))
    return combined_df.groupBy("team").agg(
        F.max_by("elo", "last_date").alias("elo"),
        F.sum("match_count").alias("match_count"),
        F.max("last_date").alias("last_date"),
    )


def _initial_ratings_per_segment(
    matches: DataFrame, scope: Sequence[str], opening: DataFrame | None
) -> DataFrame | None:
    """Return initial ratings for only the teams in each segment, regardless of pool size."""
    if opening is None:
        return None
    segment_key = [*scope, "pool", "leg", LAST_SLICE]
    segment_teams = (
        explode_sides(matches, segment_key, team=TEAM_COLUMNS).drop("side").distinct()
    )
    ratings = opening.select(*scope, "team", F.col("elo").alias("start"))
    return segment_teams.join(ratings, [*scope, "team"])
