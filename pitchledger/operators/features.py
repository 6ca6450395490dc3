"""Build the feature table: both teams' pre-match form, head-to-head record and ratings."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.elo import POST_MATCH_COLUMNS
from pitchledger.operators.baselines import FormDefaults, form_defaults
from pitchledger.operators.form import FORM_MATCHES, with_pre_match_form
from pitchledger.operators.head_to_head import (
    meeting_tallies,
    record_before_matches,
    tally_aggregates,
)
from pitchledger.operators.sequence import with_consecutive_id
from pitchledger.operators.sides import pivot_sides, team_timeline
from pitchledger.ratings.elo import rate_matches
from pitchledger.scaling.joins import join_one_to_one, prefilter
from pitchledger.scaling.parallel import run_in_parallel
from pitchledger.scaling.windows import last_n_per_key, latest_per_key
from pitchledger.schema import (
    FEATURED_SCHEMA,
    MATCH_SCHEMA,
    PAIR_KEY,
    MATCH_ORDER,
    RATING_FEATURES,
    SIDES,
)

# Maps each form column to its per-side name template in the feature table.
FORM_FEATURE_NAMES = {
    "win_rate_5": "{side}_team_win_rate_5",
    "avg_goalsrate_5": "{side}_team_avg_goals_rate_5",
    "avg_goals_conced_last_5": "{side}_avg_goals_conceded_last5",
}


@dataclass(frozen=True)
class History:
    """State from earlier matches needed to compute features incrementally for later dates.

    `recent` holds each team's last few timeline rows with its post-match `elo`. `tallies` holds one
    row of totals per team pair, with the date of their last meeting.
    """

    recent: DataFrame
    tallies: DataFrame

    @classmethod
    def of(cls, rated: DataFrame, prior_history: Self | None = None) -> Self:
        """Build the history from rated matches, as returned by `with_features`."""
        recent = team_timeline(rated, elo=POST_MATCH_COLUMNS).drop("side")
        tallies = meeting_tallies(rated, "formated_date")
        if prior_history:
            recent = recent.unionByName(prior_history.recent)
            tallies = tallies.unionByName(prior_history.tallies)
        last_meeting = F.max("formated_date").alias("formated_date")
        return cls(
            last_n_per_key(recent, ["team"], MATCH_ORDER, FORM_MATCHES),
            tallies.groupBy(*PAIR_KEY).agg(last_meeting, *tally_aggregates()),
        )

    def needed_for(self, matches: DataFrame) -> Self:
        """Prefilter the history to the teams and pairs in a small batch of matches."""
        return type(self)(
            prefilter(self.recent, team_timeline(matches).select("team")),
            prefilter(self.tallies, meeting_tallies(matches).select(*PAIR_KEY)),
        )

    def ratings(self) -> DataFrame:
        """Return the latest `elo` for each `team`."""
        return latest_per_key(self.recent, ["team"], MATCH_ORDER).select("team", "elo")


def build_feature_table(
    matches: DataFrame, rated: DataFrame | None = None
) -> DataFrame:
    """Build the feature table from materialized `matches` alone, with exactly one row per match.

    Pass their `rating_ledger` as `rated` to reuse it. If it has an `exact` column flagging exact
    ratings, that column is included in the output.
    """
    ids, defaults, branches = run_in_parallel(
        matches.sparkSession,
        lambda: with_consecutive_id(matches.select(*MATCH_ORDER)).drop("formated_date"),
        lambda: form_defaults(matches),
        lambda: _feature_branches(matches, rated=rated),
    )
    features_df = join_one_to_one(matches, [*branches, ids], "row_id")
    added_cols = (
        c
        for c in (*FEATURED_SCHEMA, "exact")
        if c not in MATCH_SCHEMA and c in features_df.columns
    )
    return features_df.withColumns(fill_form_features(defaults)).select(
        *matches.columns, *added_cols
    )


def with_features(
    matches: DataFrame, history: History | None = None, pools: DataFrame | None = None
) -> DataFrame:
    """Add the twelve features and the post-match ratings, resuming from `history`.

    Within each team pool, the matches must be dated after the history. Form is left null for teams
    with no prior matches; use `fill_form_features` to apply the defaults.
    """
    return join_one_to_one(
        matches, _feature_branches(matches, history, pools), "row_id"
    )


def fill_form_features(defaults: FormDefaults) -> dict[str, Column]:
    """Return expressions that fill nulls in the six form features with the defaults."""
    return {
        template.format(side=side): F.coalesce(
            template.format(side=side), F.lit(default)
        )
        for template, default in zip(FORM_FEATURE_NAMES.values(), defaults)
        for side in SIDES
    }


def _feature_branches(
    matches: DataFrame,
    history: History | None = None,
    pools: DataFrame | None = None,
    rated: DataFrame | None = None,
) -> list[DataFrame]:
    """Compute features by team, pair and pool as three narrow tables, each unique on `row_id`."""

    def compute_form() -> DataFrame:
        timeline = team_timeline(matches)
        if history:
            timeline = timeline.unionByName(
                history.recent.drop("elo"), allowMissingColumns=True
            )
        return pivot_sides(
            with_pre_match_form(timeline).dropna(subset="side"), FORM_FEATURE_NAMES
        )

    def compute_head_to_head() -> DataFrame:
        return record_before_matches(matches, history and history.tallies).drop(
            "meeting_count"
        )

    def compute_ratings() -> DataFrame:
        if rated is not None:
            return rated
        return rate_matches(
            matches, ["row_id"], opening=history and history.ratings(), pools=pools
        )

    by_team, by_pair, by_pool = run_in_parallel(
        matches.sparkSession, compute_form, compute_head_to_head, compute_ratings
    )
    flag_cols = ["exact"] if rated is not None and "exact" in rated.columns else []
    return [
        by_team,
        by_pair,
        by_pool.select("row_id", *RATING_FEATURES, *POST_MATCH_COLUMNS, *flag_cols),
    ]
